"""SparkSession creation and tuning for quartermill jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Estimated cost of opening a file when Spark packs files into tasks; also the minimum split size.
# The 4 MB default packs only 32 landed documents into a task, and a million values into one split.
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
OPEN_COST_BYTES = 256 * 1024

# An observation takes about 4 bytes on disk and over 100 once sorted or grouped. These Parquet
# split and shuffle partition sizes therefore give each task about a million rows.
SPLIT_BYTES, SHUFFLED_BYTES = 4 << 20, 16 << 20
# Above this limit, tasks grow and spill rather than overload the scheduler.
MAX_TASKS = 50_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streams checkpoint every batch to truncate lineage; clean up the files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh exceeds the default cache size of 100 classes, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No session adds its own classes, and the extra class lookups slow down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Sorted series compress so well that the default 1 MB of shuffle data takes seconds per core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it.

    The library works with any session; none of these settings affects results.
    """
    builder = SparkSession.builder.appName("quartermill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def prefer_small_splits(spark: SparkSession) -> None:
    """Lower the file open cost unless it is already set on the session."""
    if spark.conf.get(OPEN_COST_SETTING, None) is None:
        spark.conf.set(OPEN_COST_SETTING, OPEN_COST_BYTES)


def limit_rows_per_task(spark: SparkSession, input_bytes: int) -> None:
    """Scale the task count with `input_bytes` of observations to limit the rows per task.

    Spark sizes tasks by compressed bytes, which would give one task tens of millions of rows.
    DataFrames are evaluated lazily, so the settings remain on the session. They only ever reduce
    task size, and are left unchanged if the input is too small to fill a task on every core.
    """
    num_tasks = min(-(-input_bytes // SPLIT_BYTES), MAX_TASKS)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return
    _cap_bytes(
        spark,
        "spark.sql.files.maxPartitionBytes",
        max(SPLIT_BYTES, input_bytes // num_tasks),
    )
    _cap_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLED_BYTES)
    # Shuffles start with this many partitions, and AQE coalesces the small ones.
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if num_tasks > int(
        spark.conf.get(initial_partitions_key, None) or shuffle_partitions
    ):
        spark.conf.set(initial_partitions_key, num_tasks)


def _cap_bytes(spark: SparkSession, config_key: str, max_bytes: int) -> None:
    """Cap a byte-size setting at `max_bytes`, assuming its Spark default is higher."""
    current_value = spark.conf.get(config_key, None)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if current_value is None or parse_bytes(current_value) > max_bytes:
        spark.conf.set(config_key, max_bytes)
