"""Schemas and readers for the raw input tables, stored as `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from quartermill.session import MAX_TASKS, limit_rows_per_task, prefer_small_splits
from quartermill.sources.folders import Folder

# Columns of the values files and the series file, in file order.
OBSERVATION_CELLS = ("series_id", "year", "period", "value", "footnote_codes")
REGISTRY_CELLS = (
    "series_id",
    "sector_code",
    "class_code",
    "measure_code",
    "duration_code",
    "seasonal",
    "base_year",
    "footnote_codes",
    "begin_year",
    "begin_period",
    "end_year",
    "end_period",
)

# Maps each lookup table to its registry join key, in the order used to build series labels.
CODE_LISTS = {
    "sector": "sector_code",
    "class": "class_code",
    "measure": "measure_code",
    "duration": "duration_code",
    "seasonal": "seasonal",
}

# Registry codes for a series' unit (its "duration") and seasonal adjustment.
YEARLY_CHANGE, QUARTERLY_CHANGE, LEVEL = DURATION_CODES = ("1", "2", "3")
ADJUSTED, UNADJUSTED = SEASONAL_CODES = ("S", "U")

_DELIVERY_SCHEMA = (
    "file_id bigint, line_no bigint, released_at timestamp_ntz, landed_at timestamp_ntz"
)
_RESPONSE_SCHEMA = "url string, fetched_at timestamp_ntz, status int, body string"

# Target number of observations per task; up to twice as many are tolerated.
TASK_ROWS = 1_000_000
# Shuffle consecutive lines of a file in chunks, so they still compress and pre-aggregate well.
STRETCH_LINES = 1024
# Tables up to this size are too small to justify counting rows per partition.
UNCOUNTED_BYTES = 8 << 20


def text_schema(names: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in names)


# The lookup tables have no declared schema because their column names vary.
SCHEMAS = {
    "observations": f"{text_schema(OBSERVATION_CELLS)}, {_DELIVERY_SCHEMA}",
    "series_registry": text_schema(REGISTRY_CELLS),
    "population_responses": f"response_id bigint, {_RESPONSE_SCHEMA}",
    "index_pages": f"page_id bigint, {_RESPONSE_SCHEMA}",
    "downloads": f"download_id bigint, page_id bigint, {_RESPONSE_SCHEMA}",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table without modifying its contents."""
    prefer_small_splits(spark)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(f"{data_dir}/{name}.parquet")
    if name == "observations":
        size_bytes = Folder(spark, data_dir).matching_size(f"{name}.parquet")
        limit_rows_per_task(spark, size_bytes)
        if size_bytes > UNCOUNTED_BYTES:
            return repartition_if_oversized(df)
    return df


def repartition_if_oversized(df: DataFrame) -> DataFrame:
    """Repartition `df` by `file_id` and `line_no` chunk if any partition has too many rows.

    Small splits alone do not bound partition size: Parquet row groups are not splittable, and one
    written by Spark can hold tens of millions of rows. Counting a plain scan reads no columns.
    """
    partition_counts_df = df.select().groupBy(spark_partition_id()).count()
    max_rows, total_rows = partition_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    if not total_rows or max_rows <= 2 * TASK_ROWS:
        return df
    num_partitions = min(-(-total_rows // TASK_ROWS), MAX_TASKS)
    return df.repartition(
        num_partitions, "file_id", expr(f"line_no div {STRETCH_LINES}")
    )
