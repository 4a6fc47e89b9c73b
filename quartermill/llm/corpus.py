"""DataFrame helpers shared by the corpus operators: document keys, columns and staging tables."""

from __future__ import annotations

import pickle
import string
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from quartermill.sources.folders import Folder
from quartermill.sources.tables import read_table
from quartermill.workspace import new_scratch_path, get_shared_folder

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<anonymous: boolean, doc_id: long, text_hash: long>"
MIN_TASK_BYTES = 2 << 20
MAX_UNSPLIT_BYTES = 128 << 20
_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning across cores if it is too small for enough file splits."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) < parallelism:
        size_bytes = Folder(spark, data_dir).size("documents.parquet")
        if MIN_TASK_BYTES < size_bytes < MAX_UNSPLIT_BYTES:
            return docs.repartition(min(parallelism, 1 + size_bytes // MIN_TASK_BYTES))
    return docs


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def document_key() -> Column:
    """Build a non-null, sortable key that identifies a document by its ID and text hash."""
    return struct(isnull("doc_id"), "doc_id", xxhash64("text")).cast(KEY_TYPE)


def with_positional_names(docs: DataFrame) -> DataFrame:
    """Rename all columns except `doc_id` and `text` by position, and cast `text` to string."""
    names = [
        name if name in ("doc_id", "text") else f"other_{position}"
        for position, name in enumerate(docs.columns)
    ]
    return docs.toDF(*names).withColumn("text", col("text").cast("string"))


def keeping_other_columns(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Alias all columns except `doc_id` and `text` while `operator` runs, to avoid name collisions.

    Input columns are restored with their original names and order, followed by the columns the
    operator added. An added column replaces an input column of the same name.
    """

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        aliased_df = with_positional_names(docs)
        original_names = dict(zip(aliased_df.columns, docs.columns))
        result_df = operator(aliased_df, *args, **kwargs)
        added_cols = [name for name in result_df.columns if name not in original_names]
        restored_cols = [
            col(alias).alias(name)
            for alias, name in original_names.items()
            if alias in result_df.columns and name.lower() not in added_cols
        ]
        return result_df.select(*restored_cols, *added_cols)

    return wrapper


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value` with its class definition, so executors do not need the package."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def staged(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` to a new staging table in `folder` (default: the shared folder) and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and gives the planner a
    size estimate. Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = rows.sparkSession
    path = f"{folder or get_shared_folder(spark)}/staged-{uuid.uuid4().hex[:12]}"
    with frugal_writes(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def stage_bucketed(rows: DataFrame, bucket_col: str, n_buckets: int) -> DataFrame:
    """Like `staged`, but bucket by `bucket_col` so joins and aggregations on it avoid a shuffle.

    Spark keeps bucketing metadata only in its catalog, so the table is registered there until it
    is loaded. It is an external table, so dropping it leaves the files in place.
    """
    spark = rows.sparkSession
    suffix = uuid.uuid4().hex[:12]
    name = f"spark_catalog.default.staged_{suffix}"
    path = f"{get_shared_folder(spark)}/staged-{suffix}"
    writer = rows.write.bucketBy(n_buckets, bucket_col)
    try:
        with frugal_writes(spark):
            writer.saveAsTable(name, "parquet", path=path, compression="zstd")
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def frugal_writes(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches and eager shuffle file cleanup for writes within this context."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    try:
        for setting in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(*setting)
        yield
    finally:
        for setting in original_conf.items():
            spark.conf.set(*setting)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it recursively on exit."""
    folder = Folder(spark, new_scratch_path(spark, purpose))
    folder.create("")
    try:
        yield folder.path
    finally:
        folder.remove("")
