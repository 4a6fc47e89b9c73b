"""Helpers for running NumPy computations on DataFrame chunks inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_ROWS = 512


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            yield batch.slice(start, CHUNK_ROWS)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping[str, Any]], schema: str
) -> DataFrame:
    """Map each chunk of rows to the columns returned by `func`, converting NaN to null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            with np.errstate(all="ignore"):
                columns = func(chunk)
            arrays = [
                pa.array(columns[f.name], f.type, from_pandas=True)
                for f in arrow_schema
            ]
            yield pa.record_batch(arrays, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def sum_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: Sequence[int]
) -> np.ndarray:
    """Apply `func` to each chunk of rows and sum the resulting arrays of a fixed `shape`.

    Each task computes a partial sum, and a shuffle on the array index combines them, so the driver
    collects only one array regardless of the number of tasks.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for chunk in _iter_chunks(batches):
            with np.errstate(all="ignore"):
                partial_sum += func(chunk)
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": partial_sum.flat[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "cell bigint, amount double")
    sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return total


def flat(lists: pa.Array) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return lists.flatten().to_numpy()


def parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element of `flat(lists)`."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return flat(lists).reshape(len(lists), -1)


def median(values: np.ndarray, axis: int = 0) -> np.ndarray:
    """Return the median along an axis, ignoring NaN. All-NaN slices produce NaN."""
    sorted_values = np.sort(values, axis)
    valid_counts = np.sum(~np.isnan(values), axis, keepdims=True)
    lower, upper = (
        np.take_along_axis(sorted_values, (valid_counts - offset) // 2, axis)
        for offset in (1, 0)
    )
    return np.squeeze((lower + upper) / 2, axis)
