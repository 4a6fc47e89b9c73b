"""Standardised series (shapes) over a range of years, and their principal components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from quartermill.models.arrays import to_matrix, sum_chunks
from quartermill.operators import quarters
from quartermill.plans.gold import FIRST_YEAR, LAST_YEAR

YEARS = range(FIRST_YEAR, LAST_YEAR + 1)


def standardise_series(grid: DataFrame, years: range = YEARS) -> DataFrame:
    """Return the `shape` of each series that is complete and non-constant over `years`.

    A shape is the series' values standardised to mean 0 and standard deviation 1, so the mean
    product of two shapes is the Pearson correlation of their series.
    """
    ordered_values_sql = (
        "flatten(sort_array(collect_list(struct(year, array(q1, q2, q3, q4) AS q))).q)"
    )
    return (
        grid.filter(col("year").between(years[0], years[-1]) & quarters.is_complete())
        .groupBy("series_id")
        .agg(expr(f"{ordered_values_sql} AS path"))
        .selectExpr("*", "array_min(path) AS low", "array_max(path) AS high")
        .filter(f"size(path) = {4 * len(years)} AND low < high")
        .withColumn("path", expr("transform(path, v -> (v - low) / (high - low))"))
        .selectExpr("*", "aggregate(path, 0D, (s, v) -> s + v) / size(path) AS mean")
        .selectExpr(
            "*",
            "aggregate(path, 0D, (s, v) -> s + pow(v - mean, 2)) / size(path) AS var",
        )
        .selectExpr(
            "series_id", "transform(path, v -> (v - mean) / sqrt(var)) AS shape"
        )
    )


def shape_key() -> Column:
    """Return a quantised key for matching shapes that differ only by floating-point error."""
    return expr("transform(shape, v -> int(rint(v * 1e7)))")


def compute_principal_components(
    grid: DataFrame, count: int = 3, years: range = YEARS
) -> DataFrame:
    """Return the shapes' leading principal components as a `loading` per factor, year and quarter.

    The Gram matrix of the quarters is summed in one pass; only that small matrix is collected.
    Each factor's sign is chosen so that its largest loading by magnitude is positive. The result
    is empty unless there are more series than factors.
    """
    quarter_count = 4 * len(years)

    def compute_gram(chunk: pa.RecordBatch) -> np.ndarray:
        block = to_matrix(chunk["shape"])
        return block.T @ block

    gram = sum_chunks(
        standardise_series(grid, years).select("shape"),
        compute_gram,
        (quarter_count, quarter_count),
    )
    series_count = round(np.trace(gram) / quarter_count)
    rows = []
    if series_count > count:
        eigenvalues, eigenvectors = np.linalg.eigh(gram / series_count)
        for factor in range(1, count + 1):
            loadings, explained_share = eigenvectors[:, -factor], float(
                eigenvalues[-factor] / quarter_count
            )
            loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
            rows += [
                (factor, years[offset // 4], offset % 4 + 1, loading, explained_share)
                for offset, loading in enumerate(loadings.tolist())
            ]
    schema = "factor int, year int, quarter int, loading double, explained_share double"
    return grid.sparkSession.createDataFrame(rows, schema)
