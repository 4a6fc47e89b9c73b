"""Estimate year fixed effects on an unbalanced panel, where series cover different years.

The model is value = series level + year effect, fitted by least squares with a unit ridge
penalty on the effects. A series' level is the mean of its values minus their year effects, so the
levels can be eliminated, leaving one linear equation per year.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from quartermill.models.arrays import flat, parent_indices, sum_chunks
from quartermill.operators import quarters
from quartermill.sources.tables import YEARLY_CHANGE
from quartermill.workspace import truncate_lineage

# Up to this many distinct years, the normal equations are built in one pass and solved directly.
# Above it, a matrix-free conjugate gradient solver makes one pass over the data per iteration.
MAX_DIRECT_YEARS = 1000
RELATIVE_TOLERANCE = 1e-13


def estimate_year_effects(
    grid: DataFrame, registry: DataFrame, max_direct_years: int = MAX_DIRECT_YEARS
) -> DataFrame:
    """Return each year's observation count and estimated effect across the yearly-change series."""
    yearly_change_df = registry.filter(col("duration_code") == YEARLY_CHANGE)
    year_totals_df = quarters.compute_year_totals(
        quarters.filter_series(grid, yearly_change_df)
    )
    series_df = truncate_lineage(
        year_totals_df.groupBy("series_id").agg(
            expr("collect_list(struct(year, points, total)) AS years"),
            expr("sum(total) / sum(points) AS mean"),
        )
    )
    year_stats = (
        series_df.select("mean", inline("years"))
        .groupBy("year")
        .agg(
            expr("sum(points) AS point_count"),
            expr("sum(total - points * mean) AS excess"),
        )
        .toArrow()
        .sort_by("year")
    )
    years, counts, demeaned_sums = (column.to_numpy() for column in year_stats.columns)
    coverage_df = series_df.select("years.year", "years.points")

    if len(years) <= max_direct_years:
        effects = np.linalg.solve(
            np.diag(counts + 1.0) - _build_overlap_matrix(coverage_df, years),
            demeaned_sums,
        )
    else:
        effects = _solve_conjugate_gradient(
            lambda vector: (counts + 1) * vector
            - _overlap_matvec(coverage_df, years, vector),
            demeaned_sums,
            diagonal=counts + 1,
        )
    result = year_stats.drop_columns("excess").append_column(
        "year_effect", pa.array(effects)
    )
    return grid.sparkSession.createDataFrame(result)


def _coverage_entries(
    chunk: pa.RecordBatch, years: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index, year index and observation count of each (series, year) in a chunk."""
    return (
        parent_indices(chunk["year"]),
        np.searchsorted(years, flat(chunk["year"])),
        flat(chunk["points"]),
    )


def _build_overlap_matrix(coverage_df: DataFrame, years: np.ndarray) -> np.ndarray:
    """Build the year-by-year matrix that couples year effects through shared series levels."""

    def compute_chunk_overlap(chunk: pa.RecordBatch) -> np.ndarray:
        row_indices, year_indices, counts = _coverage_entries(chunk, years)
        count_matrix = np.zeros((chunk.num_rows, len(years)))
        count_matrix[row_indices, year_indices] = counts
        return count_matrix.T @ (count_matrix / count_matrix.sum(axis=1, keepdims=True))

    return sum_chunks(coverage_df, compute_chunk_overlap, (len(years), len(years)))


def _overlap_matvec(
    coverage_df: DataFrame, years: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Multiply the matrix from `_build_overlap_matrix` by `effects` without materialising it."""

    def compute_chunk_product(chunk: pa.RecordBatch) -> np.ndarray:
        row_indices, year_indices, counts = _coverage_entries(chunk, years)
        means = np.bincount(row_indices, counts * effects[year_indices]) / np.bincount(
            row_indices, counts
        )
        return np.bincount(year_indices, counts * means[row_indices], len(years))

    return sum_chunks(coverage_df, compute_chunk_product, years.shape)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, preconditioned by its approximate `diagonal`."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    # In exact arithmetic, this converges in at most one iteration per unknown.
    for _ in range(10 + 2 * len(rhs)):
        if norm_sq <= RELATIVE_TOLERANCE**2 * initial_norm_sq:
            return solution
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, previous_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / previous_norm_sq * direction
    raise ArithmeticError("The year effects did not converge.")
