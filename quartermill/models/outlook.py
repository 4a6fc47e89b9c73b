"""Project the total of an incomplete year and flag whether it would be the series' highest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quartermill.functions.numbers import round_for_comparison
from quartermill.functions.periods import year_and_quarter
from quartermill.models import regression
from quartermill.models.arrays import map_chunks, median
from quartermill.models.forecasting import (
    MEMORY_QUARTERS,
    OUTLIER_THRESHOLD,
    RECENT_QUARTERS,
)
from quartermill.models.paths import SeriesBatch
from quartermill.models.regression import Samples
from quartermill.operators import quarters
from quartermill.workspace import truncate_lineage

# Each of the first three quarters has its own block of features, and so its own model.
_FEATURE_COUNT = 3 * (RECENT_QUARTERS + 3)
_SUM_COLUMNS = ("projected_sum", "baseline_sum", "actual_sum", "best_earlier_sum")
_OUTLOOK_SCHEMA = "series_id string, index bigint, " + ", ".join(
    f"{name} double" for name in _SUM_COLUMNS
)


def project_year_totals(
    grid: DataFrame, registry: DataFrame, first_test_year: int = 2022
) -> DataFrame:
    """Train on the years before `first_test_year` and project the rest as of quarters 1 to 3.

    `projected_sum` has no look-ahead. `baseline_sum` fills every missing or future quarter with the
    latest value. `actual_sum` is null unless the year is complete.
    `would_be_best` is true if the projection exceeds `best_earlier_sum`, the highest total of the
    series' earlier complete years, or if there is no such year.
    """
    histories = truncate_lineage(
        regression.with_kind(quarters.collect_histories(grid), registry)
    )
    first_test_index = 4 * first_test_year

    def build_training_data(batch: SeriesBatch) -> tuple[Samples, np.ndarray]:
        points = np.flatnonzero(
            (batch.index < first_test_index) & (batch.index % 4 < 3)
        )
        return _build_samples(batch, points), _get_year_values(batch, points).sum(
            axis=0
        )

    coefficients = regression.train(histories, build_training_data, _FEATURE_COUNT)

    def project_chunk(chunk: pa.RecordBatch) -> dict:
        batch = SeriesBatch(chunk)
        points = np.flatnonzero(
            (batch.index >= first_test_index) & (batch.index % 4 < 3)
        )
        samples = _build_samples(batch, points)
        return {
            "series_id": batch.per_point("series_id", points),
            "index": batch.index[points],
            "projected_sum": samples.predict(coefficients),
            "baseline_sum": samples.anchor,
            "actual_sum": _get_year_values(batch, points).sum(axis=0),
            "best_earlier_sum": _best_earlier_sums(batch)[points],
        }

    return (
        map_chunks(histories, project_chunk, _OUTLOOK_SCHEMA)
        .withColumns({name: round_for_comparison(col(name)) for name in _SUM_COLUMNS})
        .select("series_id", *year_and_quarter(col("index")), *_SUM_COLUMNS)
        .withColumn(
            "would_be_best", expr("(projected_sum > best_earlier_sum) IS NOT FALSE")
        )
    )


def _get_year_values(batch: SeriesBatch, points: np.ndarray) -> np.ndarray:
    """Return the four quarterly values of each point's year, with NaN where missing."""
    rows = np.arange(3, 7)[:, None] - batch.index[points] % 4
    return np.take_along_axis(batch.around(points, range(-3, 4)), rows, axis=0)


def _best_earlier_sums(batch: SeriesBatch) -> np.ndarray:
    """Return each series' running maximum of complete-year totals as of every point."""
    year_ends = np.flatnonzero(batch.index % 4 == 3)
    totals = np.full(len(batch.index), -np.inf)
    totals[year_ends] = np.fmax(_get_year_values(batch, year_ends).sum(axis=0), -np.inf)
    by_series = np.split(totals, np.flatnonzero(np.diff(batch.owner)) + 1)
    running_max = np.concatenate(
        [np.maximum.accumulate(series_totals) for series_totals in by_series]
    )
    return np.where(running_max > -np.inf, running_max, np.nan)


def _build_samples(batch: SeriesBatch, points: np.ndarray) -> Samples:
    """Build features from each point and its history, using the baseline as the anchor.

    The features are the recent values, the long-run level, and the typical change over the rest of
    the year and over the last quarter, each relative to the latest value; plus the outlier
    correction applied to that value.
    """
    quarter = batch.index[points] % 4
    value = batch.value[points]
    year_to_date = np.where(
        np.arange(4)[:, None] <= quarter, _get_year_values(batch, points), np.nan
    )
    baseline = np.where(np.isnan(year_to_date), value, year_to_date).sum(axis=0)

    history = batch.around(points, range(-MEMORY_QUARTERS, 1))
    diffs = np.diff(history, axis=0)
    recent = history[-RECENT_QUARTERS:]
    scale = median(np.abs(diffs))
    recent_median = median(recent)
    deviations = np.abs(recent - recent_median)
    recent = np.where(
        deviations > OUTLIER_THRESHOLD * (scale + median(deviations)),
        recent_median,
        recent,
    )
    latest = recent[-1]
    seasonal_diffs = np.nan_to_num([median(diffs[offset::4]) for offset in range(4)])
    remaining_change = seasonal_diffs.cumsum(axis=0).cumsum(axis=0)[
        2 - quarter, np.arange(len(points))
    ]
    features = np.vstack(
        [
            recent[:-1] - latest,
            median(history) - latest,
            remaining_change,
            seasonal_diffs[3],
            value - latest,
        ]
    )
    by_quarter = [
        np.where(quarter == as_of_quarter, features, 0) for as_of_quarter in range(3)
    ]
    return Samples.scaled(batch.per_point("kind", points), baseline, scale, by_quarter)
