"""Seasonal factor estimation and seasonal adjustment for unadjusted series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, every, expr, when

from quartermill.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from quartermill.functions.periods import year_and_quarter
from quartermill.models.arrays import map_chunks, median
from quartermill.models.paths import (
    MAD_PER_SIGMA,
    SeriesBatch,
    detect_spikes,
    yearly_average,
)
from quartermill.models.smoothing import FIRST_DIFFERENCE, SECOND_DIFFERENCE, smooth
from quartermill.operators import quarters
from quartermill.sources.tables import LEVEL, UNADJUSTED

# Estimating seasonality requires at least three years of points, with gaps of at most a year.
MIN_POINTS = 12
MAX_GAP = 4
# The trend follows cycles of three years or more; seasonality drifts over about a decade.
TREND_SMOOTHING = 5.0
SEASONAL_SMOOTHING = 8.0
# A point's weight falls linearly from 1 to 0 between these residuals, in standard deviations.
SUSPECT_DEVIATIONS, OUTLIER_DEVIATIONS = 3.0, 6.0
DECOMPOSITION_ITERATIONS = 4
_MIN_WEIGHT = 1e-9

_ADJUSTED_SCHEMA = (
    "series_id string, index bigint, value double, adjusted_value double, trend double, "
    "is_outlier boolean, multiplicative boolean"
)


def seasonal_deviation() -> Column:
    """Return each point's value minus the centred yearly average; null near a gap or either end."""
    outer_sum, inner_sum = (
        quarters.value_at(-offset) + quarters.value_at(offset) for offset in (2, 1)
    )
    return col("value") - (outer_sum + 2 * inner_sum + 2 * col("value")) / 8


def compute_seasonal_factors(grid: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the mean deviation from the centred yearly average per unadjusted series and quarter.

    Each series' four factors are centred so that they sum to zero.
    """
    unadjusted = registry.filter(col("seasonal") == UNADJUSTED)
    series_window = Window.partitionBy("series_id")
    return (
        quarters.points(quarters.filter_series(grid, unadjusted))
        .withColumn("deviation", seasonal_deviation())
        .groupBy("series_id", "quarter")
        .agg(
            count("deviation").alias("deviation_count"), avg("deviation").alias("swing")
        )
        .withColumns(
            {
                "seasonal_factor": snap_to_zero(
                    col("swing") - avg("swing").over(series_window)
                ),
                "quarters_known": count("swing").over(series_window),
            }
        )
        .filter("quarters_known = 4")
        .drop("swing", "quarters_known")
    )


def seasonally_adjust(grid: DataFrame, registry: DataFrame) -> DataFrame:
    """Remove the seasonal component from every point of the unadjusted series.

    `value` = `adjusted_value` + `seasonal`, and `adjusted_value` = `trend` + `irregular`.
    `method` is 'multiplicative' for positive levels, whose seasonality scales with the level, and
    'additive' otherwise. Outliers are flagged and excluded from the seasonal estimate, but stay in
    the adjusted series. Runs too short for an estimate have method 'none' and are left unchanged.
    """
    level_flags = (
        registry.filter(col("seasonal") == UNADJUSTED)
        .groupBy("series_id")
        .agg(every(col("duration_code").eqNullSafe(LEVEL)).alias("is_level"))
    )
    adjusted = map_chunks(
        quarters.collect_histories(grid).join(level_flags, "series_id"),
        _adjust_chunk,
        _ADJUSTED_SCHEMA,
    )
    method = when(col("trend").isNull(), "none").when(
        col("multiplicative"), "multiplicative"
    )
    return adjusted.select(
        "series_id",
        *year_and_quarter(col("index")),
        "value",
        "adjusted_value",
        expr("value - adjusted_value AS seasonal"),
        "trend",
        expr("adjusted_value - trend AS irregular"),
        "is_outlier",
        method.otherwise("additive").alias("method"),
    )


def _adjust_chunk(chunk: pa.RecordBatch) -> dict:
    batch = SeriesBatch(chunk)
    output = {
        "adjusted_value": batch.value.copy(),
        "trend": np.full(len(batch.value), np.nan),
        "is_outlier": np.zeros(len(batch.value), bool),
        "multiplicative": np.zeros(len(batch.value), bool),
    }
    for panel in batch.panels(MAX_GAP):
        is_level = batch.per_point("is_level", panel.starts).to_numpy(
            zero_copy_only=False
        )
        use_log = is_level & (np.nanmin(panel.values, axis=0) > 0)
        values = np.where(use_log, np.log(panel.values), panel.values)
        trend, seasonality, is_outlier = decompose(values, panel.inside)
        results = {
            "adjusted_value": np.where(
                use_log, np.exp(values - seasonality), values - seasonality
            ),
            "trend": np.where(use_log, np.exp(trend), trend),
            "is_outlier": is_outlier,
            "multiplicative": np.broadcast_to(use_log, values.shape),
        }
        has_min_points = (np.sum(~np.isnan(values), axis=0) >= MIN_POINTS)[
            panel.cells[1]
        ]
        for name, result in results.items():
            output[name][panel.points[has_min_points]] = result[panel.cells][
                has_min_points
            ]
    series_id = batch.per_point("series_id")
    return {
        "series_id": series_id,
        "index": batch.index,
        "value": batch.value,
        **output,
    }


def decompose(
    values: np.ndarray, in_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a panel's trend, time-varying seasonal component and outlier mask.

    As in STL (Cleveland et al. 1990), the trend and each quarter's seasonal subseries are smoothed
    alternately, and points with large residuals are down-weighted. The smoothers use penalised
    least squares, so gaps need no imputation and the ends need no extrapolation.
    """
    is_observed = ~np.isnan(values)
    min_scale = ZERO_TOLERANCE * (1 + median(np.abs(values)))
    seasonality = estimate_fixed_seasonality(values)
    weights = (
        is_observed & ~detect_spikes(values - seasonality, OUTLIER_DEVIATIONS)
    ).astype(float)
    trend = np.broadcast_to(median(values), values.shape)
    for _ in range(DECOMPOSITION_ITERATIONS):
        trend = _smooth_robustly(
            values - seasonality, trend, weights, in_bounds, seasonal=False
        )
        seasonality = _smooth_robustly(
            values - trend, seasonality, weights, in_bounds, seasonal=True
        )
        seasonality = _centre_seasonal_component(seasonality, in_bounds)
        abs_residuals = np.abs(values - trend - seasonality)
        deviations = abs_residuals / np.maximum(
            median(abs_residuals) / MAD_PER_SIGMA, min_scale
        )
        ramp = (OUTLIER_DEVIATIONS - deviations) / (
            OUTLIER_DEVIATIONS - SUSPECT_DEVIATIONS
        )
        weights = np.nan_to_num(ramp).clip(0, 1)
    return trend, seasonality, is_observed & (weights == 0)


def estimate_fixed_seasonality(values: np.ndarray) -> np.ndarray:
    """Estimate a panel's fixed seasonality as each quarter's median deviation, centred on zero."""
    deviations = (values - yearly_average(values)).reshape(len(values) // 4, 4, -1)
    factors = np.nan_to_num(median(deviations))
    return np.tile(factors - factors.mean(axis=0), (len(values) // 4, 1))


def _smooth_robustly(
    values: np.ndarray,
    previous: np.ndarray,
    weights: np.ndarray,
    in_bounds: np.ndarray,
    seasonal: bool,
) -> np.ndarray:
    """Smooth over time or, if `seasonal` is true, smooth each quarter's subseries across years.

    Zero-weight points take the `previous` estimate with a tiny weight, so a solution always exists.
    """
    inputs = (
        np.where(weights > 0, values, previous),
        weights.clip(min=_MIN_WEIGHT),
        in_bounds,
    )
    if not seasonal:
        return smooth(*inputs, SECOND_DIFFERENCE, TREND_SMOOTHING)
    by_year = (array.reshape(len(values) // 4, -1) for array in inputs)
    return smooth(*by_year, FIRST_DIFFERENCE, SEASONAL_SMOOTHING).reshape(values.shape)


def _centre_seasonal_component(
    seasonality: np.ndarray, in_bounds: np.ndarray
) -> np.ndarray:
    """Subtract the seasonal component's yearly moving average, which belongs to the trend."""
    level = yearly_average(np.where(in_bounds, seasonality, np.nan))
    nearest_full_window = np.minimum(
        np.arange(len(seasonality))[:, None], in_bounds.sum(axis=0) - 3
    )
    return seasonality - np.nan_to_num(
        np.take_along_axis(level, nearest_full_window.clip(min=2), 0)
    )
