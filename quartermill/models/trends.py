"""Long-term trend estimation per series: linear regression and the Hodrick-Prescott filter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_r2, regr_slope, when

from quartermill.functions.numbers import snap_to_zero
from quartermill.functions.periods import year_and_quarter
from quartermill.models.arrays import map_chunks
from quartermill.models.paths import SeriesBatch
from quartermill.models.smoothing import SECOND_DIFFERENCE, smooth
from quartermill.operators import quarters

# Standard Hodrick-Prescott smoothing parameter for quarterly data.
QUARTERLY_HP_LAMBDA = 1600.0


def fit_linear_trends(grid: DataFrame, min_points: int = 8) -> DataFrame:
    """Fit a least-squares trend per series and return its slope, last fitted value and R-squared."""
    value = col("value")
    time = col("quarter_index") / 4
    slope = regr_slope(value, time)
    fitted_last = avg(value) + slope * (F.max(time) - avg(time))
    r_squared = when(F.min(value) < F.max(value), regr_r2(value, time))
    return (
        quarters.points(grid)
        .groupBy("series_id")
        .agg(
            count("*").alias("point_count"),
            snap_to_zero(slope).alias("slope_per_year"),
            snap_to_zero(fitted_last).alias("fitted_last"),
            snap_to_zero(r_squared).alias("r_squared"),
        )
        .filter(col("point_count") >= min_points)
    )


def apply_hp_filter(
    grid: DataFrame, hp_lambda: float = QUARTERLY_HP_LAMBDA
) -> DataFrame:
    """Return each point with its Hodrick-Prescott `trend`, fitted per contiguous segment."""

    def fit_batch(batch: pa.RecordBatch) -> dict:
        series = SeriesBatch(batch)
        trend = np.empty_like(series.value)
        for panel in series.panels():
            # The filter preserves constants, so subtract a baseline to keep small trends precise.
            baseline = panel.values[0]
            deviations = panel.values - baseline
            weights = np.ones_like(panel.values)
            smoothed = smooth(
                deviations, weights, panel.inside, SECOND_DIFFERENCE, hp_lambda
            )
            trend[panel.points] = (smoothed + baseline)[panel.cells]
        series_id = series.per_point("series_id")
        return {
            "series_id": series_id,
            "index": series.index,
            "value": series.value,
            "trend": trend,
        }

    schema = "series_id string, index bigint, value double, trend double"
    return map_chunks(quarters.collect_histories(grid), fit_batch, schema).select(
        "series_id",
        *year_and_quarter(col("index")),
        "value",
        snap_to_zero(col("trend")).alias("trend"),
    )
