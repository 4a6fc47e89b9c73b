"""One-quarter-ahead forecasts from autoregressive models trained across series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quartermill.functions.periods import year_and_quarter
from quartermill.models import regression
from quartermill.models.arrays import map_chunks, median
from quartermill.models.paths import SeriesBatch
from quartermill.models.regression import Samples
from quartermill.operators import quarters
from quartermill.workspace import truncate_lineage

# A forecast requires complete data for the last two years and uses a lookback of up to six.
RECENT_QUARTERS, MEMORY_QUARTERS = 8, 24
# Recent values more than this many robust scale units from their median are treated as outliers.
OUTLIER_THRESHOLD = 8.0
_FEATURE_COUNT = RECENT_QUARTERS + 2

_FORECAST_SCHEMA = "series_id string, index bigint, actual double, previous_value double, forecast double"


def backtest(
    grid: DataFrame, registry: DataFrame, first_test_year: int = 2023
) -> DataFrame:
    """Train on data before `first_test_year` and forecast each remaining value one step ahead.

    Returns `actual`, `previous_value` and `forecast` for each test observation that directly
    follows eight consecutive observed quarters.
    """
    histories_df = truncate_lineage(
        regression.with_kind(quarters.collect_histories(grid), registry)
    )
    first_test_index = 4 * first_test_year

    def build_training_samples(batch: SeriesBatch) -> tuple[Samples, np.ndarray]:
        point_indices = _find_forecastable_points(batch, batch.index < first_test_index)
        return _build_samples(batch, point_indices), batch.value[point_indices]

    coefficients = regression.train(
        histories_df, build_training_samples, _FEATURE_COUNT
    )

    def forecast_chunk(chunk: pa.RecordBatch) -> dict:
        batch = SeriesBatch(chunk)
        point_indices = _find_forecastable_points(
            batch, batch.index >= first_test_index
        )
        return {
            "series_id": batch.per_point("series_id", point_indices),
            "index": batch.index[point_indices],
            "actual": batch.value[point_indices],
            "previous_value": batch.value[point_indices - 1],
            "forecast": _build_samples(batch, point_indices).predict(coefficients),
        }

    return map_chunks(histories_df, forecast_chunk, _FORECAST_SCHEMA).select(
        "series_id",
        *year_and_quarter(col("index")),
        "actual",
        "previous_value",
        "forecast",
    )


def _find_forecastable_points(batch: SeriesBatch, mask: np.ndarray) -> np.ndarray:
    """Return the indices selected by `mask` whose previous `RECENT_QUARTERS` are all observed."""
    point_indices = RECENT_QUARTERS + np.flatnonzero(mask[RECENT_QUARTERS:])
    span = (
        batch.position[point_indices] - batch.position[point_indices - RECENT_QUARTERS]
    )
    return point_indices[span == RECENT_QUARTERS]


def _build_samples(batch: SeriesBatch, point_indices: np.ndarray) -> Samples:
    """Build features for each observation from its preceding quarters.

    The features are the lagged values and the long-run median, both relative to the latest value,
    and the median change into the target quarter of the year and into the quarter before it.
    """
    history = batch.around(point_indices, range(-MEMORY_QUARTERS, 0))
    diffs = np.diff(history, axis=0)
    recent = history[-RECENT_QUARTERS:]
    scale = median(np.abs(np.diff(recent, axis=0)))
    centre = median(recent)
    abs_deviations = np.abs(recent - centre)
    recent = np.where(
        abs_deviations > OUTLIER_THRESHOLD * (scale + median(abs_deviations)),
        centre,
        recent,
    )
    latest = recent[-1]
    features = [
        recent[:-1] - latest,
        median(diffs[-4::-4]),
        median(diffs[-1::-4]),
        median(history) - latest,
    ]
    return Samples.scaled(
        batch.per_point("kind", point_indices), latest, scale, features
    )
