"""Impute isolated missing quarters so that gaps do not distort yearly totals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, get, lit, when

from quartermill.functions.periods import quarter_index, year_and_quarter
from quartermill.models import regression
from quartermill.models.arrays import map_chunks, median
from quartermill.models.paths import SeriesBatch
from quartermill.models.regression import Samples
from quartermill.operators import quarters
from quartermill.workspace import truncate_lineage

# Number of years on either side of a gap used for same-quarter features.
CONTEXT_YEARS = 3
# Features exceeding this multiple of the median absolute change are treated as data errors.
OUTLIER_THRESHOLD = 6.0
_CONTEXT_QUARTERS = 4 * CONTEXT_YEARS + 1
_FEATURE_COUNT = 5

_ESTIMATE_SCHEMA = "series_id string, index bigint, midpoint double, hidden_value double, estimate double"


def fill_single_gaps(
    grid: DataFrame, registry: DataFrame, hide: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per single-quarter gap, with its neighbours' `midpoint` and an `estimate`.

    The model learns how observed values deviate from the midpoint of their neighbours. To evaluate
    it, pass a (year, quarter) as `hide`: those observations are held out of both training and
    prediction, and are reported as `hidden_value`. Annual averages are never used.
    """
    year, quarter = hide or (None, None)
    holdout_index = quarter_index(lit(year), lit(quarter).cast("int"))
    points = arrays_zip("indexes", "values")
    train_points = F.filter(
        points, lambda point: ~point["indexes"].eqNullSafe(holdout_index)
    )
    holdout_points = F.filter(points, lambda point: point["indexes"] == holdout_index)
    histories_df = quarters.collect_histories(grid).withColumns(
        {
            "hidden_value": get(holdout_points, 0)["values"],
            "indexes": train_points["indexes"],
            "values": train_points["values"],
        }
    )
    histories_df = truncate_lineage(regression.with_kind(histories_df, registry))
    coefficients = regression.train(
        histories_df.drop("hidden_value"), _build_training_samples, _FEATURE_COUNT
    )

    def impute_chunk(chunk: pa.RecordBatch) -> dict:
        paths = SeriesBatch(chunk)
        prev_indices = np.flatnonzero(np.diff(paths.position) == 2)
        samples = _build_samples(paths, prev_indices)
        return {
            "series_id": paths.per_point("series_id", prev_indices),
            "index": paths.index[prev_indices] + 1,
            "midpoint": samples.anchor,
            "hidden_value": paths.per_point("hidden_value", prev_indices),
            "estimate": samples.predict(coefficients),
        }

    return map_chunks(histories_df, impute_chunk, _ESTIMATE_SCHEMA).select(
        "series_id",
        *year_and_quarter(col("index")),
        "midpoint",
        when(col("index") == holdout_index, col("hidden_value")).alias("hidden_value"),
        "estimate",
    )


def _build_training_samples(paths: SeriesBatch) -> tuple[Samples, np.ndarray]:
    """Build samples and targets by masking each observation that has both adjacent quarters."""
    prev_indices = np.flatnonzero(paths.position[2:] - paths.position[:-2] == 2)
    return _build_samples(paths, prev_indices), paths.value[prev_indices + 1]


def _build_samples(paths: SeriesBatch, prev_indices: np.ndarray) -> Samples:
    """Build features for the quarter after each of `prev_indices` from its surrounding quarters.

    The features are the curvature of the series over two and three quarters on either side, and how
    the same quarter and the one half a year away deviate from their neighbours in nearby years.
    """
    window = paths.around(
        prev_indices, range(1 - _CONTEXT_QUARTERS, 2 + _CONTEXT_QUARTERS)
    )
    window[_CONTEXT_QUARTERS] = np.nan
    midpoint, *outer_midpoints = (
        window[_CONTEXT_QUARTERS - lag] / 2 + window[_CONTEXT_QUARTERS + lag] / 2
        for lag in (1, 2, 3)
    )
    residuals = window[1:-1] - (window[:-2] + window[2:]) / 2
    same_quarter_residuals = residuals[::4]
    features = np.vstack(
        [
            outer_midpoints - midpoint,
            median(same_quarter_residuals[CONTEXT_YEARS - 1 : CONTEXT_YEARS + 2]),
            median(same_quarter_residuals),
            median(residuals[2::4]),
        ]
    )
    scale = median(np.abs(np.diff(window, axis=0)))
    features[np.abs(features) > OUTLIER_THRESHOLD * scale] = np.nan
    return Samples.scaled(
        paths.per_point("kind", prev_indices), midpoint, scale, [features]
    )
