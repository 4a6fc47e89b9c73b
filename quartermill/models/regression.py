"""Robust linear models trained across all series, one for each kind of series."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, lit

from quartermill.models.arrays import sum_chunks
from quartermill.models.paths import SeriesBatch
from quartermill.operators.registry import single_code_agg
from quartermill.sources.tables import DURATION_CODES, SEASONAL_CODES

KIND_COUNT = (len(DURATION_CODES) + 1) * (len(SEASONAL_CODES) + 1)
IRLS_ITERATIONS = 3
# In units of a series' typical change: errors below SMALL_ERROR are weighted equally, and
# samples with a feature beyond USUAL_FEATURE are down-weighted.
SMALL_ERROR, USUAL_FEATURE = 0.2, 4.0
# Each kind's model is shrunk towards the pooled model with the weight of this many samples.
SHRINKAGE = 20.0


@dataclass(frozen=True)
class Samples:
    """Model inputs. A prediction is `anchor` + `scale` * (`features` . coefficients).

    Features are in units of `scale`, the series' typical change, so series of any magnitude can
    train the same model.
    """

    kind: np.ndarray
    anchor: np.ndarray
    scale: np.ndarray
    features: np.ndarray

    @classmethod
    def scaled(
        cls, kind: pa.Array, anchor: np.ndarray, scale: np.ndarray, features: list
    ) -> Samples:
        """Build samples by dividing raw features by `scale`. Non-finite features become 0."""
        scaled_features = np.nan_to_num(np.vstack(features) / scale, posinf=0, neginf=0)
        return cls(kind.to_numpy(), anchor, scale, scaled_features.T)

    def predict(self, coefficients: np.ndarray) -> np.ndarray:
        """Return a prediction per sample, falling back to the anchor if it is not finite."""
        adjustments = (self.features * coefficients[self.kind]).sum(axis=1)
        predictions = self.anchor + self.scale * adjustments
        return np.where(np.isfinite(predictions), predictions, self.anchor)


def with_kind(histories: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `kind`, an integer encoding of unit and seasonal adjustment, including unknown codes."""

    def encode(column: str, codes: tuple[str, ...]) -> Column:
        return coalesce(
            array_position(lit(list(codes)), single_code_agg(column, codes)), lit(0)
        )

    unit = encode("duration_code", DURATION_CODES)
    adjustment = encode("seasonal", SEASONAL_CODES)
    kind = unit * (len(SEASONAL_CODES) + 1) + adjustment
    kinds = registry.groupBy("series_id").agg(kind.alias("kind"))
    return histories.join(kinds, "series_id", "left").fillna({"kind": 0})


def train(
    histories: DataFrame,
    build_training_data: Callable[[SeriesBatch], tuple[Samples, np.ndarray]],
    feature_count: int,
) -> np.ndarray:
    """Fit coefficients for each kind by approximately minimising the absolute error.

    `build_training_data` returns a chunk's samples and their targets. Each pass of iteratively
    reweighted least squares is one Spark job that returns only the normal equations. Absolute
    error keeps the model robust to outliers such as misplaced decimal points.
    """
    coefficients = np.zeros((KIND_COUNT, feature_count))
    shape = (KIND_COUNT, feature_count, feature_count + 1)

    def build_normal_equations(chunk: pa.RecordBatch) -> np.ndarray:
        samples, targets = build_training_data(SeriesBatch(chunk))
        errors = np.abs(targets - samples.predict(coefficients)) / samples.scale
        leverage = np.abs(samples.features).max(axis=1) / USUAL_FEATURE
        weights = 1 / errors.clip(min=SMALL_ERROR) / leverage.clip(min=1) ** 2
        augmented = np.column_stack(
            [samples.features, (targets - samples.anchor) / samples.scale]
        )
        is_valid = np.isfinite(augmented[:, -1]) & (weights > 0)
        sums = np.zeros(shape)
        for kind in np.unique(samples.kind):
            mask = is_valid & (samples.kind == kind)
            sums[kind] = (samples.features[mask].T * weights[mask]) @ augmented[mask]
        return sums

    penalty = SHRINKAGE * np.eye(feature_count)
    for _ in range(IRLS_ITERATIONS):
        sums = sum_chunks(histories, build_normal_equations, shape)
        xtx, xty = sums[:, :, :-1], sums[:, :, -1:]
        pooled = np.linalg.solve(xtx.sum(axis=0) + penalty, xty.sum(axis=0))
        coefficients = np.linalg.solve(xtx + penalty, xty + penalty @ pooled)[:, :, 0]
    return coefficients
