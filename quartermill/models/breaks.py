"""Detect structural breaks: persistent changes in the level or trend of a series.

Forward selection adds breaks one at a time while each substantially improves the likelihood.
Backward elimination then removes those that later breaks have made redundant.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quartermill.functions.periods import year_and_quarter
from quartermill.models.arrays import map_chunks
from quartermill.models.paths import SeriesBatch, detect_spikes
from quartermill.models.seasons import estimate_fixed_seasonality
from quartermill.models.segments import (
    BOTH_KIND_INDEX,
    BREAK_KINDS,
    LAGS,
    Segments,
    fit,
    compute_break_gains,
)
from quartermill.operators import quarters

# A change must persist for two years of observations to count as a break.
MIN_SEGMENT = 8
# Trends extend across at most about ten years of a gap, so a mistyped year has no leverage.
TREND_WINDOW = 40
# Threshold on twice the log-likelihood ratio; about 1% of series without a break reach it.
MIN_EVIDENCE = 22.0
# Additional evidence required to classify a break as both a level shift and a slope change.
MIN_EVIDENCE_FOR_BOTH = 12.0
SPIKE_DEVIATIONS = 5.0

_MEASURE_COLUMNS = ("level_shift", "slope_before", "slope_after", "evidence")
_BREAK_COLUMNS = ("series_id", "index", "break_kind", *_MEASURE_COLUMNS)
_BREAK_SCHEMA = "series_id string, index bigint, break_kind string, " + ", ".join(
    f"{name} double" for name in _MEASURE_COLUMNS
)


def detect_structural_breaks(
    grid: DataFrame, min_evidence: float = MIN_EVIDENCE
) -> DataFrame:
    """Return one row per structural break, dated to the first quarter of the new regime.

    `level_shift` is the jump at the break, and slopes are per year. `break_kind` is 'level', 'trend'
    or 'both'. `evidence` is twice the log-likelihood ratio against the model without this break.
    Seasonality and isolated outliers are removed first. Each series is fitted as a whole, in
    calendar time, so a change during a gap of any length is dated to the next observation.
    """

    def detect_chunk_breaks(chunk: pa.RecordBatch) -> dict:
        batch, rows = SeriesBatch(chunk), []
        for panel in batch.whole_panels(TREND_WINDOW):
            values = panel.values - estimate_fixed_seasonality(panel.values)
            values[detect_spikes(values, SPIKE_DEVIATIONS)] = np.nan
            series_ids = batch.per_point("series_id", panel.starts).to_pylist()
            quarter_indices = np.zeros(values.shape, int)
            quarter_indices[panel.cells] = batch.index[panel.points]
            for column, step, *details in find_breaks(values.T, min_evidence):
                rows.append(
                    (series_ids[column], quarter_indices[step, column], *details)
                )
        return {name: [row[i] for row in rows] for i, name in enumerate(_BREAK_COLUMNS)}

    breaks_df = map_chunks(
        quarters.collect_histories(grid), detect_chunk_breaks, _BREAK_SCHEMA
    )
    return breaks_df.select(
        "series_id", *year_and_quarter(col("index")), *_BREAK_COLUMNS[2:]
    )


def find_breaks(
    series: Sequence[np.ndarray], min_evidence: float = MIN_EVIDENCE
) -> Iterator[tuple]:
    """Yield each break's series index, quarter, kind, level shift, both slopes and evidence.

    Each array in `series` holds consecutive quarters, with NaN for missing values.
    """
    observed_indices = [np.flatnonzero(~np.isnan(values)) for values in series]
    lengths = np.array(list(map(len, observed_indices)))
    scales, (standardised, times) = np.zeros(len(series)), np.zeros(
        (2, len(series), lengths.max())
    )
    for i in np.flatnonzero(lengths >= 2 * MIN_SEGMENT):
        values = series[i][observed_indices[i]]
        if 1e-12 * np.abs(values).max() < (scale := values.std()) < np.inf:
            scales[i], standardised[i, : len(values)] = (
                scale,
                (values - values.mean()) / scale,
            )
            times[i, : len(values)] = observed_indices[i]

    start = np.zeros((len(series), 1), int)
    active = Segments(
        np.arange(len(series)),
        standardised,
        times,
        lengths,
        start,
        start + BOTH_KIND_INDEX,
    )
    active = active.take(scales > 0)
    while len(active):
        extended, score = _add_best_break(active)
        is_significant = score >= min_evidence
        yield from _prune_breaks(active.take(~is_significant), scales, min_evidence)
        active = extended.take(is_significant)


def _add_best_break(segments: Segments) -> tuple[Segments, np.ndarray]:
    """Add the best candidate break to each series and score it; -inf if no position is eligible."""
    positions = np.arange(segments.paths.shape[1])
    is_eligible = (
        np.abs(positions - segments.steps[..., None]).min(axis=1) >= MIN_SEGMENT
    )
    is_eligible &= positions <= segments.lengths[:, None] - MIN_SEGMENT
    current_fit = fit(segments)
    # An unmodelled break looks like autocorrelated noise, so also search assuming white noise.
    filters = (current_fit.noise_filter, np.eye(LAGS + 1)[np.zeros(len(segments), int)])
    steps = np.hstack(
        [
            np.where(is_eligible[:, None], compute_break_gains(segments, f), -1).argmax(
                2
            )
            for f in filters
        ]
    )
    kinds = np.broadcast_to(np.arange(steps.shape[1]) % len(BREAK_KINDS), steps.shape)

    log_likelihoods = [
        fit(segments.with_break(*candidate)).log_likelihood
        for candidate in zip(steps.T, kinds.T)
    ]
    evidence = 2 * (np.array(log_likelihoods) - current_fit.log_likelihood).T
    scores = np.where(
        is_eligible.any(1)[:, None],
        evidence - MIN_EVIDENCE_FOR_BOTH * (kinds == BOTH_KIND_INDEX),
        -np.inf,
    )
    best = np.arange(len(segments)), scores.argmax(axis=1)
    return segments.with_break(steps[best], kinds[best]), scores[best]


def _prune_breaks(
    segments: Segments, scales: np.ndarray, min_evidence: float
) -> Iterator[tuple]:
    """Drop each series' weakest break until the rest reach `min_evidence`, then yield them."""
    while len(segments) and (n_breaks := segments.steps.shape[1] - 1):
        full_fit = fit(segments)
        reduced_log_likelihoods = [
            fit(segments.without_break(i + 1)).log_likelihood for i in range(n_breaks)
        ]
        evidence = 2 * (full_fit.log_likelihood - np.array(reduced_log_likelihoods)).T
        all_significant = evidence.min(axis=1) >= min_evidence
        level_shifts, slope_changes = (full_fit.sizes.T * scales[segments.path_no]).mT
        slopes = 4 * slope_changes.cumsum(axis=1)
        for row in np.flatnonzero(all_significant):
            for i in range(1, n_breaks + 1):
                step = int(segments.times[row, segments.steps[row, i]])
                kind = BREAK_KINDS[segments.kinds[row, i]]
                estimates = level_shifts[row, i], slopes[row, i - 1], slopes[row, i]
                yield segments.path_no[row], step, kind, *estimates, evidence[
                    row, i - 1
                ]
        segments = segments.without_break(evidence.argmin(axis=1) + 1).take(
            ~all_significant
        )
