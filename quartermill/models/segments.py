"""Piecewise linear regression with autoregressive (AR) noise, vectorised across series.

This is the intervention model of Tsay (1988). Modelling the noise prevents business cycles and
random drift from being detected as breaks. Every array has one row per series, with points along
the last axis. Segments are linear in calendar time. The noise at each point depends on the
preceding points; lags that span a gap are down-weighted as if the noise were a random walk.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# A break adds a step, a ramp, or both. A series' first segment counts as both, at position 0.
BREAK_KINDS = ("level", "trend", "both")
BOTH_KIND_INDEX = BREAK_KINDS.index("both")
_TERMS_BY_KIND = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]])

LAGS = 2
_MIN_VARIANCE = 1e-6
_RIDGE_PENALTY = 1e-9


@dataclass(frozen=True)
class Segments:
    """Standardised series (`paths`) with their `times`, `lengths` and an equal number of breaks."""

    path_no: np.ndarray
    paths: np.ndarray
    times: np.ndarray
    lengths: np.ndarray
    steps: np.ndarray
    kinds: np.ndarray

    def __len__(self) -> int:
        return len(self.paths)

    def weights(self) -> np.ndarray:
        """Return each point's innovation weight; zero for the first `LAGS` points and padding."""
        missing = self.times - np.roll(self.times, LAGS, axis=1) - LAGS
        position = np.arange(self.times.shape[1])
        return ((position >= LAGS) & (position < self.lengths[:, None])) / np.sqrt(
            1 + missing.clip(0)
        )

    def take(self, indexer: np.ndarray) -> Segments:
        """Return the series selected by `indexer`."""
        return Segments(*(array[indexer] for array in vars(self).values()))

    def with_break(self, step: np.ndarray, kind: np.ndarray) -> Segments:
        """Return a copy with one break added to each series, keeping breaks in time order."""
        steps = np.column_stack([self.steps, step])
        kinds = np.column_stack([self.kinds, kind])
        return replace(self, steps=steps, kinds=kinds)._picked(steps.argsort(axis=1))

    def without_break(self, place: np.ndarray | int) -> Segments:
        """Return a copy with the break at the 1-based index `place` removed from each series."""
        indices = np.arange(self.steps.shape[1] - 1) + np.zeros((len(self), 1), int)
        return self._picked(indices + (indices >= np.reshape(place, (-1, 1))))

    def _picked(self, indices: np.ndarray) -> Segments:
        steps, kinds = (
            np.take_along_axis(array, indices, 1) for array in (self.steps, self.kinds)
        )
        return replace(self, steps=steps, kinds=kinds)


@dataclass(frozen=True)
class Fit:
    """Each break's step and ramp coefficients (`sizes`), with the AR filter and log-likelihood."""

    sizes: np.ndarray
    noise_filter: np.ndarray
    log_likelihood: np.ndarray


def fit(segments: Segments) -> Fit:
    """Fit the segments and the AR noise alternately (Cochrane-Orcutt) from one set of moments."""
    design = _build_lagged_design(segments)
    stacked = design.reshape(len(design), -1, design.shape[-1])
    moments = (stacked @ stacked.mT).reshape(len(design), *design.shape[1:3] * 2)
    weights = _solve_least_squares(moments[:, 0, :, 0])
    for _ in range(2):
        noise_moments = np.einsum("pi,paibj,pj->pab", weights, moments, weights)
        noise_filter = _solve_least_squares(
            noise_moments, segments.lengths * _MIN_VARIANCE
        )
        whitened_moments = np.einsum(
            "pa,paibj,pb->pij", noise_filter, moments, noise_filter
        )
        weights = _solve_least_squares(whitened_moments)
    sample_count = segments.lengths - LAGS
    rss = np.einsum("pi,pij,pj->p", weights, whitened_moments, weights).clip(min=0)
    variance = (
        rss / (sample_count - _TERMS_BY_KIND[segments.kinds].sum(axis=(1, 2)))
        + _MIN_VARIANCE
    )
    sizes = -weights[:, 1:].reshape(len(design), -1, 2)
    return Fit(sizes, noise_filter, -sample_count / 2 * np.log(variance))


def compute_break_gains(segments: Segments, noise_filter: np.ndarray) -> np.ndarray:
    """Compute the drop in residual sum of squares from adding a break, per kind and position.

    A candidate is zero before its start and linear afterwards, so its dot products with any
    vector are suffix sums, and all candidates are scored in linear time.
    """
    whitened = _apply_noise_filter(_build_lagged_design(segments), noise_filter)
    moments = whitened @ whitened.mT
    weights = segments.weights()[:, None]
    times = segments.times[:, None]
    back_filtered = _apply_noise_filter(
        _stack_lags((whitened * weights)[..., ::-1]), noise_filter
    )[..., ::-1]
    step_products = _reverse_cumsum(back_filtered)
    products = np.stack(
        [step_products, _reverse_cumsum(back_filtered * times) - times * step_products],
        axis=1,
    )
    step_score, ramp_score = np.einsum(
        "pi,pcit->cpt", _solve_least_squares(moments), products
    )

    # Project out the part of each candidate that the existing segments already explain.
    candidate_moments = _candidate_moments(segments, noise_filter)
    projection = (
        np.linalg.inv(_add_ridge_penalty(moments, _RIDGE_PENALTY))[:, None]
        @ products[:, :, 1:]
    )
    (step, cross), (_, ramp) = candidate_moments - np.einsum(
        "pcit,pdit->cdpt", products[:, :, 1:], projection
    )
    step = step + _RIDGE_PENALTY
    ramp = ramp + _RIDGE_PENALTY
    extra_ramp_gain = (ramp_score - step_score * cross / step) ** 2 / (
        ramp - cross**2 / step
    )
    return np.stack(
        [
            step_score**2 / step,
            ramp_score**2 / ramp,
            step_score**2 / step + extra_ramp_gain,
        ],
        axis=1,
    )


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return values[..., ::-1].cumsum(axis=-1)[..., ::-1]


def _candidate_moments(segments: Segments, noise_filter: np.ndarray) -> np.ndarray:
    """Compute the 2x2 Gram matrix of the filtered step and ramp for each start position."""
    times = segments.times
    squared_weights = segments.weights() ** 2
    products = np.zeros((2, 2, *times.shape))
    for offset in range(LAGS + 1):
        # At `offset` points after a candidate's start, only filter lags up to `offset` contribute.
        truncated_filter = noise_filter * (np.arange(LAGS + 1) <= offset)
        step = truncated_filter.sum(axis=1, keepdims=True)
        filtered_times = _apply_noise_filter(
            _stack_lags(times[:, None]), truncated_filter
        )[:, 0]
        origin = step * times
        terms = np.stack(
            [
                squared_weights,
                squared_weights * filtered_times,
                squared_weights * filtered_times**2,
            ]
        )
        moment_0, moment_1, moment_2 = np.roll(
            _reverse_cumsum(terms) if offset == LAGS else terms, -offset, axis=-1
        )
        cross = step * (moment_1 - origin * moment_0)
        ramp = moment_2 - origin * (2 * moment_1 - origin * moment_0)
        products += [[step**2 * moment_0, cross], [cross, ramp]]
    return products


def _stack_lags(values: np.ndarray) -> np.ndarray:
    """Stack the values at lags 0 to `LAGS` along a new second axis."""
    lagged = np.zeros((len(values), LAGS + 1, *values.shape[1:]))
    for lag in range(LAGS + 1):
        lagged[:, lag, :, lag:] = values[..., : values.shape[-1] - lag]
    return lagged


def _build_lagged_design(segments: Segments) -> np.ndarray:
    """Build the lagged, weighted design matrix: the series, then each break's step and ramp."""
    values, times = segments.paths, segments.times
    elapsed = (
        times[:, None] - np.take_along_axis(times, segments.steps, axis=1)[..., None]
    )
    terms = (
        np.stack([elapsed >= 0, elapsed.clip(min=0)], axis=-2)
        * _TERMS_BY_KIND[segments.kinds][..., None]
    )
    design = np.hstack(
        [values[:, None], terms.reshape(len(terms), -1, values.shape[1])]
    )
    return _stack_lags(design) * segments.weights()[:, None, None]


def _apply_noise_filter(lagged: np.ndarray, noise_filter: np.ndarray) -> np.ndarray:
    return np.einsum("pa,pait->pit", noise_filter, lagged)


def _add_ridge_penalty(moments: np.ndarray, ridge: np.ndarray | float) -> np.ndarray:
    return moments[:, 1:, 1:] + np.reshape(ridge, (-1, 1, 1)) * np.eye(
        moments.shape[1] - 1
    )


def _solve_least_squares(
    moments: np.ndarray, ridge: np.ndarray | float = _RIDGE_PENALTY
) -> np.ndarray:
    """Regress the first variable on the rest; return the residual weights `[1, -coefficients]`."""
    coefficients = np.linalg.solve(
        _add_ridge_penalty(moments, ridge), moments[:, 1:, :1]
    )[..., 0]
    return np.column_stack([np.ones(len(moments)), -coefficients])
