"""Penalised least-squares smoothing (Whittaker 1923) in linear time, vectorised across columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

FIRST_DIFFERENCE = (-1.0, 1.0)
SECOND_DIFFERENCE = (1.0, -2.0, 1.0)


def smooth(
    values: np.ndarray,
    weights: np.ndarray,
    in_bounds: np.ndarray,
    stencil: Sequence[float],
    smoothing: float,
) -> np.ndarray:
    """Find the z that minimises sum(w * (values - z)**2) + smoothing * sum(diff(z)**2) per column.

    A column ends where `in_bounds` becomes false; its result is 0 from there on. Zero-weight values
    are ignored and may be NaN. The normal equations form a banded system, which is solved by
    Gaussian elimination for all columns at once.
    """
    height, order = len(values), len(stencil) - 1
    result = np.zeros((height + order, values.shape[1]))
    result[:height] = np.where(in_bounds & (weights > 0), weights * values, 0.0)

    # bands[d, t] is the matrix entry in row t and column t + d.
    bands = np.zeros((order + 1, *result.shape))
    bands[0, :height] = np.where(in_bounds, weights, 1.0)
    penalty = smoothing * in_bounds[order:]
    for row in range(order + 1):
        for column in range(row, order + 1):
            term = stencil[row] * stencil[column] * penalty
            bands[column - row, row : row + height - order] += term

    for t in range(height):
        for offset in range(1, order + 1):
            factor = bands[offset, t] / bands[0, t]
            bands[: order + 1 - offset, t + offset] -= factor * bands[offset:, t]
            result[t + offset] -= factor * result[t]
    for t in reversed(range(height)):
        solved_sum = (bands[1:, t] * result[t + 1 : t + 1 + order]).sum(axis=0)
        result[t] = (result[t] - solved_sum) / bands[0, t]
    return result[:height]
