"""Flat array representation of a chunk of series histories, for vectorising across series."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quartermill.models.arrays import flat, median, parent_indices

# Exceeds the distance between the quarter indexes of any two 32-bit years.
_SERIES_STRIDE = 1 << 36
_MIN_PANEL_LENGTH = 16
# Median absolute deviation of a normal distribution, in standard deviations.
MAD_PER_SIGMA = 0.6745


@dataclass(frozen=True)
class Panel:
    """Runs of consecutive quarters as a padded matrix: one column per run, one row per quarter.

    `values` is NaN in gaps and in the padding after a run; `inside` is false in the padding. Point
    `points[i]` of the chunk is at `values[cells][i]`; `starts` holds each column's first point.
    """

    values: np.ndarray
    inside: np.ndarray
    points: np.ndarray
    cells: tuple[np.ndarray, np.ndarray]
    starts: np.ndarray


class SeriesBatch:
    """The points of a chunk of `collect_histories` rows, ordered by series and time.

    `owner` is the chunk row of each point. `position` maps all points to a single axis on which
    consecutive quarters of a series are one apart and different series are far apart.
    """

    def __init__(self, chunk: pa.RecordBatch):
        self.chunk = chunk
        self.owner = parent_indices(chunk["indexes"])
        self.index = flat(chunk["indexes"])
        self.value = flat(chunk["values"])
        self.position = self.owner * _SERIES_STRIDE + self.index

    def per_point(
        self, column: str, points: np.ndarray | slice = slice(None)
    ) -> pa.Array:
        """Return the value of a series-level column for each of the given points."""
        return self.chunk[column].take(self.owner[points])

    def around(self, points: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
        """Look up values at quarter offsets from the points: one row per offset, NaN if missing."""
        targets = np.add.outer(np.array(list(offsets)), self.position[points])
        indices = np.searchsorted(self.position, targets).clip(
            max=len(self.position) - 1
        )
        return np.where(self.position[indices] == targets, self.value[indices], np.nan)

    def panels(self, max_gap: int = 0) -> Iterator[Panel]:
        """Build panels, splitting series at gaps of more than `max_gap` quarters."""
        return self._panels(self.position, np.diff(self.position) > max_gap + 1)

    def whole_panels(self, max_gap: int) -> Iterator[Panel]:
        """Build panels of unsplit series. Long gaps shrink by whole years to keep seasons aligned."""
        distances = np.diff(self.position)
        distances = np.minimum(distances, max_gap + (distances - max_gap) % 4)
        return self._panels(np.append(0, distances.cumsum()), np.diff(self.owner) > 0)

    def _panels(self, times: np.ndarray, is_boundary: np.ndarray) -> Iterator[Panel]:
        """Bucket runs into panels by length, so one long series does not pad all the others."""
        is_start = np.append(True, is_boundary)
        run_ids = np.cumsum(is_start) - 1
        starts = np.flatnonzero(is_start)
        offsets = times - times[starts][run_ids]
        lengths = np.maximum.reduceat(offsets, starts) + 1
        heights = 1 << np.ceil(np.log2(lengths.clip(min=_MIN_PANEL_LENGTH))).astype(int)
        for height in np.unique(heights):
            in_panel = heights == height
            points = np.flatnonzero(in_panel[run_ids])
            cells = offsets[points], (np.cumsum(in_panel) - 1)[run_ids[points]]
            values = np.full((height, in_panel.sum()), np.nan)
            values[cells] = self.value[points]
            in_bounds = np.arange(height)[:, None] < lengths[in_panel]
            yield Panel(values, in_bounds, points, cells, starts[in_panel])


def centred_windows(values: np.ndarray) -> np.ndarray:
    """Stack a panel's values at offsets of -2 to +2 quarters along a new first axis."""
    padded = np.pad(values, ((2, 2), (0, 0)), constant_values=np.nan)
    return np.stack([padded[shift : shift + len(values)] for shift in range(5)])


def yearly_average(values: np.ndarray) -> np.ndarray:
    """Return the centred 2x4 moving average, which weights the four quarters equally."""
    return np.tensordot(np.array([1, 2, 2, 2, 1]) / 8, centred_windows(values), 1)


def detect_spikes(values: np.ndarray, threshold: float) -> np.ndarray:
    """Flag values more than `threshold` typical quarterly changes away from the rolling median.

    A rolling median tracks level shifts, so only spikes of up to two quarters are flagged.
    """
    robust_scale = median(np.abs(np.diff(values, axis=0))) / MAD_PER_SIGMA
    return np.abs(values - median(centred_windows(values))) > threshold * robust_scale
