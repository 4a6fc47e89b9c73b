"""Disk-backed arrays and a priority queue for tasks whose data may not fit in memory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from quartermill.llm.batches import lengths_to_offsets

SAMPLES_PER_BLOCK = 64


@dataclass(frozen=True)
class ScratchSpace:
    """Task-local storage that spills arrays longer than `block` to `folder`, if one is set.

    The files are anonymous, so they are freed with their arrays, even if the task is killed.
    """

    folder: str | None = None
    block: int = 1 << 16

    def zeros(self, *shape: int, dtype: np.dtype = np.int32) -> np.ndarray:
        """Allocate a zero-filled array, backed by a sparse memory-mapped file if it spills."""
        if self.folder is None or shape[-1] <= self.block:
            return np.zeros(shape, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=shape))

    def blocks(self, stop: int, start: int = 0) -> Iterator[slice]:
        """Iterate over consecutive slices small enough to process in memory."""
        return (
            slice(pos, min(pos + self.block, stop))
            for pos in range(start, stop, self.block)
        )


class SpillingQueue:
    """An external priority queue of tuples, stored as int32 array columns with keys in row 0.

    Tuples are ordered by ascending key, with ties in insertion order. New tuples are buffered and
    spilled as sorted runs. Reads use only an in-memory front buffer of about one block, which sorts
    before everything on disk, and the late arrivals within its key range. These two are lazily
    merged into a head buffer as the caller peeks. At most `capacity` tuples can be pushed over the
    queue's lifetime.
    """

    def __init__(
        self, scratch: ScratchSpace, n_fields: int, capacity: int, key_dtype: np.dtype
    ):
        self._block = scratch.block
        self._key_type = key_dtype
        self._unwritten = scratch.zeros(n_fields, capacity)
        self._head = self._front = self._late = np.zeros((n_fields, 0), np.int32)
        self._front_limit = np.int32(0)
        self._runs: list[np.ndarray] = []
        self._recent: list[np.ndarray] = []
        self._n_recent = 0

    def order_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices that stably sort `keys`."""
        return keys.astype(self._key_type, copy=False).argsort(kind="stable")

    def start_with(self, sorted_run: np.ndarray) -> None:
        """Initialize an unused queue with a sorted run of any length, without copying it."""
        self._runs = [sorted_run]

    def push(self, tuples: np.ndarray) -> None:
        """Add a block of tuples, which must already be sorted by key."""
        has_front = self._head.size or self._front.size
        if has_front and (n_late := tuples[0].searchsorted(self._front_limit)):
            self._late = self._merged([self._late, tuples[:, :n_late]])
            tuples = tuples[:, n_late:]
        if tuples.size:
            self._recent.append(tuples)
            self._n_recent += tuples.shape[1]
        if self._n_recent >= self._block:
            self._spill()

    def peek(self, count: int) -> np.ndarray:
        """Return up to `count` leading tuples. The result is empty only if the queue is."""
        if not self._head.size and not self._front.size and not self._refill():
            return self._head
        if (n_missing := count - self._head.shape[1]) > 0:
            self._head = np.concatenate(
                [self._head, self._front[:, :n_missing]], axis=1
            )
            self._front = self._front[:, n_missing:]
        if n_to_merge := self._late[0].searchsorted(self._head[0, -1]):
            self._head = self._merged([self._head, self._late[:, :n_to_merge]])
            self._late = self._late[:, n_to_merge:]
        return self._head[:, :count]

    def drop(self, count: int) -> None:
        """Remove the first `count` tuples returned by the last `peek`."""
        self._head = self._head[:, count:]

    def _merged(self, parts: list[np.ndarray]) -> np.ndarray:
        tuples = np.concatenate(parts, axis=1)
        return tuples.take(self.order_of(tuples[0]), axis=1)

    def _spill(self) -> None:
        if self._recent:
            run, self._unwritten = np.hsplit(self._unwritten, [self._n_recent])
            run[:] = self._merged(self._recent)
            self._runs.append(run)
            self._recent, self._n_recent = [], 0

    def _refill(self) -> bool:
        """Load about one block from the runs, up to a sampled pivot. Return False if exhausted."""
        self._spill()
        self._runs = [run for run in self._runs if run.size]
        if not self._runs:
            return False
        stride = -(-self._block // SAMPLES_PER_BLOCK)
        samples = [run[0, stride - 1 : self._block : stride] for run in self._runs]
        keys = np.concatenate(samples)
        if len(keys) < self._block // stride:
            split_points = [run.shape[1] for run in self._runs]
        else:
            pivot_idx = self.order_of(keys)[self._block // stride - 1]
            sample_offsets = lengths_to_offsets([len(sample) for sample in samples])
            pivot_key = keys[pivot_idx]
            pivot_run_idx = int(sample_offsets.searchsorted(pivot_idx, "right")) - 1
            split_points = [
                run[0].searchsorted(
                    pivot_key, "right" if run_idx < pivot_run_idx else "left"
                )
                for run_idx, run in enumerate(self._runs)
            ]
            split_points[pivot_run_idx] = (
                pivot_idx - sample_offsets[pivot_run_idx] + 1
            ) * stride
        self._front = self._merged(
            [run[:, :split] for run, split in zip(self._runs, split_points)]
        )
        self._front_limit = self._front[0, -1]
        self._runs = [run[:, split:] for run, split in zip(self._runs, split_points)]
        return True


def sort_by(
    values: np.ndarray,
    key_func: Callable[[np.ndarray], np.ndarray],
    scratch: ScratchSpace,
) -> None:
    """Stably sort int32 `values` in place using a `SpillingQueue`."""
    queue = SpillingQueue(scratch, 2, len(values), key_func(values[:0]).dtype)
    for block in scratch.blocks(len(values)):
        keys = key_func(values[block])
        queue.push(np.stack([keys, values[block]]).take(queue.order_of(keys), axis=1))
    while count := (head := queue.peek(scratch.block)).shape[1]:
        values[:count], values = head[1], values[count:]
        queue.drop(count)
