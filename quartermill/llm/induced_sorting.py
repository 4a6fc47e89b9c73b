"""Build suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A suffix is *S-type* if it sorts before the next shorter suffix and *L-type* otherwise. An S-type
suffix directly after an L-type one is an *LMS* (leftmost S-type) suffix, stored in `seeds`. Given
the sorted LMS suffixes, an ascending pass over a disk-backed priority queue induces the L-type
order, and a descending pass induces the S-type order. The LMS suffixes are sorted by ranking the
LMS substrings and recursively sorting the suffixes of the rank sequence.

Each queued tuple holds a suffix's key, its position, and its LCP with the previous tuple. All
text-sized arrays are stored in the scratch directory and processed block by block. Unlike in the
paper, preceding symbols are read from the memory-mapped text instead of being stored in the
tuples, so performance depends on the text fitting in the page cache.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import partial

import numpy as np

from quartermill.llm.spilling import ScratchSpace, SpillingQueue, sort_by

MAX_SYMBOLS = 1 << 30
KEY, POSITION, SHARED = range(3)
MIN_LOOKAHEAD = 512
# Recursion stops once the LMS substring ranks are unique or fit in this many blocks of memory.
BLOCKS_IN_MEMORY = 8


def build_suffix_array(
    symbols: np.ndarray, scratch: ScratchSpace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP of each suffix with the previous one in sorted order.

    `symbols` must end with a 0 sentinel that appears nowhere else.
    """
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(
            f"Positions are 32-bit, so a text may have {MAX_SYMBOLS} symbols."
        )
    if len(symbols) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.int32)
    text = _TypedText(symbols, scratch)
    _, order, lcps = text.induce(text.sorted_seeds())
    # Induction compares (symbol, type) pairs, so its LCPs can omit a final run of equal symbols.
    _extend_all_lcps(symbols, order, lcps, scratch)
    return order, lcps


class _TypedText:
    """A text encoded as `codes` (2 * symbol, plus 1 if S-type), with LMS positions in `seeds`."""

    def __init__(self, symbols: np.ndarray, scratch: ScratchSpace):
        self.scratch = scratch
        self.top = 2 * int(symbols.max()) + 1
        code_dtype = np.uint16 if self.top < 1 << 16 else np.int32
        self.codes = codes = scratch.zeros(len(symbols), dtype=code_dtype)
        codes[-1] = 1
        for block in reversed(list(scratch.blocks(len(symbols) - 1))):
            diffs = np.diff(symbols[block.start : block.stop + 1].astype(np.int32))
            next_change = np.where(diffs, np.arange(len(diffs)), len(diffs))
            next_change = np.minimum.accumulate(next_change[::-1])[::-1]
            is_s_type = np.append(diffs > 0, codes[block.stop] & 1)[next_change]
            codes[block] = 2 * symbols[block].astype(code_dtype) + is_s_type
        lms_positions = scratch.zeros(len(symbols) // 2)
        count = 0
        for block in scratch.blocks(len(symbols), 1):
            block_lms = (
                np.flatnonzero(codes[block] & 1 > _previous_values(codes, block) & 1)
                + block.start
            )
            lms_positions[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
        self.seeds = lms_positions[:count]

    def sorted_seeds(self) -> SpillingQueue:
        """Return a queue of the LMS suffixes in sorted order, with their LCPs."""
        ranks, order = self._named_stretches()
        if ranks[order[-1]] + 1 == len(ranks):
            rank_lcps = self.scratch.zeros(len(ranks))
        elif len(ranks) <= BLOCKS_IN_MEMORY * self.scratch.block:
            order, rank_lcps = _build_suffix_array_in_memory(ranks, self.scratch)
        else:
            order, rank_lcps = build_suffix_array(ranks, self.scratch)
        sorted_run = self.scratch.zeros(3, len(ranks))
        for block in self.scratch.blocks(len(ranks)):
            sorted_run[POSITION, block] = self.seeds.take(order[block])
            sorted_run[KEY, block] = self.codes.take(sorted_run[POSITION, block])
            first_mismatch = self.seeds.take(order[block] + rank_lcps[block])
            sorted_run[SHARED, block] = first_mismatch - sorted_run[POSITION, block]
        _extend_all_lcps(
            self.codes, sorted_run[POSITION], sorted_run[SHARED], self.scratch
        )
        queue = self._queue()
        queue.start_with(sorted_run)
        return queue

    def induce(self, queue: SpillingQueue) -> np.ndarray:
        """Induce the tuples of all suffixes, in ascending order, from a queue of LMS suffixes."""
        l_tuples = self._drain(queue, downwards=False)
        # For the descending pass, invert the keys and take each LCP against the next larger suffix.
        for block in self.scratch.blocks(l_tuples.shape[1] - 1):
            l_tuples[KEY, block] = self.top - l_tuples[KEY, block]
            l_tuples[SHARED, block] = l_tuples[SHARED, block.start + 1 : block.stop + 1]
        sorted_run = self.scratch.zeros(3, l_tuples.shape[1] - 1)
        sorted_run[:] = l_tuples[:, -2::-1]
        queue = self._queue()
        queue.start_with(sorted_run)
        del l_tuples, sorted_run
        tuples = self._drain(queue, downwards=True)
        for block in self.scratch.blocks(len(self.codes)):
            tuples[SHARED, block] = tuples[SHARED, block.start + 1 : block.stop + 1]
        tuples[POSITION, -2] = len(self.codes) - 1
        return tuples[:, -2::-1]

    def _queue(self) -> SpillingQueue:
        return SpillingQueue(self.scratch, 3, len(self.codes), self.codes.dtype)

    def _drain(self, queue: SpillingQueue, downwards: bool) -> np.ndarray:
        """Pop every tuple, pushing its predecessor if L-type (ascending) or S-type (descending).

        Returns the popped tuples followed by an all-zero tuple; the ascending pass omits LMS
        suffixes. The 0 sentinel is induced last, at position -1.
        """
        popped = self.scratch.zeros(3, len(self.codes) + 1)
        n_popped = 0
        count = 0
        minima = _RunningMinima(self.scratch.zeros(self.top + 1))
        while (tuples := queue.peek(2 * count + MIN_LOOKAHEAD)).size:
            keys = self.codes.take(tuples[POSITION] - 1)
            keys = self.top - keys if downwards else keys
            should_induce = keys & 1 == 0
            # Pop in bulk, stopping at the first tuple that would sort after a newly induced one.
            min_induced_key = np.minimum.accumulate(
                np.where(should_induce, keys, self.top)
            )
            count = np.count_nonzero(tuples[KEY] <= min_induced_key)
            tuples = tuples[:, :count]
            queue.drop(count)

            source_indices = should_induce[:count].nonzero()[0]
            source_indices = source_indices.take(
                queue.order_of(keys.take(source_indices))
            )
            induced = np.empty((3, len(source_indices)), np.int32)
            induced[KEY] = keys.take(source_indices)
            induced[POSITION] = tuples[POSITION].take(source_indices) - 1
            induced[SHARED] = 1 + minima.since_last(
                tuples[SHARED], source_indices, induced[KEY]
            )
            queue.push(induced)

            if not downwards:
                tuples = tuples.compress(tuples[KEY] & 1 == 0, axis=1)
            popped[:, n_popped : n_popped + tuples.shape[1]] = tuples
            n_popped += tuples.shape[1]
        return popped[:, : n_popped + 1]

    def _named_stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the dense rank of each LMS substring and the substring indices in sorted order."""
        ranks = self.scratch.zeros(len(self.seeds))
        order = self._sorted_stretches()
        for block in self.scratch.blocks(len(order), 1):
            current = self.seeds.take(order[block])
            previous = self.seeds.take(_previous_values(order, block))
            lengths = self._stretch_lengths(order[block])
            differs = (
                _extend_lcps(
                    self.codes, current, previous, np.zeros_like(current), lengths
                )
                < lengths
            )
            ranks[order[block]] = ranks[order[block.start - 1]] + np.cumsum(differs)
        return ranks, order

    def _stretch_lengths(self, lms_indices: np.ndarray) -> np.ndarray:
        return (
            self.seeds.take(lms_indices + 1, mode="clip")
            + 1
            - self.seeds.take(lms_indices)
        )

    def _sorted_stretches(self) -> np.ndarray:
        """Sort the LMS substrings by LSD radix sort, relying on none being a prefix of another."""
        order = self.scratch.zeros(len(self.seeds))
        for block in self.scratch.blocks(len(order)):
            order[block] = np.arange(block.start, block.stop)
        sort_by(order, self._stretch_lengths, self.scratch)
        for offset in reversed(range(self._stretch_lengths(order[-1]))):
            active_indices = order[
                bisect_right(order, offset, key=self._stretch_lengths) :
            ]
            sort_by(active_indices, partial(self._codes_at, offset), self.scratch)
        return order

    def _codes_at(self, offset: int, lms_indices: np.ndarray) -> np.ndarray:
        return self.codes.take(self.seeds.take(lms_indices) + offset)


def _build_suffix_array_in_memory(
    symbols: np.ndarray, scratch: ScratchSpace
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling. `symbols` must contain a duplicate."""
    ranks, length = symbols.copy(), 1
    while ranks.max() + 1 < len(ranks):
        pairs = ranks.astype(np.int64) << 32 | np.roll(ranks, -length)
        order = pairs.argsort().astype(np.int32)
        pairs = pairs[order]
        ranks[order[1:]] = np.cumsum(pairs[1:] != pairs[:-1], dtype=np.int32)
        length *= 2
    lcps = np.zeros_like(order)
    _extend_all_lcps(symbols, order, lcps, scratch)
    return order, lcps


def _extend_all_lcps(
    text: np.ndarray, order: np.ndarray, lcps: np.ndarray, scratch: ScratchSpace
) -> None:
    for block in scratch.blocks(len(order), 1):
        lcps[block] = _extend_lcps(
            text, order[block], _previous_values(order, block), lcps[block]
        )


class _RunningMinima:
    """Track the LCP of each popped suffix with the last one that induced the same key.

    This is the minimum LCP of the tuples popped since then. Past values are held in a monotonic
    stack, which retains only those smaller than every later value.
    """

    def __init__(self, first_rank_by_key: np.ndarray):
        self.first_rank_by_key = first_rank_by_key
        self.ranks = np.zeros(1, np.int32)
        self.values = np.full(1, -1, np.int32)

    def since_last(
        self, lcps: np.ndarray, source_indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Append `lcps` and return each source's minimum LCP since its key was last induced.

        `keys` must be sorted. The result is -1 for the first occurrence of a key.
        """
        values = np.concatenate([self.values, lcps])
        next_rank = self.ranks[-1] + 1
        stops = source_indices + (len(self.values) + 1)
        starts = self.ranks.searchsorted(self.first_rank_by_key.take(keys))
        np.copyto(starts[1:], stops[:-1], where=keys[1:] == keys[:-1])
        self.first_rank_by_key[keys] = source_indices + (next_rank + 1)

        ranks = np.arange(
            next_rank - len(self.ranks), next_rank + len(lcps), dtype=np.int32
        )
        ranks[: len(self.ranks)] = self.ranks
        keep_mask = np.ones(len(values), bool)
        np.less(
            values[:-1], np.minimum.accumulate(values[:0:-1])[::-1], out=keep_mask[:-1]
        )
        self.ranks, self.values = ranks[keep_mask], values[keep_mask]
        return _range_minima(values, starts, stops)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over `values` using a sparse table."""
    powers = np.frexp(stops - starts)[1] - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = prev_row = values
    for power, row in enumerate(table[1:]):
        half = 1 << power
        prev_row = np.minimum(
            prev_row[:-half], prev_row[half:], out=row[: len(prev_row) - half]
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << powers)),
    )


def _previous_values(values: np.ndarray, block: slice) -> np.ndarray:
    return values[block.start - 1 : block.stop - 1]


def _extend_lcps(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcps: np.ndarray,
    stop_lengths: np.ndarray | None = None,
) -> np.ndarray:
    """Return the LCP of each pair of distinct suffixes, resuming comparison from `known_lcps`."""
    lcps, active, width = known_lcps.copy(), np.arange(len(known_lcps)), 1
    while len(active):
        offsets = lcps.take(active) + np.arange(width)[:, None]
        left_symbols, right_symbols = (
            text.take(side.take(active) + offsets, mode="clip")
            for side in (left, right)
        )
        matches = (
            np.logical_and.accumulate(left_symbols == right_symbols)
            if width > 1
            else left_symbols == right_symbols
        )
        lcps[active] += matches.sum(axis=0, dtype=np.int32)
        active = active.compress(matches[-1])
        if stop_lengths is not None:
            active = active.compress(lcps.take(active) < stop_lengths.take(active))
        width = max(1, min(2 * width, len(known_lcps) // (8 * len(active) + 1)))
    return lcps
