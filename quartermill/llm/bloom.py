"""A log-frequency Bloom filter (Talbot and Osborne, 2007) with independently built shards.

A key with quantised count `level` is inserted once for each level from 1 to `level`. A lookup
probes the levels in order until one misses, so counts are never underestimated, and each level of
overestimation requires another false positive. All bits of an entry are in one 64-bit word, so
a probe takes a single memory access.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quartermill.llm.batches import mix_hash64

# With six bits set per entry, the false positive rate is about 1 in 250.
BITS_PER_ENTRY = 16
MAX_LEVEL = 62
# Process keys in batches of this size so that intermediate arrays fit in the CPU cache.
KEYS_PER_BATCH = 1 << 15
_ONE_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = (_ONE_BIT_MASKS[:, None] | _ONE_BIT_MASKS).ravel()


def hashes_to_keys(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Convert 64-bit hashes to filter keys: shard ID in the high 32 bits, fingerprint in the low."""
    return ((hashes >> 32) * n_shards >> 32 << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def quantise(counts: np.ndarray, min_count: int) -> np.ndarray:
    """Quantise counts to log2 levels: 0 below `min_count`, 1 at it, and one more per doubling."""
    return np.frexp(counts // min_count)[1]


def dequantised_counts(min_count: int) -> np.ndarray:
    """Return each level's estimated count: the geometric mean of its lower and upper bounds."""
    lower_bounds = min_count * 2.0 ** np.arange(MAX_LEVEL)
    return np.append(0, np.sqrt(lower_bounds * (2 * lower_bounds - 1)))


def build_shard(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build one shard's bit array as 64-bit words, sized for its number of entries."""
    words = np.zeros(1 + int(levels.sum()) * BITS_PER_ENTRY // 64, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        active_rows = np.flatnonzero(levels >= level)
        keys = keys.take(active_rows)
        levels = levels.take(active_rows)
        for batch in _split_into_batches(keys):
            word_indices, masks = _locate_entries(batch, level, len(words))
            # Fancy indexing applies only one update per word; the slower `at` applies the rest.
            words[word_indices] |= masks
            missed = np.flatnonzero(words.take(word_indices) & masks != masks)
            np.bitwise_or.at(words, word_indices[missed], masks[missed])
    return words


class LogFrequencyFilter(NamedTuple):
    """A sharded Bloom filter stored as a ragged array of 64-bit words, one row per shard."""

    words: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level by probing successive levels until one misses."""
        shard_sizes = np.diff(self.offsets)
        key_levels = np.zeros(len(keys), np.int8)
        active_rows = np.flatnonzero(shard_sizes.take(keys >> 32))
        for level in range(1, MAX_LEVEL + 1):
            if not len(active_rows):
                break
            hits = [
                self._holds(keys.take(batch), level, shard_sizes)
                for batch in _split_into_batches(active_rows)
            ]
            active_rows = active_rows.compress(np.concatenate(hits))
            key_levels[active_rows] = level
        return key_levels

    def _holds(
        self, keys: np.ndarray, level: int, shard_sizes: np.ndarray
    ) -> np.ndarray:
        shard_ids = keys >> 32 if len(shard_sizes) > 1 else 0
        word_indices, masks = _locate_entries(keys, level, shard_sizes.take(shard_ids))
        return (
            self.words.take(self.offsets.take(shard_ids) + word_indices) & masks
            == masks
        )


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return [
        values[start : start + KEYS_PER_BATCH]
        for start in range(0, len(values), KEYS_PER_BATCH)
    ]


def _locate_entries(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return the shard-local word index and the bitmask of each key's entry at `level`."""
    hashes = mix_hash64(keys & 0xFFFFFFFF | level << 32).view(np.int64)
    masks = _TWO_BIT_MASKS.take(hashes & 4095)
    for shift in (12, 24):
        masks |= _TWO_BIT_MASKS.take(hashes >> shift & 4095)
    return (hashes >> 36 & 0xFFFFFFF) * shard_sizes >> 28, masks
