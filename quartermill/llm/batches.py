"""Executor-side helpers for Arrow batches: ragged arrays, hashing and word splitting.

A ragged array is a flat array with `offsets`: row `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    hashes ^= hashes >> 30
    hashes *= _MIX_1
    hashes ^= hashes >> 27
    hashes *= _MIX_2
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.add.reduceat(values, offsets[nonempty_rows], axis=0)
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), sums.dtype)
    result[nonempty_rows] = sums
    return result


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array of each row's raw bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a ragged byte array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across processes."""
    data, offsets = to_ragged_bytes(strings)
    return mix_hash64(
        row_sums(mix_hash64(concat_ranges(0, np.diff(offsets)) << 8 | data), offsets)
    )


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes`. A larger text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def make_batched_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_batch_bytes: int
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to size-limited batches to bound memory usage."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[rows]) for rows in iter_batch_slices(texts, max_batch_bytes)
        ]
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_batches, return_type)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: a ragged array of `indices` into `vocabulary`, one row per text."""

    vocabulary: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    def only(self, mask: np.ndarray) -> EncodedWords:
        """Filter word occurrences by a boolean `mask`, keeping one row per text."""
        return EncodedWords(
            self.vocabulary, self.indices[mask], lengths_to_offsets(mask)[self.offsets]
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.fill_null(""))
    )
    encoded = word_lists.flatten().dictionary_encode()
    words = EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )
    return words.only(words.indices != pc.index(words.vocabulary, "").as_py())
