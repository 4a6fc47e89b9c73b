"""Compute Bloom filter keys for n-grams directly from text bytes, without materialising words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quartermill.llm import batches, bloom

# Bytes of text hashed per chunk, small enough to keep intermediate arrays in the CPU cache.
HASHING_BYTES = 512 << 10
# Lookup table of each byte value's hash contribution at the first eight positions of a word.
# Words never contain spaces, so spaces can be used to pad short words.
_BYTE_TERMS = batches.mix_hash64(np.arange(8 << 8)).reshape(8, 256) * (
    np.arange(256) != 0x20
)
_PREFIX_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
_PACKED_SPACES = np.uint64(0x2020202020202020)


def compute_ngram_keys(
    texts: pa.Array, order: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token (one row per order) and text offsets."""
    keys, lengths = [], []
    for chunk in batches.iter_batch_slices(texts, HASHING_BYTES):
        token_hashes, offsets = hash_tokens(texts[chunk])
        ngram_hashes = [token_hashes]
        for n in range(2, order + 1):
            context_hashes = previous(ngram_hashes[-1], offsets, n)
            ngram_hashes.append(
                batches.mix_hash64(
                    context_hashes * batches.GOLDEN_RATIO_64 + token_hashes
                )
            )
        keys.append(bloom.hashes_to_keys(np.stack(ngram_hashes), n_shards))
        lengths.append(np.diff(offsets))
    return np.hstack(keys), batches.lengths_to_offsets(np.concatenate(lengths))


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of hashes, matching `hash_strings` on the `unigram_scoring` tokens."""
    texts = pc.ascii_lower(texts).fill_null("")
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    data, text_offsets = batches.to_ragged_bytes(
        pc.binary_join_element_wise(empty, texts, empty, space)
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    sums = _head_sums(data, starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    sums[long_words] += _tail_sums(
        data, starts.take(long_words), lengths.take(long_words)
    )
    word_offsets = np.searchsorted(starts, text_offsets)
    return batches.mix_hash64(
        np.insert(sums, word_offsets[1:], 0)
    ), word_offsets + np.arange(len(word_offsets))


def _head_sums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the hash terms of each word's first 8 bytes, read as a uint64 and looked up in pairs."""
    padded = np.append(data, np.zeros(8, np.uint8))
    prefixes = np.ndarray(len(data), "<u8", padded, strides=1)[starts]
    prefixes = (prefixes ^ _PACKED_SPACES) & _PREFIX_MASKS.take(
        np.minimum(lengths, 8)
    ) ^ _PACKED_SPACES
    sums = np.zeros(len(starts), np.uint64)
    byte_pairs = prefixes.astype("<u8", copy=False).view("<u2").reshape(-1, 4).T
    for pair, low_terms, high_terms in zip(
        byte_pairs, _BYTE_TERMS[::2], _BYTE_TERMS[1::2]
    ):
        sums += np.add.outer(high_terms, low_terms).take(pair)
    return sums


def _tail_sums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the hash terms of each word's bytes after the first 8."""
    offsets = batches.lengths_to_offsets(lengths - 8)
    positions = batches.concat_ranges(8, lengths - 8)
    tail_bytes = data.take(np.repeat(starts, lengths - 8) + positions)
    return np.add.reduceat(
        batches.mix_hash64(positions << 8 | tail_bytes), offsets[:-1]
    )


def previous(values: np.ndarray, offsets: np.ndarray, fill_value: float) -> np.ndarray:
    """Lag `values` by one within each row, using `fill_value` for the first element."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negative `keys` in ascending order, along with their original indices.

    A plain sort is several times faster than `argsort`, so each index is packed into the low bits
    of its key. Keys too wide for that are first sorted on their high bits, and a stable sort then
    cheaply finishes the nearly sorted result.
    """
    index_bits = len(keys).bit_length()
    excess_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 63)
    packed = keys >> excess_bits
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    indices = packed & (1 << index_bits) - 1
    if not excess_bits:
        packed >>= index_bits
        return packed, indices
    nearly_sorted = keys.take(indices)
    order = np.argsort(nearly_sorted, kind="stable")
    return nearly_sorted.take(order), indices.take(order)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal `values`."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)
