"""Document fingerprinting using locally consistent parsing (Sahinalp and Vishkin, 1996).

A text is split into short phrases, each phrase is hashed, and the hashes are parsed recursively
until one remains. Deterministic coin tossing (Cole and Vishkin, 1986) chooses each phrase boundary
from only a few neighbouring symbols. A passage is therefore parsed the same way at any offset,
except near its ends, so texts that share passages also share phrase hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    size,
    sort_array,
    split,
    substring_index,
)

from quartermill.llm import batches
from quartermill.llm.corpus import keeping_other_columns

SKETCH_SIZE = 128
MIN_PHRASE_BYTES = 8
# Four coin-tossing rounds reduce 64-bit hashes to 128, 14, 8 and finally 6 colours. A phrase spans
# from one local colour maximum to the next, plus at most five symbols at either end of a text.
TOSSES, MAX_PHRASE_SYMBOLS = 4, 32
PORTION_BYTES = 1 << 18


class Level(NamedTuple):
    """One parse tree level of a batch: symbol hashes, byte offsets, sizes and text-start flags."""

    names: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    opens_text: np.ndarray

    def is_root(self) -> np.ndarray:
        """Return a mask of the symbols that cover an entire text."""
        return self.opens_text & np.roll(self.opens_text, -1)


def fingerprint(
    text: Column | str,
    sketch_size: int = SKETCH_SIZE,
    min_phrase_bytes: int = MIN_PHRASE_BYTES,
) -> Column:
    """Return a fingerprint in the form `<root hash>:<bottom-k sketch of phrase hashes>`.

    The sketch holds the `sketch_size` smallest 32-bit hashes of the whole text and its phrases of
    at least `min_phrase_bytes`. Equal texts have equal fingerprints; null is treated as empty.
    """
    fingerprint_batch = partial(
        _compute_fingerprints, sketch_size=sketch_size, min_bytes=min_phrase_bytes
    )
    return batches.make_batched_text_udf(fingerprint_batch, "string", PORTION_BYTES)(
        text
    )


@keeping_other_columns
def with_fingerprints(docs: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Add a `fingerprint` column computed from the untruncated text, treating null as empty.

    Every row is fingerprinted, regardless of its id or of duplicates, and empty input yields no
    rows. Other columns are preserved, but an existing `fingerprint` column is overwritten.
    """
    return docs.withColumn("fingerprint", fingerprint("text", sketch_size))


def estimate_similarity(
    left: Column | str, right: Column | str, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints."""
    left_sketch, right_sketch = (
        split(substring_index(side, ":", -1), ",") for side in (left, right)
    )
    union_sketch = F.slice(
        sort_array(array_union(left_sketch, right_sketch)), 1, sketch_size
    )
    return size(
        array_intersect(array_intersect(left_sketch, right_sketch), union_sketch)
    ) / size(union_sketch)


def extract_phrases(docs: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Return one row per phrase of at least `min_bytes`.

    The output has `doc_id`, `level`, the byte offsets `start` and `end`, and the content hash
    `name`. Joining on `name` locates the passages that two documents share.
    Null or empty texts yield no phrases, and other input columns are ignored.
    """

    def parse_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for batch_slice in batches.iter_batch_slices(batch["text"], PORTION_BYTES):
                data, offsets = batches.to_ragged_bytes(batch["text"][batch_slice])
                for height, level in enumerate(_iter_levels(data, offsets), 1):
                    hashes, starts, sizes, _ = (
                        field[level.sizes >= min_bytes] for field in level
                    )
                    row_indices = np.searchsorted(offsets, starts, "right") - 1
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][batch_slice].take(row_indices),
                            "level": np.full(len(row_indices), height, np.int32),
                            "start": starts - offsets[row_indices],
                            "end": starts - offsets[row_indices] + sizes,
                            "name": hashes.view(np.int64),
                        }
                    )

    texts_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts_df.mapInArrow(
        parse_batches, "doc_id long, level int, start long, end long, name long"
    )


def _compute_fingerprints(
    texts: pa.Array, sketch_size: int, min_bytes: int
) -> pa.Array:
    data, offsets = batches.to_ragged_bytes(texts)
    root_hashes = np.zeros(len(texts), np.uint64)
    entries = [np.flatnonzero(np.diff(offsets) == 0).astype(np.uint64) << 32]
    for level in _iter_levels(data, offsets):
        is_root = level.is_root()
        selected = np.flatnonzero(is_root | (level.sizes >= min_bytes))
        row_indices = np.searchsorted(offsets, level.starts[selected], "right") - 1
        root_hashes[row_indices[is_root[selected]]] = level.names[is_root]
        entries.append(
            row_indices.astype(np.uint64) << 32 | level.names[selected] >> 32
        )
    sorted_entries = np.sort(np.concatenate(entries))
    sorted_entries = sorted_entries[
        np.append(True, sorted_entries[1:] != sorted_entries[:-1])
    ]
    row_bounds = np.searchsorted(
        sorted_entries >> 32, np.arange(1, len(texts), dtype=np.uint64)
    )
    sketches = (
        hashes[:sketch_size]
        for hashes in np.split(sorted_entries.astype(">u4"), row_bounds)
    )
    return pa.array(
        [
            f"{root:016x}:{sketch.tobytes().hex(',', 4)}"
            for root, sketch in zip(root_hashes, sketches)
        ]
    )


def _iter_levels(data: np.ndarray, offsets: np.ndarray) -> Iterator[Level]:
    """Yield the parse tree levels above the raw bytes, each at most half as long as the last."""
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    hashes = batches.mix_hash64(np.arange(256)).take(data)
    level = Level(
        hashes, np.arange(len(data)), np.ones(len(data), np.int64), is_text_start[:-1]
    )
    while len(level.names):
        level = _merge_into_phrases(_collapse_runs(level))
        yield level
        if (is_root := level.is_root()).any():
            level = Level(*(field[~is_root] for field in level))


def _collapse_runs(level: Level) -> Level:
    """Collapse each run of identical symbols into one symbol, so that adjacent symbols differ."""
    run_starts = np.flatnonzero(
        level.opens_text | (level.names != np.roll(level.names, 1))
    )
    run_lengths = np.diff(run_starts, append=len(level.names)).astype(np.uint64)
    return _build_parent_level(
        level,
        run_starts,
        level.names[run_starts] + run_lengths * batches.GOLDEN_RATIO_64,
    )


def _merge_into_phrases(level: Level) -> Level:
    """Start a phrase at each local colour maximum, unless that creates a single-symbol phrase."""
    colours = _compute_colours(level)
    is_peak = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    is_peak &= ~np.roll(level.opens_text, 1) & ~np.roll(level.opens_text, -1)
    phrase_starts = np.flatnonzero(level.opens_text | is_peak)
    positions = batches.concat_ranges(0, np.diff(phrase_starts, append=len(colours)))
    multipliers = (batches.mix_hash64(np.arange(MAX_PHRASE_SYMBOLS) + 256) | 1).take(
        positions, mode="wrap"
    )
    return _build_parent_level(
        level,
        phrase_starts,
        batches.mix_hash64(np.add.reduceat(level.names * multipliers, phrase_starts)),
    )


def _compute_colours(level: Level) -> np.ndarray:
    """Recolour each symbol by the lowest bit in which it differs from its left neighbour."""
    colours = level.names
    for _ in range(TOSSES):
        diff_bits = colours ^ np.roll(colours, 1)
        diff_bits[level.opens_text] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + (colours & lowest_bit != 0)
    return colours


def _build_parent_level(
    level: Level, first_indices: np.ndarray, hashes: np.ndarray
) -> Level:
    last_indices = np.append(first_indices[1:], len(level.names)) - 1
    starts = level.starts[first_indices]
    sizes = level.starts[last_indices] + level.sizes[last_indices] - starts
    return Level(hashes, starts, sizes, level.opens_text[first_indices])
