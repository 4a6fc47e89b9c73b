"""Remove long byte strings that occur more than once in a corpus, using suffix arrays.

Matching strings must land in the same suffix array, but the corpus is too large for a single one.
Each window of text is therefore assigned an *anchor*: its fixed-length substring with the smallest
hash (a minimizer, Roberts et al., 2004). Identical windows have identical anchors. Texts are split
into overlapping *pieces*, runs of windows that share an anchor, which are sharded by anchor. Each
shard builds a suffix array by external induced sorting, in which identical windows are adjacent.

Pieces are deduplicated before any text is shuffled, so each enters a shard only once. A piece whose
anchor occurs nowhere else has no repeats and is skipped. A skewed anchor, with too many distinct
pieces for one shard, has its pieces split again with longer anchors, up to the full window size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnotnull,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from quartermill.llm import batches
from quartermill.llm.corpus import (
    KEY_TYPE,
    document_key,
    keeping_other_columns,
    staged,
    temporary_folder,
    text_or_empty,
)
from quartermill.llm.induced_sorting import build_suffix_array
from quartermill.llm.spilling import ScratchSpace
from quartermill.operators.joins import Lookup

MIN_BYTES = 400
# Anchor length as a fraction of the window size, for each successive splitting pass.
ANCHOR_SHARES = (0.32, 0.75, 0.95, 1.0)
SHARD_BYTES, TASKS_PER_CORE = 4 << 20, 32
MAX_PIECES_PER_ANCHOR = 4096
CUTTING_BYTES = 1 << 17
_SEPARATOR = 257
# A text or piece is identified by its document key and its byte offset in that document.
_SOURCE_COLUMNS = ["key", "origin"]


@keeping_other_columns
def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    max_pieces_per_anchor: int = MAX_PIECES_PER_ANCHOR,
    spill_dir: str | None = None,
) -> DataFrame:
    """Add `removed`, the maximal (`start`, `end`) ranges of repeated bytes, and the `kept` bytes.

    A UTF-8 byte is repeated if it is part of a `min_bytes`-long string that also occurs elsewhere,
    in the same row or another. Matches may overlap, never cross documents, and are evaluated on
    the input, so every occurrence is removed and duplicate rows of at least that length end up
    empty. `kept` is binary because a removal may split a character. It is empty for null or empty
    text. Long texts are not truncated. Ids, even null or duplicate ones, do not affect the result.
    Empty input returns no rows. Other columns are preserved unless an added column replaces them.

    The sort spills to `spill_dir`, which must be accessible to all executors. It defaults to the
    shared folder if that is mounted. Otherwise shards are sorted in memory, using about 30 times
    `shard_bytes`. Neither `shard_bytes` nor `max_pieces_per_anchor` affects the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string needs at least one byte.")
    keyed_df = docs.withColumn("key", document_key())
    texts = keyed_df.select(
        "key", lit(0).cast("long").alias("origin"), _text_bytes().alias("bytes")
    )
    texts = texts.filter(length("bytes") >= min_bytes)
    span_dfs = []
    with temporary_folder(docs.sparkSession, "pieces") as temp_dir:
        scratch = ScratchSpace(spill_dir or _to_local_path(temp_dir))
        for fraction in ANCHOR_SHARES:
            pieces = staged(
                _split_into_pieces(texts, min_bytes, math.ceil(fraction * min_bytes)),
                temp_dir,
            )
            variants = staged(_deduplicate_pieces(pieces), temp_dir)
            span_dfs.append(_find_duplicate_piece_spans(pieces, variants))
            candidates = staged(
                _fetch_piece_texts(_find_candidate_variants(variants), texts), temp_dir
            )
            is_skewed = (col("n_variants") > max_pieces_per_anchor) & lit(fraction < 1)
            span_dfs.append(
                _find_suffix_array_repeats(
                    candidates.filter(~is_skewed), min_bytes, shard_bytes, scratch
                )
            )
            texts = candidates.filter(is_skewed).select(*texts.columns)
            if texts.isEmpty():
                break
        sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
        spans_df = staged(
            reduce(DataFrame.unionByName, span_dfs).groupBy("key").agg(sorted_spans)
        )
    has_spans = isnotnull("spans")
    remove_spans_udf = arrow_udf(
        _remove_spans, "removed array<struct<start: long, end: long>>, kept binary"
    )
    removal_result = remove_spans_udf(
        when(has_spans, _text_bytes()), coalesce("spans", array())
    )
    remaining_bytes = when(has_spans, col("cut.kept")).otherwise(_text_bytes())
    joined_df = keyed_df.join(spans_df, "key", "left").withColumn("cut", removal_result)
    return joined_df.select(*docs.columns, "cut.removed", remaining_bytes.alias("kept"))


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _to_local_path(uri: str) -> str | None:
    return uri.removeprefix("file:") if uri.startswith("file:") else None


def _split_into_pieces(
    texts: DataFrame, window_size: int, anchor_bytes: int
) -> DataFrame:
    """Split `texts` into pieces, returning metadata only. `periodic` flags a recurring anchor."""

    def split_batches(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            for row_slice in batches.iter_batch_slices(batch["bytes"], CUTTING_BYTES):
                data, offsets = batches.to_ragged_bytes(batch["bytes"][row_slice])
                for pos in range(0, len(data) - window_size + 1, CUTTING_BYTES):
                    chunk = data[pos : pos + CUTTING_BYTES + window_size - 1]
                    row_idx, columns = _compute_pieces(
                        chunk, offsets - pos, window_size, anchor_bytes
                    )
                    sources = {
                        name: batch[name][row_slice].take(row_idx)
                        for name in _SOURCE_COLUMNS
                    }
                    yield pa.record_batch(sources | columns)

    piece_fields = "start long, size long, anchor long, digest long, periodic boolean"
    return texts.mapInArrow(
        split_batches, f"key {KEY_TYPE}, origin long, {piece_fields}"
    )


def _compute_pieces(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_bytes: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    def combine_hashes(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
        return left * (batches.GOLDEN_RATIO_64 + 2 * span * span) + right

    hashes = (
        _sliding_reduce(combine_hashes, data.astype(np.uint64), anchor_bytes)
        * batches.GOLDEN_RATIO_64
    )
    indexed_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_reduce(
        lambda a, b, _: np.minimum(a, b), indexed_hashes, window_size - anchor_bytes + 1
    )

    # Find runs of windows that lie within one text and share an anchor position.
    text_bounds = np.clip(
        np.append(offsets, offsets - window_size + 1), 0, len(minimizers)
    )
    run_bounds = np.union1d(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, text_bounds
    )
    row_idx = np.searchsorted(offsets, run_bounds[:-1], "right") - 1
    in_bounds = run_bounds[:-1] + window_size <= offsets[row_idx + 1]
    starts, ends, row_idx = (
        run_bounds[:-1][in_bounds],
        run_bounds[1:][in_bounds] + window_size - 1,
        row_idx[in_bounds],
    )
    anchors = hashes[minimizers[starts] & 0xFFFFFFFF].view(np.int64)

    # In periodic text the anchor position shifts every period. Merge those runs, up to a size cap.
    group_keys = np.stack(
        [anchors, row_idx, (starts - offsets[row_idx]) // window_size]
    )
    first_idx = np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1).any(axis=0))
    first_idx, last_idx = first_idx[:-1], first_idx[1:] - 1
    starts, ends, row_idx, view = (
        starts[first_idx],
        ends[last_idx],
        row_idx[first_idx],
        data.data,
    )
    digests = [
        xxhash.xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return row_idx, {
        "start": starts - offsets[row_idx],
        "size": ends - starts,
        "anchor": anchors[first_idx],
        "digest": np.array(digests, np.uint64).view(np.int64),
        "periodic": last_idx > first_idx,
    }


def _sliding_reduce(
    combine: Callable, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each sliding window of `window_size` values, doubling the covered span per step."""
    span = 1
    while step := min(span, window_size - span):
        values = combine(values[:-step], values[step:], span)
        span = span + step
    return values


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Return the distinct pieces (variants), each with its number of `copies` and one location."""
    location = struct("key", "origin", "start", "size", "periodic")
    counts_df = pieces.groupBy("anchor", "digest").agg(
        count("*").alias("copies"), F.min(location).alias("place")
    )
    return counts_df.select("anchor", "digest", "copies", "place.*")


def _find_duplicate_piece_spans(pieces: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the spans of pieces with an exact duplicate; all of their windows are repeated."""
    duplicates_df = variants.filter("copies > 1").select(
        "digest", col("anchor").alias("same_anchor")
    )
    matched_df = Lookup(duplicates_df, "digest", is_stored=True).attach_to(pieces)
    return matched_df.filter("anchor = same_anchor").selectExpr(
        "key", "origin + start AS start", "origin + start + size AS end"
    )


def _find_candidate_variants(variants: DataFrame) -> DataFrame:
    """Return the variants of anchors where a unique piece could still contain a repeat."""
    may_repeat = expr("min(copies) = 1 AND (count(*) > 1 OR bool_or(periodic))")
    anchors = variants.groupBy("anchor").agg(
        count("*").alias("n_variants"), may_repeat.alias("may_repeat")
    )
    return Lookup(anchors.filter("may_repeat").drop("may_repeat"), "anchor").attach_to(
        variants
    )


def _fetch_piece_texts(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each piece from `texts` as its own text row, with `anchor` and `n_variants`."""

    def extract_pieces(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for input_batch in batch_iter:
            for row_slice in batches.iter_batch_slices(
                input_batch["bytes"], CUTTING_BYTES
            ):
                batch = input_batch[row_slice]
                data, offsets = batches.to_ragged_bytes(batch["bytes"])
                row_idx = batches.parent_indices(batch["wanted"].offsets.to_numpy())
                starts, sizes, anchors, counts = map(
                    np.array, batch["wanted"].flatten().flatten()
                )
                byte_ranges = zip((offsets[row_idx] + starts).tolist(), sizes.tolist())
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(row_idx),
                        "origin": batch["origin"].to_numpy()[row_idx] + starts,
                        "bytes": pa.array(
                            [
                                data[pos : pos + size].tobytes()
                                for pos, size in byte_ranges
                            ]
                        ),
                        "anchor": anchors,
                        "n_variants": counts,
                    }
                )

    piece_list = collect_list(struct("start", "size", "anchor", "n_variants")).alias(
        "wanted"
    )
    joined_df = texts.dropDuplicates(_SOURCE_COLUMNS).join(
        pieces.groupBy(_SOURCE_COLUMNS).agg(piece_list), _SOURCE_COLUMNS
    )
    piece_fields = "origin long, bytes binary, anchor long, n_variants long"
    return joined_df.mapInArrow(extract_pieces, f"key {KEY_TYPE}, {piece_fields}")


def _find_suffix_array_repeats(
    pieces: DataFrame, window_size: int, shard_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Build a suffix array per shard and return the spans of windows that repeat within it."""

    def find_shard_repeats(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        symbols, sources, offsets = _concat_pieces(batch_iter, scratch)
        suffix_array, lcp = build_suffix_array(symbols, scratch)
        is_repeated = scratch.zeros(len(symbols) + 1, dtype=bool)
        for block in scratch.blocks(len(suffix_array)):
            ranks = np.flatnonzero(lcp[block] >= window_size) + block.start
            is_repeated[suffix_array[ranks]] = is_repeated[suffix_array[ranks - 1]] = (
                True
            )
        for block in scratch.blocks(offsets[-1]):
            starts = np.flatnonzero(is_repeated[block]) + block.start
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + window_size < offsets[row_idx + 1]
            starts = starts[in_bounds]
            row_idx = row_idx[in_bounds]
            run_bounds = np.flatnonzero(np.diff(starts, prepend=-2, append=-2) != 1)
            run_sources = sources.take(row_idx[run_bounds[:-1]])
            shifts = (
                run_sources["origin"].to_numpy() - offsets[row_idx[run_bounds[:-1]]]
            )
            yield pa.record_batch(
                {
                    "key": run_sources["key"],
                    "start": starts[run_bounds[:-1]] + shifts,
                    "end": starts[run_bounds[1:] - 1] + shifts + window_size,
                }
            )

    n_cores = pieces.sparkSession.sparkContext.defaultParallelism
    n_bytes = pieces.agg(F.sum(length("bytes"))).first()[0] or 0
    n_shards = max(n_cores, math.ceil(n_bytes / shard_bytes))
    sharded_df = pieces.withColumn("shard", pmod(F.hash("anchor"), n_shards))
    # Shards are small but compute-heavy, so set the partition count explicitly, not by data size.
    shards = sharded_df.repartitionById(
        min(n_shards, TASKS_PER_CORE * n_cores), "shard"
    ).groupBy("shard")
    return shards.applyInArrow(
        find_shard_repeats, f"key {KEY_TYPE}, start long, end long"
    )


def _concat_pieces(
    pieces: Iterator[pa.RecordBatch], scratch: ScratchSpace
) -> tuple[np.ndarray, pa.RecordBatch, np.ndarray]:
    """Concatenate the pieces and return (symbols, sources, offsets).

    Symbols are byte values plus 1, with a separator after each piece and a final 0 sentinel.
    """
    parts, sources, lengths = [], [], []
    for batch in pieces:
        data, offsets = batches.to_ragged_bytes(batch["bytes"])
        parts.append(scratch.zeros(len(data) + len(batch), dtype=np.uint16))
        parts[-1][:] = np.insert(data + np.uint16(1), offsets[1:], _SEPARATOR)
        sources.append(batch.select(_SOURCE_COLUMNS).take(np.arange(len(batch))))
        lengths.append(np.diff(offsets) + 1)
    offsets = batches.lengths_to_offsets(np.concatenate(lengths))
    symbols = scratch.zeros(offsets[-1] + 1, dtype=np.uint16)
    np.concatenate([*parts, np.zeros(1, np.uint16)], out=symbols)
    return symbols, pa.concat_batches(sources), offsets


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted `spans` and return the merged ranges and the remaining bytes."""
    data, offsets = batches.to_ragged_bytes(texts)
    row_idx = pc.list_parent_indices(spans).to_numpy()
    # Shift each text by one extra byte so that ranges from adjacent texts are never merged.
    shifts = offsets[row_idx] + row_idx
    starts, ends = (bound.to_numpy() + shifts for bound in spans.flatten().flatten())
    ends = np.maximum.accumulate(ends)
    run_bounds = np.flatnonzero(
        np.append(starts, len(data) + len(texts)) > np.append(-1, ends)
    )
    row_idx = row_idx[run_bounds[:-1]]
    starts = starts[run_bounds[:-1]]
    ends = ends[run_bounds[1:] - 1]
    split_points = np.column_stack([starts - row_idx, ends - row_idx]).ravel()
    segment_lengths = np.diff(split_points, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    run_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    output_offsets = offsets - batches.lengths_to_offsets(ends - starts)[run_offsets]
    shifts = offsets[row_idx] + row_idx
    merged_spans = batches.struct_array(start=starts - shifts, end=ends - shifts)
    return batches.struct_array(
        removed=batches.list_array(merged_spans, run_offsets),
        kept=batches.binary_array(data[keep_mask], output_offsets),
    )
