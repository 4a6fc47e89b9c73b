"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Every n-gram in the training data is counted, and the filter is sized to fit. Tokenisation matches
`unigram_scoring`. N-gram orders are combined with Jelinek-Mercer interpolation.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from quartermill.llm import batches, bloom
from quartermill.llm.corpus import (
    keeping_other_columns,
    staged,
    stage_bucketed,
    with_positional_names,
)
from quartermill.llm.ngram_keys import (
    HASHING_BYTES,
    compute_ngram_keys,
    previous,
    run_offsets,
    sort_with_indices,
)
from quartermill.llm.unigram_scoring import WordCounts, count_words
from quartermill.session import MAX_TASKS

# At this shard size, about one n-gram in 2,000 has a 32-bit fingerprint collision.
NGRAMS_PER_SHARD = 2_000_000
ASKING_BYTES_PER_SHARD = 8 << 20
SHARDS_PER_BUCKET = 4
# Lookups run in this many rounds, so only one round's requests are on disk at a time.
LOOKUP_WAVES = 3
MAX_BROADCAST_BYTES = 128 << 20
COUNTING_BYTES, SCORING_BYTES = 8 << 20, 2 << 20
# Interpolation weight of a seen context's estimate; the rest goes to the next lower order.
CONTEXT_WEIGHT = 0.2

_SHARD_PART_SCHEMA = "shard long, fingerprints binary"
_RUN_SCHEMA = "block long, start long"
_LOOKUP_RESULT_SCHEMA = f"shard long, {_RUN_SCHEMA}, levels binary"


@dataclass(frozen=True)
class NgramConfig:
    """Parameters that tasks need, besides the filter, to compute n-gram keys and probabilities."""

    order: int
    min_count: int
    context_weight: float
    n_shards: int
    n_texts: int
    add_one_total: int


@dataclass(frozen=True)
class ProbedTexts:
    """Input `docs`, their staged `blocks`, and lookup results (`answers`) for all their n-grams."""

    docs: DataFrame
    blocks: DataFrame
    answers: DataFrame


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the filter as a DataFrame of `shard` and `bits`, and its total size."""

    layout: NgramConfig
    shards: DataFrame
    n_bytes: int
    probed: ProbedTexts | None = None


def train_ngram_model(
    docs: DataFrame,
    order: int = 3,
    min_count: int = 1,
    context_weight: float = CONTEXT_WEIGHT,
    counts: WordCounts | None = None,
    held_out: Column | None = None,
) -> NgramModel:
    """Count the n-grams in `text` up to `order`, and store those seen at least `min_count` times.

    By default every n-gram is stored; those pruned by a higher `min_count` are scored as unseen.
    Pass precomputed word `counts` to save a scan. Counts are pre-aggregated before the shuffle, so
    even a very frequent n-gram sends only one entry per chunk of text to its shard.

    Pass `held_out` if `docs` itself will be scored. Rows where it is true are excluded from
    training, and each shard is probed for the n-grams of all rows as soon as it is built. N-grams
    are then shuffled once for both counting and scoring. The filter is the same either way.
    """
    if order < 1 or min_count < 1 or not 0 <= context_weight < 1:
        raise ValueError(
            "The order and the least count must be positive, and the weight below 1."
        )
    training_docs = (
        docs if held_out is None else docs.filter(~held_out.eqNullSafe(True))
    )
    counts = counts or count_words(training_docs)
    n_shards = 1 + order * counts.n_tokens // NGRAMS_PER_SHARD
    add_one_total = counts.n_tokens + counts.n_types + 1
    config = NgramConfig(
        order, min_count, context_weight, n_shards, counts.n_texts, add_one_total
    )
    if held_out is not None and _can_probe_during_build(docs.filter(held_out), config):
        shards, probed = _build_and_probe_shards(docs, held_out, config)
    else:
        shards = _build_shards(training_docs, config)
        probed = None
    return NgramModel(
        config, shards, shards.agg(F.sum(length("bits"))).first()[0] or 0, probed
    )


def score_documents(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add `score`, the log10 probability of the full text and its end token; always finite.

    If `docs` is the DataFrame probed during training, its lookup results are reused. Otherwise the
    filter is broadcast if it fits in `max_broadcast_bytes`, or lookup requests are shuffled to its
    shards if not. All three strategies produce the same scores.

    Null and empty texts are scored as just the end token, long texts are not truncated, and a model
    trained on no texts scores everything 0. Every row is scored, regardless of its id or of
    duplicates, and empty input returns no rows. Columns other than `score` are passed through.
    """
    if model.probed and model.probed.docs is docs:
        return _score_from_training_probes(docs, model)
    if model.n_bytes > max_broadcast_bytes:
        return _score_by_shuffle(docs, model)
    return _score_by_broadcast(docs, model)


def _build_shards(docs: DataFrame, config: NgramConfig) -> DataFrame:
    """Build the sharded Bloom filter from the n-grams in `docs`."""

    def count_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for chunk in batches.iter_batch_slices(batch["text"], COUNTING_BYTES):
                yield _count_ngrams_by_shard(batch["text"][chunk], config)

    def build_shard(
        count_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.int64)
        totals = np.empty(0, np.int64)
        for batch in count_batches:
            keys = np.append(keys, _unpack_uint32(batch["fingerprints"]))
            keys, totals = _sum_counts_by_key(
                keys, np.append(totals, _unpack_uint32(batch["counts"]))
            )
        bit_array = bloom.build_shard(keys, bloom.quantise(totals, config.min_count))
        yield pa.record_batch(
            {"shard": batch["shard"][:1], "bits": [bit_array.tobytes()]}
        )

    texts = docs.select(col("text").cast("string"))
    n_buckets = _bucket_count(docs, config)
    partial_counts = texts.mapInArrow(
        count_partition, f"{_SHARD_PART_SCHEMA}, counts binary"
    )
    by_shard = partial_counts.repartition(n_buckets, "shard").groupBy("shard")
    shards = by_shard.applyInArrow(build_shard, "shard long, bits binary")
    return stage_bucketed(shards, "shard", n_buckets)


def _can_probe_during_build(held_out_docs: DataFrame, config: NgramConfig) -> bool:
    """Return whether the held-out texts are small enough to look up in the shard build tasks."""
    n_bytes = held_out_docs.agg(
        F.sum(octet_length(col("text").cast("string")))
    ).first()[0]
    return (n_bytes or 0) <= config.n_shards * ASKING_BYTES_PER_SHARD


def _build_and_probe_shards(
    docs: DataFrame, held_out: Column, config: NgramConfig
) -> tuple[DataFrame, ProbedTexts]:
    """Build the filter from rows that are not `held_out`, and look up the n-grams of all rows.

    A block's partial counts double as its lookup requests; n-grams seen only in held-out texts have
    count 0. Each shard needs counts from every block, so each round covers a range of shards.
    """

    def build_and_probe_shard(partial_counts: pa.Table) -> pa.Table:
        keys, indices = sort_with_indices(
            _unpack_uint32(partial_counts["fingerprints"])
        )
        key_offsets = run_offsets(keys)
        keys = keys.take(key_offsets[:-1])
        totals = np.add.reduceat(
            _unpack_uint32(partial_counts["counts"]).take(indices), key_offsets[:-1]
        )
        bit_array = bloom.build_shard(keys, bloom.quantise(totals, config.min_count))
        levels = np.empty(len(indices), np.int8)
        levels.put(
            indices,
            np.repeat(_lookup_shard_levels(bit_array, keys), np.diff(key_offsets)),
        )
        bits = pa.array([bit_array.tobytes(), *[None] * (len(partial_counts) - 1)])
        return _build_lookup_results(partial_counts, levels).append_column("bits", bits)

    def build_shard_range(shard_range: range) -> DataFrame:
        def count_block(block: pa.Table) -> pa.Table:
            return _count_block_ngrams(block, shard_range, config)

        by_block = blocks.select("block", "text", "is_counted").groupBy("block")
        partial_counts = by_block.applyInArrow(
            count_block, f"{_SHARD_PART_SCHEMA}, counts binary, {_RUN_SCHEMA}"
        )
        by_shard = partial_counts.repartition(n_buckets, "shard").groupBy("shard")
        shard_results = by_shard.applyInArrow(
            build_and_probe_shard, f"{_LOOKUP_RESULT_SCHEMA}, bits binary"
        )
        return stage_bucketed(shard_results, "shard", n_buckets)

    flagged_df = with_positional_names(docs.select("*", ~held_out.eqNullSafe(True)))
    blocks = _stage_in_blocks(
        flagged_df.withColumnRenamed(flagged_df.columns[-1], "is_counted"), config
    )
    n_buckets = _bucket_count(docs, config)
    boundaries = sorted(
        {i * config.n_shards // LOOKUP_WAVES for i in range(LOOKUP_WAVES + 1)}
    )
    round_results = [
        build_shard_range(range(*bounds)) for bounds in itertools.pairwise(boundaries)
    ]
    results_df = reduce(lambda acc, df: acc.union(df), round_results)
    probed = ProbedTexts(docs, blocks.drop("is_counted"), results_df.drop("bits"))
    return results_df.select("shard", "bits").filter(isnotnull("bits")), probed


def _bucket_count(rows: DataFrame, config: NgramConfig) -> int:
    """Return the shuffle partition count, scaled up for large models and capped at `MAX_TASKS`."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(n_partitions, config.n_shards // SHARDS_PER_BUCKET), MAX_TASKS)


def _count_distinct_keys(
    texts: pa.Array, config: NgramConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram keys of `texts` in ascending order, and their counts."""
    keys = compute_ngram_keys(texts, config.order, config.n_shards)[0].ravel()
    keys.sort()
    key_offsets = run_offsets(keys)
    return keys.take(key_offsets[:-1]), np.diff(key_offsets)


def _count_ngrams_by_shard(texts: pa.Array, config: NgramConfig) -> pa.RecordBatch:
    """Return one row per shard with the `fingerprints` and `counts` of its distinct n-grams."""
    keys, counts = _count_distinct_keys(texts, config)
    shard_batch, offsets = _group_by_shard(keys)
    return shard_batch.append_column("counts", _pack_uint32(counts, offsets))


def _count_block_ngrams(
    block: pa.Table, shard_range: range, config: NgramConfig
) -> pa.Table:
    """Like `_count_ngrams_by_shard` for `shard_range`; only `is_counted` rows add to `counts`."""
    texts = block["text"].combine_chunks()
    is_counted = block["is_counted"].to_numpy()
    key_chunks = []
    for chunk in batches.iter_batch_slices(texts, HASHING_BYTES):
        keys, offsets = compute_ngram_keys(texts[chunk], config.order, config.n_shards)
        in_range_indices = np.flatnonzero(
            (keys >= shard_range.start << 32) & (keys < shard_range.stop << 32)
        )
        # Pack each occurrence's increment (0 or 1) into its key's low bit to carry it through the sort.
        key_chunks.append(
            (keys << 1 | np.repeat(is_counted[chunk], np.diff(offsets))).take(
                in_range_indices
            )
        )
    flagged_keys = np.concatenate(key_chunks)
    if not len(flagged_keys):
        return pa.table({})
    flagged_keys.sort()
    key_starts = run_offsets(flagged_keys >> 1)[:-1]
    shard_batch, offsets = _group_by_shard(flagged_keys.take(key_starts) >> 1)
    shard_batch = shard_batch.append_column(
        "counts", _pack_uint32(np.add.reduceat(flagged_keys & 1, key_starts), offsets)
    )
    return pa.table(_with_run_columns(shard_batch, block["block"][0].as_py(), 0))


def _with_run_columns(
    shard_batch: pa.RecordBatch, block: int, start: int
) -> pa.RecordBatch:
    shard_batch = shard_batch.append_column("block", np.full(len(shard_batch), block))
    return shard_batch.append_column("start", np.full(len(shard_batch), start))


def _lookup_shard_levels(bit_array: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return bloom.LogFrequencyFilter(bit_array, np.array([0, len(bit_array)])).levels(
        fingerprints
    )


def _build_lookup_results(requests: pa.Table, levels: np.ndarray) -> pa.Table:
    """Return one row per lookup request, with the `levels` of its fingerprints."""
    offsets = batches.lengths_to_offsets(
        pc.binary_length(requests["fingerprints"]).to_numpy() // 4
    )
    request_keys = requests.select(["shard", "block", "start"])
    return request_keys.append_column("levels", batches.binary_array(levels, offsets))


def _group_by_shard(keys: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Group sorted `keys` into one row of `fingerprints` per `shard`; also return row offsets."""
    offsets = run_offsets(keys >> 32)
    columns = {
        "shard": keys[offsets[:-1]] >> 32,
        "fingerprints": _pack_uint32(keys, offsets),
    }
    return pa.record_batch(columns), offsets


def _pack_uint32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of a ragged array into a binary column that Spark copies as raw bytes.

    Each row is byte-shuffled (all first bytes, then all second bytes, etc.) so high bytes compress.
    """
    byte_planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    rows = [
        byte_planes[:, start:stop].ravel()
        for start, stop in itertools.pairwise(offsets)
    ]
    return batches.binary_array(np.concatenate(rows), 4 * offsets)


def _unpack_uint32(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    packed = rows.to_pylist() or [b""]
    byte_planes = np.hstack(
        [np.frombuffer(row, np.uint8).reshape(4, -1) for row in packed]
    )
    return np.column_stack(tuple(byte_planes)).ravel().view("<u4").astype(np.int64)


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys, indices = sort_with_indices(keys)
    key_starts = run_offsets(keys)[:-1]
    return keys.take(key_starts), np.add.reduceat(counts.take(indices), key_starts)


def _gathered(model: NgramModel) -> tuple[np.ndarray, np.ndarray]:
    """Collect all shards into one ragged uint64 array; shards with no n-grams are empty."""
    table = model.shards.toArrow()
    sizes = np.zeros(model.layout.n_shards, np.int64)
    sizes[table["shard"].to_numpy()] = pc.binary_length(table["bits"]).to_numpy() // 8
    offsets = batches.lengths_to_offsets(sizes)
    bit_array = np.empty(offsets[-1], np.uint64)
    for shard, bits in zip(table["shard"].to_pylist(), table["bits"]):
        bit_array[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
            bits.as_buffer(), np.uint64
        )
    return bit_array, offsets


def _score_texts(
    texts: pa.Array,
    lookup_levels: Callable[[np.ndarray], np.ndarray],
    config: NgramConfig,
) -> pa.Array:
    """Score `texts`, calling `lookup_levels` once with the distinct keys in ascending order."""
    keys, offsets = compute_ngram_keys(texts, config.order, config.n_shards)
    levels = np.empty(keys.shape, np.int8)
    keys, indices = sort_with_indices(keys.ravel())
    key_offsets = run_offsets(keys)
    levels.put(
        indices,
        np.repeat(lookup_levels(keys.take(key_offsets[:-1])), np.diff(key_offsets)),
    )

    count_by_level = bloom.dequantised_counts(config.min_count)
    counts = count_by_level.take(levels[0])
    probabilities = np.minimum((counts + 1) / config.add_one_total, 1)
    for order_levels in levels[1:]:
        context_counts = previous(counts, offsets, config.n_texts)
        # An n-gram's count cannot exceed its prefix's or suffix's; capping corrects false positives.
        counts = np.minimum(
            np.minimum(counts, context_counts), count_by_level.take(order_levels)
        )
        conditional_probs = np.divide(
            counts, context_counts, out=probabilities.copy(), where=context_counts > 0
        )
        probabilities += config.context_weight * (conditional_probs - probabilities)
    return pa.array(batches.row_sums(np.log10(probabilities), offsets))


@keeping_other_columns
def _score_from_training_probes(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score from the training lookups; Python returns only scores, joined back to the staged rows.

    The shuffle puts any downstream Python UDF in a new stage, avoiding a second worker per task.
    """
    config, blocks = model.layout, model.probed.blocks

    def score_group(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        scores = _score_block(block.sort_by("place"), lookup_results, config)
        return pa.table({"block": block["block"][:1], "scores": [scores.to_numpy()]})

    by_block = blocks.select("block", "place", "text").groupBy("block")
    cogrouped = by_block.cogroup(model.probed.answers.groupBy("block"))
    block_scores = cogrouped.applyInArrow(
        score_group, "block long, scores array<double>"
    )
    joined_df = blocks.join(block_scores.hint("shuffle_hash"), "block")
    # Spark would defer a plain index lookup, so every row would carry the full array downstream.
    row_score = explode(F.slice("scores", col("place").cast("int") + 1, 1))
    return joined_df.select(*docs.columns, row_score.alias("score"))


@keeping_other_columns
def _score_by_broadcast(docs: DataFrame, model: NgramModel) -> DataFrame:
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(_gathered(model))
    config = model.layout

    def score_batch(texts: pa.Array) -> pa.Array:
        return _score_texts(
            texts, bloom.LogFrequencyFilter(*broadcast_filter.value).levels, config
        )

    return docs.withColumn(
        "score",
        batches.make_batched_text_udf(score_batch, "double", SCORING_BYTES)("text"),
    )


@keeping_other_columns
def _score_by_shuffle(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Look up each block's distinct n-grams in the shards, then cogroup with the results to score.

    Results contain only levels, in key order, so each block recomputes its keys. Texts and shards
    are bucketed, so only the lookup requests and results are shuffled.
    """
    config = model.layout

    def score_group(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        return block.append_column("score", _score_block(block, lookup_results, config))

    blocks = _stage_in_blocks(docs, config)
    cogrouped = blocks.groupBy("block").cogroup(
        _answers(blocks, model).groupBy("block")
    )
    scored_df = cogrouped.applyInArrow(
        score_group, _extend_schema(blocks, score="double")
    )
    return scored_df.drop("block", "place")


def _stage_in_blocks(docs: DataFrame, config: NgramConfig) -> DataFrame:
    """Add a `block` id and the row's index within it (`place`), then stage bucketed by block."""

    def assign_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in rows:
            for chunk in batches.iter_batch_slices(batch["text"], COUNTING_BYTES):
                block = batch[chunk]
                block = block.append_column(
                    "block", np.full(len(block), next(block_ids))
                )
                yield block.append_column("place", np.arange(len(block)))

    blocks = docs.mapInArrow(
        assign_blocks, _extend_schema(docs, block="long", place="long")
    )
    return stage_bucketed(blocks, "block", _bucket_count(docs, config))


def _score_block(
    block: pa.Table, lookup_results: pa.Table, config: NgramConfig
) -> pa.Array:
    """Score the texts in `block`, which must be sorted by `place`."""
    lookup_results = lookup_results.sort_by("shard")
    scores = []
    for start, stop in itertools.pairwise(
        [*np.unique(lookup_results["start"]), len(block)]
    ):
        run_levels = lookup_results["levels"].filter(
            pc.equal(lookup_results["start"], start)
        )
        levels, _ = batches.to_ragged_bytes(run_levels.combine_chunks())
        texts = block["text"][start:stop].combine_chunks()
        scores.append(_score_texts(texts, lambda _, levels=levels: levels, config))
    return pa.concat_arrays(scores)


def _answers(blocks: DataFrame, model: NgramModel) -> DataFrame:
    """Look up the `levels` of the distinct n-grams, in key order, per `shard` and run of texts.

    A `block` may be read as several contiguous runs, each identified by its `start` position.
    """
    config = model.layout

    def build_requests(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            block_ids = batch["block"].to_numpy()
            positions = batch["place"].to_numpy()
            is_run_start = (np.diff(block_ids, prepend=-1) != 0) | (
                np.diff(positions, prepend=-1) != 1
            )
            for start, stop in itertools.pairwise(
                [*np.flatnonzero(is_run_start), len(batch)]
            ):
                keys, _ = _count_distinct_keys(batch["text"][start:stop], config)
                yield _with_run_columns(
                    _group_by_shard(keys)[0], block_ids[start], positions[start]
                )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        bit_array = np.frombuffer(b"".join(shard["bits"].to_pylist()), np.uint64)
        return _build_lookup_results(
            requests,
            _lookup_shard_levels(bit_array, _unpack_uint32(requests["fingerprints"])),
        )

    def run_lookup_round(round_df: DataFrame, n_salts: int) -> DataFrame:
        requests = round_df.select("block", "place", "text").mapInArrow(
            build_requests, f"{_SHARD_PART_SCHEMA}, {_RUN_SCHEMA}"
        )
        shards, group_keys = model.shards, ["shard"]
        if n_salts > 1:
            requests = requests.withColumn("lane", pmod(xxhash64("block"), n_salts))
            shards = shards.withColumn(
                "lane", explode(expr(f"sequence(0L, {n_salts - 1}L)"))
            )
            group_keys.append("lane")
        cogrouped = requests.groupBy(*group_keys).cogroup(shards.groupBy(*group_keys))
        return staged(cogrouped.applyInArrow(probe_shard, _LOOKUP_RESULT_SCHEMA))

    quantiles = [(i + 1) / LOOKUP_WAVES for i in range(LOOKUP_WAVES)]
    stats_df = blocks.agg(
        F.sum(octet_length("text")), percentile_approx("block", quantiles)
    )
    n_bytes, upper_bounds = stats_df.first()
    block_ranges = itertools.pairwise([-1, *sorted(set(upper_bounds or [0]))])
    round_dfs = [
        blocks.filter(col("block").between(lower + 1, upper))
        for lower, upper in block_ranges
    ]
    # If a round has much more text than the training data, salt requests across shard replicas.
    n_salts = 1 + (n_bytes or 0) // (
        len(round_dfs) * config.n_shards * ASKING_BYTES_PER_SHARD
    )
    return reduce(
        lambda acc, df: acc.union(df),
        [run_lookup_round(round_df, n_salts) for round_df in round_dfs],
    )


def _extend_schema(rows: DataFrame, **column_types: str) -> StructType:
    return rows.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
    ).schema
