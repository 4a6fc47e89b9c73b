"""Exact corpus word counts and add-one smoothed unigram scores, the baseline for other models.

Texts are split on whitespace with A-Z lowercased, and one end token is appended to each text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    length,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from quartermill.llm import batches
from quartermill.llm.corpus import keeping_other_columns, staged
from quartermill.operators.joins import Lookup

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""
PORTION_BYTES = 16 << 20
MAX_BROADCAST_BYTES = 16 << 20
_ENTRY_OVERHEAD_BYTES = 12
_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_known long, log_counts double, rare array<struct<word: string, uses: long>>"


@dataclass(frozen=True)
class WordCounts:
    """A frequency `table` of each `word` and its count `n`, with corpus totals.

    `octave_bytes[k]` is the size in bytes of the entries whose count is in [2**k, 2**(k + 1)).
    """

    table: DataFrame
    n_texts: int
    n_tokens: int
    n_types: int
    octave_bytes: dict[int, int]

    def least_count_within(self, max_bytes: int) -> int:
        """Return the smallest power of two such that words at least that frequent fit in `max_bytes`."""
        for bucket in sorted(self.octave_bytes, reverse=True):
            max_bytes -= self.octave_bytes[bucket]
            if max_bytes < 0:
                return 2 << bucket
        return 1


def tokenize_texts(texts: pa.Array) -> batches.EncodedWords:
    """Tokenize each text. A null or empty text produces only the end token."""
    vocabulary, indices, offsets = batches.split_words(pc.ascii_lower(texts))
    return batches.EncodedWords(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN], vocabulary.type)]),
        np.insert(indices, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def count_words(docs: DataFrame) -> WordCounts:
    """Count the tokens in the `text` column, including those in duplicate rows."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for batch_slice in batches.iter_batch_slices(batch["text"], PORTION_BYTES):
                tokens = tokenize_texts(batch["text"][batch_slice])
                counts = np.bincount(tokens.indices)
                yield pa.record_batch({"word": tokens.vocabulary, "n": counts})

    partial_counts_df = docs.select(col("text").cast("string")).mapInArrow(
        count_partition, "word string, n long"
    )
    counts_df = staged(partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")))
    bucket_stats = (
        counts_df.groupBy((length(F.bin("n")) - 1).alias("octave"))
        .agg(
            F.sum(when(col("word") == END_TOKEN, col("n")).otherwise(0)).alias(
                "n_texts"
            ),
            F.sum("n").alias("n_tokens"),
            count("*").alias("n_types"),
            F.sum(octet_length("word") + _ENTRY_OVERHEAD_BYTES).alias("n_bytes"),
        )
        .collect()
    )
    totals = (
        sum(row[name] for row in bucket_stats)
        for name in ("n_texts", "n_tokens", "n_types")
    )
    return WordCounts(
        counts_df, *totals, {row["octave"]: row["n_bytes"] for row in bucket_stats}
    )


@keeping_other_columns
def unigram_scores(
    docs: DataFrame, counts: WordCounts, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known` (in-vocabulary tokens) and `base_score`.

    The score sums log10((count + 1) / (total tokens + distinct tokens + 1)) over the tokens. The
    most frequent words are broadcast, up to `max_broadcast_bytes`, and the rest are looked up with
    a join, so the limit does not affect the results.
    """
    is_common = col("n") >= counts.least_count_within(max_broadcast_bytes)
    common_counts = counts.table.filter(is_common).toArrow().combine_chunks()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(common_counts)
    score_udf = batches.make_batched_text_udf(
        lambda texts: _compute_partial_scores(texts, broadcast_counts.value),
        _PARTIAL_SCORE_SCHEMA,
        PORTION_BYTES,
    )
    passthrough_columns = docs.drop("text").columns
    partial_scores_df = docs.withColumn("known", score_udf("text")).select(
        *passthrough_columns, "known.*"
    )
    indexed_df = staged(
        partial_scores_df.withColumn("row", monotonically_increasing_id())
    )
    # Cast to decimal so the sum does not depend on aggregation order.
    log_count = (col("uses") * log10(col("n") + 1)).cast("decimal(28, 14)")
    rare_scores_df = (
        Lookup(
            counts.table.filter(~is_common), "word", max_broadcast_bytes, is_stored=True
        )
        .attach_to(indexed_df.select("row", inline("rare")))
        .groupBy("row")
        .agg(
            F.sum("uses").alias("n_rare"),
            F.sum(log_count).cast("double").alias("rare_logs"),
        )
    )
    log_total = math.log10(counts.n_tokens + counts.n_types + 1)
    score = col("log_counts") + zeroifnull("rare_logs") - col("n_tokens") * log_total
    return indexed_df.join(rare_scores_df, "row", "left").select(
        *passthrough_columns,
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        score.alias("base_score"),
    )


def _compute_partial_scores(texts: pa.Array, common_counts: pa.Table) -> pa.StructArray:
    """Score each text's words found in `common_counts`, and list the rest with their frequencies."""
    vocabulary, indices, offsets = tokenize_texts(texts)
    counts = (
        common_counts["n"]
        .take(pc.index_in(vocabulary, common_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    rare_positions = np.flatnonzero((counts == 0)[indices])
    rare_offsets = np.searchsorted(rare_positions, offsets)
    pairs, frequencies = np.unique(
        batches.parent_indices(rare_offsets) << 32 | indices[rare_positions],
        return_counts=True,
    )
    return batches.struct_array(
        n_tokens=np.diff(offsets),
        n_known=np.diff(offsets - rare_offsets),
        log_counts=batches.row_sums(np.log10(counts + 1)[indices], offsets),
        rare=batches.list_array(
            batches.struct_array(
                word=vocabulary.take(pairs & 0xFFFFFFFF), uses=frequencies
            ),
            np.searchsorted(pairs >> 32, np.arange(len(offsets))),
        ),
    )
