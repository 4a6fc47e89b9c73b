"""Detect near-duplicates using SimHash (Charikar, 2002) and a trie self-join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat_ws,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from quartermill.llm import batches
from quartermill.llm.corpus import (
    WORD_PATTERN,
    ascii_lower,
    document_key,
    keeping_other_columns,
    staged,
    text_or_empty,
)
from quartermill.llm.hamming_trie import find_near_pairs
from quartermill.operators.columns import prevent_filter_pushdown
from quartermill.operators.components import connected_components
from quartermill.operators.joins import Lookup, with_group_aggregate

SHINGLE_WORDS, MAX_DISTANCE = 3, 2
TEXTS_PER_BATCH = 256


@keeping_other_columns
def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `simhash`, a long holding the strict bitwise majority of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on whitespace. Every run of `shingle_words` words is a
    shingle, duplicates included. A shorter text is a single shingle; one with no words hashes to 0.
    """
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)
    words_df = prevent_filter_pushdown(docs.withColumn("words", words), "words")
    starts = sequence(lit(1), greatest(size("words") - shingle_words + 1, lit(1)))

    def hash_shingle(start: Column) -> Column:
        return xxhash64(concat_ws(" ", F.slice("words", start, shingle_words)))

    hashes = when(size("words") > 0, transform(starts, hash_shingle)).otherwise(array())
    return words_df.select(
        *docs.columns, arrow_udf(_majority_bits, "long")(hashes).alias("simhash")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `simhash` and `component_id` for every row, dropping other columns.

    Hashes within a Hamming distance of `max_distance` are connected. `component_id` is the smallest
    id in the connected component, and is null only if all its ids are null. Text that is null,
    empty or has no words hashes to 0. Long texts are not truncated. Duplicate rows are preserved.
    Sharing an id does not connect different texts. Empty input returns no rows.
    """
    members_df = _assign_components(docs, shingle_words, max_distance)
    min_doc_id = F.min("key.doc_id").alias("component_id")
    labelled_df = with_group_aggregate(
        members_df, ["component"], min_doc_id, spread_by="row"
    )
    return labelled_df.select("key.doc_id", "simhash", "component_id")


@keeping_other_columns
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by the text hash and then by
    the other columns, so exact duplicates are also reduced to one row.
    """
    members_df = _assign_components(docs, shingle_words, max_distance)
    canonical_keys_df = members_df.groupBy("component").agg(F.min("key").alias("key"))
    tiebreaker = to_json(struct(*docs.drop("text").columns))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    deduped_df = (
        docs.withColumn("key", document_key())
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduped_df.join(canonical_keys_df, "key", "semi").select(*docs.columns)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `simhash`, `component` and `row` id, searching duplicates once."""
    hashed_df = with_simhash(docs.select("doc_id", "text"), shingle_words)
    row_id = monotonically_increasing_id().alias("row")
    hashes = staged(hashed_df.select(document_key().alias("key"), "simhash", row_id))
    edges_df = find_near_pairs(hashes, "simhash", max_distance)
    components_df = connected_components(edges_df, "one", "other").toDF(
        "simhash", "component"
    )
    members_df = Lookup(components_df, "simhash").attach_to(hashes, "left")
    return members_df.withColumn("component", coalesce("component", "simhash"))


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Compute the strict bitwise majority of each list of hashes using per-byte histograms."""
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    result = np.zeros((len(hashes), 8), np.uint8)
    for start in range(0, len(hashes), TEXTS_PER_BATCH):
        batch = hashes[start : start + TEXTS_PER_BATCH]
        offsets = batch.offsets.to_numpy()
        bin_offsets = 256 * batches.parent_indices(offsets)
        for byte_idx, byte_values in enumerate(
            batch.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T
        ):
            histograms = np.bincount(
                bin_offsets + byte_values, minlength=256 * len(batch)
            ).reshape(-1, 256)
            is_majority = 2 * (histograms @ bit_table) > np.diff(offsets)[:, None]
            result[start : start + len(batch), byte_idx] = np.packbits(is_majority)
    return pa.array(result.view(np.int64).ravel())
