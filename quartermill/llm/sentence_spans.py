"""Deduplicate passages using sliding sentence spans (based on Raffel et al., 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from quartermill.llm.corpus import (
    WHITESPACE,
    document_key,
    keeping_other_columns,
    text_or_empty,
)
from quartermill.operators.columns import prevent_filter_pushdown

# Java regex uses a lookup table for individually listed Latin-1 characters and one check for a
# single range, but tests a mixed class part by part. The mixed class is therefore the last fallback.
_LATIN_NON_TERMINATORS = "".join(
    rf"\x{code:02X}" for code in range(256) if chr(code) not in ".!?\n"
)
_NON_TERMINATOR_PATTERN = (
    rf"[{_LATIN_NON_TERMINATORS}]++|[Ā-、]++|[〃-힣]++|[^.!?。！？\n]"
)
# Matches a sentence and its surrounding whitespace. A sentence ends at a newline, at a full-width
# terminator, or at terminators and closing quotes or brackets followed by whitespace.
# Concatenating all matches reproduces the original text.
SENTENCE_PATTERN = rf"""(?!\z)\s*+(?:{_NON_TERMINATOR_PATTERN}|[.!?]++["')\]]*+(?!\s))*+[.!?。！？]*+["')\]]*+\s*+"""


@keeping_other_columns
def remove_repeated_spans(
    docs: DataFrame,
    span_sentences: int = 3,
    long_span_bytes: int = 200,
    long_pair_bytes: int = 100,
) -> DataFrame:
    """Remove the sentences of duplicate spans from `text`, keeping the first occurrence.

    A span is any run of `span_sentences` consecutive sentences. A shorter run also qualifies if it
    reaches `long_span_bytes`, which catches passages with little punctuation, or if it has two or
    more sentences and reaches `long_pair_bytes`, which catches the middle of a passage that starts
    and ends mid-sentence. Partially repeated sentences are kept. Sentences are compared exactly
    after trimming whitespace. The first occurrence is the earliest one in the document with the
    smallest id. Spans are evaluated on the input, not on the text left after removal.

    Adds `n_sentences` and `n_removed`, the original and removed sentence counts. Null or empty text
    is unchanged, and long texts are not truncated. Null ids sort last, and texts sharing an id are
    ordered by hash. Rows with the same id and text are treated as one document and get the same
    result. Empty input returns no rows. Other columns are preserved unless an added column
    replaces them.
    """
    if span_sentences < 1:
        raise ValueError("A span needs at least one sentence.")

    def span_start(span_id: Column) -> Column:
        return (span_id / span_sentences).cast("int")

    def span_length(span_id: Column) -> Column:
        return span_id % span_sentences + 1

    def get_sentences(span_id: Column) -> Column:
        return F.slice("trimmed", span_start(span_id) + 1, span_length(span_id))

    def is_eligible(span_id: Column) -> Column:
        multi_sentence_min = when(
            span_length(span_id) > 1, min(long_pair_bytes, long_span_bytes)
        )
        min_bytes = multi_sentence_min.otherwise(long_span_bytes)
        is_long = octet_length(concat_ws(" ", get_sentences(span_id))) >= min_bytes
        in_bounds = span_start(span_id) + span_length(span_id) <= size("trimmed")
        return in_bounds & ((span_length(span_id) == span_sentences) | is_long)

    def hash_span(span_id: Column) -> Column:
        low = xxhash64(get_sentences(span_id))
        high = xxhash64(lit(1), get_sentences(span_id))
        return struct(span_id.alias("span"), low.alias("low"), high.alias("high"))

    # A span id encodes the index of its first sentence and its length.
    span_ids = F.filter(_indices(size("trimmed") * span_sentences), is_eligible)
    keyed_df = docs.withColumn("key", document_key())

    # min() is partially aggregated before the shuffle, so a span in every document causes no skew.
    # Collect the first occurrences per document; all of its other spans are duplicates.
    first_occurrences_df = (
        _with_sentences(keyed_df)
        .select("key", inline(transform(span_ids, hash_span)))
        .groupBy("low", "high")
        .agg(F.min(struct("key", "span")).alias("first"))
        .groupBy("first.key")
        .agg(collect_list("first.span").alias("firsts"))
    )

    duplicate_spans = array_except(span_ids, coalesce("firsts", array()))
    drop_indices = transform(
        duplicate_spans,
        lambda s: sequence(span_start(s), span_start(s) + span_length(s) - 1),
    )
    keep_indices = array_except(_indices(size("sentences")), flatten(drop_indices))
    joined_df = _with_sentences(
        keyed_df.join(first_occurrences_df, "key", "left")
    ).withColumn("kept", keep_indices)
    deduped_text = concat_ws("", transform("kept", lambda i: col("sentences")[i]))
    return joined_df.withColumn(
        "text", when(col("text").isNotNull(), deduped_text)
    ).select(
        *docs.columns,
        size("sentences").cast("long").alias("n_sentences"),
        (size("sentences") - size("kept")).cast("long").alias("n_removed"),
    )


def _with_sentences(docs: DataFrame) -> DataFrame:
    sentences_df = docs.withColumn(
        "sentences", regexp_extract_all(text_or_empty(), lit(SENTENCE_PATTERN), 0)
    )
    trimmed = transform("sentences", lambda sentence: btrim(sentence, lit(WHITESPACE)))
    return prevent_filter_pushdown(
        sentences_df.withColumn("trimmed", trimmed), "trimmed"
    )


def _indices(count: Column) -> Column:
    return F.slice(sequence(lit(0), count), 1, count)
