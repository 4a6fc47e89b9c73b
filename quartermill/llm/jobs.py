"""Jobs that run corpus operators with production settings on a data folder's `documents` table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from quartermill.llm import (
    decontamination,
    fingerprints,
    language_id,
    ngram_scoring,
    packing,
    repeated_strings,
    secret_scan,
    sentence_spans,
    simhash,
    token_files,
    unigram_scoring,
)
from quartermill.llm.corpus import read_documents, text_or_empty
from quartermill.llm.secret_rules import BASE_RULES
from quartermill.llm.tokens import Vocabulary, tokenize
from quartermill.sources.tables import read_table
from quartermill.workspace import new_scratch_path

VOCABULARY_FILE, END_ID = "word_bpe_49k.json", 1


def read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `doc_id` and `text` columns of the corpus."""
    return read_documents(spark, data_dir).select("doc_id", "text")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `num_folds`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level vocabulary from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return Vocabulary.load(path, END_ID, by_word=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    docs = read_documents(spark, data_dir)
    model = language_id.train_language_model(docs.filter(~in_fold(1, 3)))
    texts_df = docs.select("doc_id", in_fold(1, 3).alias("held_out"), "text")
    return language_id.identify_languages(texts_df, model).select(
        "doc_id", "held_out", "lang_pred", "score", size("segments").alias("n_segments")
    )


def deduplicated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-sentence spans across the corpus, keeping the first occurrence."""
    return sentence_spans.remove_repeated_spans(read_document_texts(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint for pairwise similarity estimation."""
    return fingerprints.with_fingerprints(read_document_texts(spark, data_dir)).drop(
        "text"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    folder = folder or new_scratch_path(spark, "token-files")
    vocabulary = load_word_vocabulary(tokenizer_dir)
    token_files.write_token_files(
        read_document_texts(spark, data_dir), vocabulary, folder
    )
    tokens_df = token_files.read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trigram and unigram log10 probabilities, holding out a seventh of the corpus."""
    docs = read_document_texts(spark, data_dir)
    is_held_out = in_fold(2, 7)
    word_counts = unigram_scoring.count_words(docs.filter(~is_held_out))
    model = ngram_scoring.train_ngram_model(
        docs, counts=word_counts, held_out=is_held_out
    )
    scored_df = unigram_scoring.unigram_scores(
        ngram_scoring.score_documents(docs, model), word_counts
    )
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(word_counts.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document's tokens to positions in training sequences of 512 to 8,192 tokens."""
    tokens_df = tokenize(
        read_document_texts(spark, data_dir), load_word_vocabulary(tokenizer_dir)
    )
    return packing.plan_sequences(tokens_df)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack training sequences of 512 to 8,192 tokens and return document chunks with token ids."""
    vocabulary = load_word_vocabulary(tokenizer_dir)
    tokens_df = tokenize(read_document_texts(spark, data_dir), vocabulary)
    return packing.unpack_sequences(
        packing.pack_sequences(tokens_df, vocabulary), vocabulary
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Two documents are connected if their SimHashes are within Hamming distance 2.
    """
    groups_df = simhash.find_near_duplicate_groups(read_document_texts(spark, data_dir))
    simhash_hex = lower(lpad(F.hex("simhash"), 16, "0"))
    return groups_df.select("doc_id", simhash_hex.alias("fingerprint"), "component_id")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find secrets in each document. With `ledger_dir`, previously seen texts are not rescanned."""
    ledger = secret_scan.BlobLedger(
        spark, ledger_dir or new_scratch_path(spark, "ledger")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", spans)

    base_kinds = [rule.kind for rule in BASE_RULES]
    return secret_scan.find_secrets(
        read_document_texts(spark, data_dir), ledger
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and return removal statistics per document."""
    removed_bytes = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    deduplicated_df = repeated_strings.remove_repeated_strings(
        read_document_texts(spark, data_dir)
    )
    return deduplicated_df.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the `benchmark` table and the items matched."""
    benchmark = read_table(spark, data_dir, "benchmark")
    annotated_df = decontamination.find_contamination(
        read_document_texts(spark, data_dir), benchmark
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return annotated_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
