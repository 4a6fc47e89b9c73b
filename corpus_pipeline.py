"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All stages
but the last preserve their input columns, including extra ones, and every stage accepts an empty
DataFrame. Rows are never dropped just for having a null ID or label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, zeroifnull

from quartermill.llm import decontamination, language_id, packing, secret_scan, simhash
from quartermill.llm.corpus import read_documents, staged
from quartermill.llm.jobs import load_word_vocabulary
from quartermill.llm.tokens import tokenize
from quartermill.sources.tables import read_table
from quartermill.workspace import new_scratch_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or have under half their letters in one language.

    The model is trained on the labels in `docs`. Without labels, only the first two rules apply.
    """
    return language_id.keep_identified(docs, language_id.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping one row per cluster by lowest ID.

    Duplicate rows fall into the same cluster, as do all texts that are null or have no words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word 13-gram overlap with the `benchmark` table is 5% or more.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`, keeping every row.

    A null text stays null and gets an `n_chars` of 0.
    """
    ledger = secret_scan.BlobLedger(spark, new_scratch_path(spark, "ledger"))
    redacted_df = secret_scan.redact_secrets(docs, ledger)
    return redacted_df.withColumn("n_chars", zeroifnull(length("text")).cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into training sequences, returning one row per document chunk.

    Concatenating the `token_ids` of a sequence's chunks in `offset` order rebuilds the sequence.
    A null or empty text yields a chunk with only the end token. Extra columns are dropped.
    """
    vocabulary = load_word_vocabulary()
    sequences_df = packing.pack_sequences(tokenize(docs, vocabulary), vocabulary)
    return packing.unpack_sequences(sequences_df, vocabulary)


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output for the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
