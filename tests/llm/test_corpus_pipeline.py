"""Per-stage and end-to-end tests for the corpus pipeline on the edge-case corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from quartermill.llm.jobs import load_word_vocabulary
from quartermill.llm.tokens import tokenize
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    with_clashing_columns,
)

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


def apply_stage(spark, data_dir, stage_name):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df = with_clashing_columns(
        docs_df, "score", "simhash", "contaminated", "secrets", "n_tokens"
    )
    result_df = STAGES[stage_name](spark, docs_df, data_dir)
    assert stage_name == "best_fit_packing" or result_df.dtypes == docs_df.dtypes
    return result_df


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [30, 31, 32, 33, None]),
        ("simhash_near_dedup", [31, 32, 43, 45, 60, 60, None]),
        ("benchmark_decontamination", [35, 50]),
    ],
)
def test_filter_stage_drops_only_expected_documents(
    spark, odd_corpus_dir, name, dropped
):
    retained_ids = Counter(
        row.doc_id
        for row in assert_extra_columns_preserved(
            apply_stage(spark, odd_corpus_dir, name)
        )
    )
    removed_ids = Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS) - retained_ids
    ambiguous_language_ids = Counter([34, 35, -7] if name == "language_id" else [])
    assert removed_ids - ambiguous_language_ids == Counter(dropped)


def test_redacts_secrets_and_recomputes_n_chars(spark, odd_corpus_dir):
    rows = assert_extra_columns_preserved(
        apply_stage(spark, odd_corpus_dir, "secret_scans")
    )
    assert_rows_equal(
        [r[:2] for r in rows if r.doc_id != 52],
        [r for r in EDGE_CASE_ROWS if r[0] != 52],
    )
    assert any(
        'Token = "[REDACTED]" and [REDACTED] ' in (row.text or "") for row in rows
    )
    assert all(row.n_chars == len(row.text or "") for row in rows)


def test_every_row_is_packed(spark, odd_corpus_dir):
    first_pieces_df = apply_stage(spark, odd_corpus_dir, "best_fit_packing").filter(
        "piece_start = 0"
    )
    assert_rows_equal(
        first_pieces_df.select("doc_id"), [row[:1] for row in EDGE_CASE_ROWS]
    )


def test_pipeline_applies_all_stages_before_packing(spark, odd_corpus_dir):
    pieces = (
        corpus_pipeline.run_pipeline(spark, odd_corpus_dir)
        .orderBy("piece_start")
        .collect()
    )
    packed_ids = {row.doc_id for row in pieces}
    assert packed_ids >= {*range(24), 40, 41, 42, 44, 51, 52, 60, 61}
    assert not packed_ids & {30, 31, 32, 33, 35, 43, 45, 50}
    redacted_df = apply_stage(spark, odd_corpus_dir, "secret_scans").filter(
        "doc_id = 52"
    )
    expected = tokenize(redacted_df, load_word_vocabulary()).first().token_ids
    assert b"".join(row.token_ids for row in pieces if row.doc_id == 52) == expected


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus_dir).collect() == []
