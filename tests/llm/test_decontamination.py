"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import hashlib
import re
from collections import defaultdict

import pytest

from quartermill.crosscheck import build_sql_statement
from quartermill.llm import decontamination, jobs
from tests.comparing import (
    assert_matches_duckdb,
    assert_plan_scales,
    assert_rows_equal,
    get_physical_plan,
)
from tests.llm.corpora import (
    BENCHMARK,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_extra_columns_preserved,
    create_documents_df,
    read_rows,
    with_clashing_columns,
)


def brute_force_contamination(doc_rows, benchmark_rows):
    """Yield each document's ID, word count, matched word positions and matched item IDs."""

    def extract_words(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, extract_words(text)) for item_id, text in benchmark_rows
    ):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    for doc_id, words in ((doc_id, extract_words(text)) for doc_id, text in doc_rows):
        hit_positions, item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), sorted(hit_positions), sorted(item_ids - {None})


def items(spark, rows):
    return create_documents_df(spark, rows, "item_id")


def test_job_matches_brute_force_without_python_udfs(spark, corpus_dir):
    def summarize(doc_id, n_words, hit_positions, item_ids):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        return (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            0 < 20 * len(hit_positions) >= n_words,
        )

    result_df = jobs.benchmark_contamination(spark, corpus_dir)
    assert_plan_scales(result_df)
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(result_df))
    expected = brute_force_contamination(
        read_rows(corpus_dir), read_rows(corpus_dir, "benchmark")
    )
    assert_rows_equal(result_df, [summarize(*row) for row in expected])


def test_job_matches_duckdb(spark, small_dir):
    result_df = jobs.benchmark_contamination(spark, small_dir)
    assert_matches_duckdb(
        result_df, build_sql_statement("benchmark_contamination"), small_dir
    )


@pytest.mark.parametrize(("benchmark", "limit"), [(BENCHMARK * 2, 0), ([], 100)])
def test_benchmarks_that_are_empty_or_too_large_to_broadcast(spark, benchmark, limit):
    docs_df = with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "n_words", "item_id"
    )
    result_df = decontamination.find_contamination(
        docs_df,
        with_clashing_columns(items(spark, benchmark)),
        max_broadcast_windows=limit,
    )
    actual = [
        (r.doc_id, r.n_words, r.hit_words, r.item_ids)
        for r in assert_extra_columns_preserved(result_df)
    ]
    assert_rows_equal(
        actual, list(brute_force_contamination(EDGE_CASE_ROWS, benchmark))
    )


def test_drops_documents_at_five_percent_contamination(spark):
    rows = [
        (1, "x " * 38 + "tiny item"),
        (2, "x " * 39 + "tiny item"),
        (3, None),
        (4, ""),
    ]
    filtered_df = decontamination.drop_contaminated(
        create_documents_df(spark, rows), items(spark, BENCHMARK)
    )
    assert_rows_equal(filtered_df, rows[1:])


def test_removes_matched_spans_with_their_separators(spark):
    rows = [(1, "> Keep, TINY--item; É! tiny item"), (2, "tiny thing item"), (3, None)]
    cleaned_df = decontamination.remove_benchmark_spans(
        create_documents_df(spark, rows), items(spark, BENCHMARK)
    )
    assert_rows_equal(cleaned_df, [(1, "> Keep, É! "), *rows[1:]])


def test_enumerated_separators_match_regex_character_ranges(spark):
    assert "-" not in decontamination.SEPARATORS
    rows = [
        (code_point, f"a{chr(code_point)}b") for code_point in [*range(300), 0x1F600]
    ]
    result_df = decontamination.find_contamination(
        create_documents_df(spark, rows), items(spark, [])
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words"),
        [row[:2] for row in brute_force_contamination(rows, [])],
    )
