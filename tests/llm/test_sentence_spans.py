"""Test sentence-span deduplication against a sequential reference implementation."""

import re

import pytest
import xxhash
from pyspark.sql.functions import lit, regexp_extract_all

from quartermill.llm import jobs
from quartermill.llm.sentence_spans import SENTENCE_PATTERN, remove_repeated_spans
from tests.comparing import assert_plan_scales, assert_rows_equal
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    read_rows,
    with_clashing_columns,
)

REFERENCE_SENTENCE_PATTERN = r"""(?!\z)\s*+(?:[^.!?。！？\n]++|[.!?]++["')\]]*+(?!\s))*+[.!?。！？]*+["')\]]*+\s*+"""


def split_sentences(text):
    end_pattern = (
        r"""(?:[.!?]["')\]]*(?=\s)|[。！？][.!?。！？]*["')\]]*|\S(?=[^\S\n]*\n))\s*"""
    )
    boundaries = sorted(
        {
            0,
            len(text),
            *(match.end() for match in re.finditer(end_pattern, text, re.ASCII)),
        }
    )
    return [text[start:end] for start, end in zip(boundaries, boundaries[1:])]


def brute_force_span_dedup(rows):
    def sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            xxhash.xxh64_intdigest(row[1] or "", 42) ^ 1 << 63,
        )

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        sentences, removed_indices = split_sentences(text or ""), set()
        for start in range(len(sentences)):
            for stop in range(start + 1, min(start + 3, len(sentences)) + 1):
                span = tuple(s.strip(" \t\n\x0b\x0c\r") for s in sentences[start:stop])
                if span in seen:
                    removed_indices.update(range(start, stop))
                elif (
                    len(span) == 3
                    or len(" ".join(span).encode()) >= {1: 200, 2: 100}[len(span)]
                ):
                    seen.add(span)
        retained = "".join(
            s for index, s in enumerate(sentences) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and retained,
            len(sentences),
            len(removed_indices),
        )
    return [results[row] for row in rows]


def test_job_matches_brute_force(spark, corpus_dir):
    result_df = jobs.deduplicated_sentences(spark, corpus_dir)
    assert_plan_scales(result_df)
    assert_rows_equal(result_df, brute_force_span_dedup(read_rows(corpus_dir)))


def test_removes_only_later_occurrences_of_complete_spans(spark):
    unpunctuated = re.sub(r"[.,\n]+", " ", generate_text(1, 60))
    rows = [
        (2, 'Intro!  A one.\nB "two?" C 3.5 three. Outro'),
        (1, 'A one. B "two?" C 3.5 three.'),
        (3, 'A one. B "two?" Something else.'),
        (4, "X. Y. Z. X. Y. Z. W."),
        (5, unpunctuated),
        (6, f"Head.\n{unpunctuated}\nTail."),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows), "n_removed")
    actual = {
        row.doc_id: row.text
        for row in assert_extra_columns_preserved(remove_repeated_spans(docs_df))
    }
    assert actual == dict(rows) | {
        2: "Intro!  Outro",
        4: "X. Y. Z. W.",
        6: "Head.\nTail.",
    }


def test_removes_only_complete_sentences_from_embedded_duplicate_passage(spark):
    # The numbered words are synthetic test data.
    words = [f"w{n:02}" + "." * (n in (11, 24, 37)) for n in range(51)]
    passage = " ".join(words)
    partial_sentences = " ".join(words[:12] + words[38:])
    rows = [(1, f"First {passage} here."), (2, f"Second {passage} there.")]
    result_df = remove_repeated_spans(create_documents_df(spark, rows))
    assert_rows_equal(
        result_df, [(*rows[0], 4, 0), (2, f"Second {partial_sentences} there.", 4, 2)]
    )


def test_span_shared_by_all_documents_is_kept_only_in_first(spark):
    rows = [(n, f"Own {n}. Same. Old. Story.") for n in range(3000)]
    expected = [rows[0], *((n, f"Own {n}. ") for n in range(1, 3000))]
    assert_rows_equal(
        remove_repeated_spans(create_documents_df(spark, rows))["doc_id", "text"],
        expected,
    )


def test_handles_document_with_many_sentences(spark):
    result_df = remove_repeated_spans(
        create_documents_df(spark, [(1, "Yes. " * 200_000)])
    )
    assert_rows_equal(result_df, [(1, "Yes. ", 200_000, 199_999)])


def test_sentence_pattern_matches_reference_across_code_points(spark):
    code_points = [*range(0xD800), *range(0xE000, 0x10100), 0x1F600, 0x10FFFF]
    docs_df = create_documents_df(
        spark, [(1, "".join(f"a{chr(code)}b.{chr(code)} " for code in code_points))]
    )
    splits = [
        regexp_extract_all("text", lit(pattern), 0)
        for pattern in (SENTENCE_PATTERN, REFERENCE_SENTENCE_PATTERN)
    ]
    actual, expected = docs_df.select(*splits).first()
    assert actual == expected


def test_sentence_pattern_is_over_twice_as_fast_as_reference(spark):
    java = spark._jvm.java
    text = ("word " * 200 + "end. ") * 1000
    clock = java.lang.System.nanoTime

    def time_matcher(matcher):
        start = clock()
        matcher.replaceAll("")
        return clock() - start

    matchers = [
        java.util.regex.Pattern.compile(p).matcher(text)
        for p in (SENTENCE_PATTERN, REFERENCE_SENTENCE_PATTERN)
    ]
    optimized_ns, reference_ns = map(
        min, zip(*([time_matcher(matcher) for matcher in matchers] for _ in range(20)))
    )
    assert optimized_ns < reference_ns / 2


def test_rejects_zero_span_length(spark):
    with pytest.raises(ValueError, match="at least one"):
        remove_repeated_spans(create_documents_df(spark, []), 0)
