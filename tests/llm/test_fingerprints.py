"""Tests for locally consistent parsing: fingerprints, shared phrases and similarity estimates."""

from collections import defaultdict

import pytest

from quartermill.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    extract_phrases,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def test_fingerprints_match_iff_texts_are_equal(spark):
    docs_df = with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + EDGE_CASE_ROWS[::-1]), "fingerprint"
    )
    rows = assert_extra_columns_preserved(with_fingerprints(docs_df))
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(rows) == 2 * len(EDGE_CASE_ROWS)
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({text_fingerprint for _, text_fingerprint in pairs})
    )


def test_each_level_partitions_text_and_phrase_names_identify_content(spark):
    texts = {
        1: generate_text(1, 300),
        2: "a" * 500 + "ab" * 300 + generate_text(1, 100),
        3: "x",
        4: None,
    }
    spans_by_level = defaultdict(list)
    contents_by_name = defaultdict(set)
    for row in extract_phrases(
        create_documents_df(spark, list(texts.items())).coalesce(1), min_bytes=1
    ).collect():
        spans_by_level[row.doc_id, row.level].append((row.start, row.end))
        contents_by_name[row.name].add(texts[row.doc_id].encode()[row.start : row.end])
    assert {doc_id for doc_id, _ in spans_by_level} == {1, 2, 3}
    assert all(len(contents) == 1 for contents in contents_by_name.values())
    for (doc_id, level), spans in spans_by_level.items():
        starts, ends = zip(*sorted(spans))
        assert (*starts, len(texts[doc_id].encode())) == (0, *ends)
        assert level == 1 or 2 * len(spans) <= len(spans_by_level[doc_id, level - 1])


def test_interior_phrases_are_independent_of_passage_offset(spark):
    passage = generate_text(1, 600)
    prefixes = [generate_text(10 + n, 50)[: 7 * n] for n in range(12)]
    rows = [
        (n, prefix + passage + generate_text(30 + n, n + 1))
        for n, prefix in enumerate(prefixes)
    ]
    interior_phrases = defaultdict(set)
    for row in (
        extract_phrases(create_documents_df(spark, rows), min_bytes=1)
        .filter("level <= 4")
        .collect()
    ):
        start = row.start - len(prefixes[row.doc_id].encode())
        if 600 <= start <= len(passage.encode()) - 600:
            interior_phrases[row.doc_id].add((row.level, start, row.name))
    assert len(interior_phrases[0]) > 1000
    assert all(interior_phrases[n] == interior_phrases[0] for n in range(12))


def test_similarity_reflects_text_overlap(spark):
    a, b, c = (generate_text(seed, 1000) for seed in range(3))
    pairs = [
        (a, a),
        (None, ""),
        (a + b, "new " + b + a),
        (a + b, a + c),
        (a, b),
        ("x", ""),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    similarities = pairs_df.select(
        estimate_similarity(fingerprint("one"), fingerprint("other"))
    ).collect()
    assert [row[0] for row in similarities] == pytest.approx(
        [1, 1, 1, 0.4, 0.1, 0], abs=0.13
    )
    assert similarities[0][0] == similarities[1][0] == 1


def test_null_and_empty_texts_share_fingerprint_and_have_no_phrases(spark):
    docs_df = create_documents_df(spark, [(1, None), (2, "")])
    assert with_fingerprints(docs_df).select("fingerprint").distinct().count() == 1
    assert extract_phrases(docs_df, min_bytes=0).collect() == []


def test_empty_table_has_no_fingerprints(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        with_fingerprints(docs_df).collect() == extract_phrases(docs_df).collect() == []
    )
