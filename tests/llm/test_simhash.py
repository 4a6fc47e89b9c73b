"""Test SimHash grouping and the trie self-join against brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash

from quartermill.llm import jobs, simhash
from quartermill.llm.hamming_trie import find_near_pairs
from tests.comparing import assert_plan_scales, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    read_rows,
    with_clashing_columns,
    split_words,
)


def compute_simhash(text):
    words = split_words(text)
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_by_simhash(rows):
    groups = []
    for doc_id, text in rows:
        fingerprint = compute_simhash(text)
        matching_groups = [
            g
            for g in groups
            if any((fingerprint ^ other).bit_count() <= 2 for _, other in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            sum(matching_groups, [(doc_id, fingerprint)])
        ]
    return groups


def get_min_doc_id(group):
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


def test_job_matches_brute_force(spark, corpus_dir):
    groups = group_by_simhash(read_rows(corpus_dir))
    expected = [
        (n, f"{fingerprint:016x}", get_min_doc_id(group))
        for group in groups
        for n, fingerprint in group
    ]
    assert_rows_equal(jobs.simhash_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("max_distance", "max_node_leaves"), [(0, 5000), (2, 650), (4, 5000)]
)
def test_trie_finds_exactly_the_pairs_within_hamming_distance(
    spark, monkeypatch, max_distance, max_node_leaves
):
    monkeypatch.setattr("quartermill.llm.hamming_trie.PAIRS_PER_STEP", 5000)
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**64, 200, np.uint64)
    centres[:100] >>= 9
    values = np.append(np.repeat(centres, 8), np.full(400, 2**64 - 1, np.uint64))
    for _ in range(2):
        values ^= rng.integers(0, 2, 2000, np.uint64) << rng.integers(
            0, 64, 2000, np.uint64
        )
        values[::2] ^= np.uint64(1) << rng.integers(0, 64, 1000, np.uint64)
    distinct = np.unique(values.view(np.int64))
    distances = np.bitwise_count((distinct[:, None] ^ distinct).view(np.uint64))
    expected = distinct[np.argwhere(np.triu(distances <= max_distance, 1))].tolist()
    values_df = spark.createDataFrame(
        [*zip(values.view(np.int64).tolist()), (None,)], "value long"
    )
    pairs_df = find_near_pairs(values_df, "value", max_distance, max_node_leaves)
    assert_plan_scales(pairs_df)
    assert_rows_equal(
        pairs_df.selectExpr("least(one, other)", "greatest(one, other)"), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = EDGE_CASE_ROWS[:-1] + [(1000 + n, "A much copied text") for n in range(500)]
    docs_df = with_clashing_columns(create_documents_df(spark, rows), "simhash")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [(row.doc_id,) for row in assert_extra_columns_preserved(deduplicated_df)]
    assert_rows_equal(
        actual, [(get_min_doc_id(group),) for group in group_by_simhash(rows)]
    )
    assert (44,) in actual and (45,) not in actual
