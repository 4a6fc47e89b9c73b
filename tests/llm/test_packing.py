"""Test best-fit packing against a linear scan of all bins, and check packing invariants."""

from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quartermill.llm import jobs, packing
from quartermill.llm.tokens import tokenize
from tests.comparing import assert_plan_scales, assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, with_clashing_columns

COSTS = {8: 10.0, 16: 15.0, 24: 14.0, 32: 40.0}


def assert_valid_packing(placements, token_counts, sequence_lengths):
    """Assert that pieces cover each document exactly and sequences use the smallest capacity that fits."""
    max_length = max(sequence_lengths)
    sequences = defaultdict(list)
    expected = [
        (doc_id, start, min(max_length, count - start))
        for doc_id, count in token_counts
        for start in range(0, count or 0, max_length)
    ]
    assert_rows_equal(
        [(p.doc_id, p.piece_start, p.n_tokens) for p in placements], expected
    )
    for piece in sorted(placements, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.n_tokens for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        load = sum(piece.n_tokens for piece in pieces)
        assert {piece.capacity for piece in pieces} == {
            min(n for n in sequence_lengths if n >= load)
        }


@given(st.lists(st.integers(1, 32), min_size=1, max_size=60))
def test_best_fit_selects_bin_with_least_remaining_capacity(sizes):
    bins, capacities, _ = packing.pack_best_fit(sizes, COSTS)
    free_space = {}
    for size, bin_id in zip(sizes, bins):
        if candidates := [space for space in free_space.values() if space >= size]:
            assert free_space[bin_id] == min(candidates)
        else:
            assert bin_id not in free_space
            free_space[bin_id] = 24 if size <= 24 else 32
        free_space[bin_id] -= size
    loads = np.bincount(bins, sizes)[bins]
    assert capacities.tolist() == [
        8 if n <= 8 else 24 if n <= 24 else 32 for n in loads
    ]


def test_packing_plan_covers_all_tokens(spark, corpus_dir):
    tokens_df = tokenize(
        jobs.read_document_texts(spark, corpus_dir), jobs.load_word_vocabulary()
    )
    plan_df = jobs.packing_plan(spark, corpus_dir)
    assert_plan_scales(plan_df)
    assert_valid_packing(
        plan_df.collect(),
        tokens_df["doc_id", "n_tokens"].collect(),
        packing.SEQUENCE_LENGTHS,
    )


def test_packed_sequences_contain_all_tokens(spark, corpus_dir):
    token_rows = tokenize(
        jobs.read_document_texts(spark, corpus_dir), jobs.load_word_vocabulary()
    ).collect()
    packed_df = jobs.packed_sequences(spark, corpus_dir)
    assert_plan_scales(packed_df)
    pieces = packed_df.collect()
    max_length = max(packing.SEQUENCE_LENGTHS)
    assert_valid_packing(
        pieces,
        [(row.doc_id, row.n_tokens) for row in token_rows],
        packing.SEQUENCE_LENGTHS,
    )
    expected = [
        (row.doc_id, start, row.token_ids[2 * start : 2 * (start + max_length)])
        for row in token_rows
        for start in range(0, row.n_tokens, max_length)
    ]
    assert_rows_equal(
        [(p.doc_id, p.piece_start, p.token_ids) for p in pieces], expected
    )


def test_small_groups_pack_with_high_utilization(spark):
    lengths = np.random.default_rng(0).lognormal(6, 1.2, 6000).astype(int).tolist()
    token_counts = [
        *enumerate(lengths),
        *[(7, 300)] * 3000,
        (None, 5),
        (8, None),
        (9, -1),
        (10, 10**6),
    ]
    docs_df = spark.createDataFrame(token_counts, "doc_id int, n_tokens int")
    docs_df = with_clashing_columns(docs_df, "offset")
    placements = packing.plan_sequences(docs_df, pieces_per_group=2000).collect()
    assert_valid_packing(placements, token_counts, packing.SEQUENCE_LENGTHS)
    total_capacity = sum(
        {piece.sequence_id: piece.capacity for piece in placements}.values()
    )
    assert sum(piece.n_tokens for piece in placements) > 0.99 * total_capacity


def test_documents_round_trip_through_packed_sequences(spark):
    vocabulary = jobs.load_word_vocabulary()
    tokens_df = tokenize(create_documents_df(spark, EDGE_CASE_ROWS[:36]), vocabulary)
    pieces = defaultdict(dict)
    for sequence in packing.pack_sequences(
        tokens_df, vocabulary, {64: 1, 256: 3}
    ).collect():
        assert len(sequence.token_ids) <= 2 * sequence.capacity
        for offset, doc_id, start, count in sequence.pieces:
            pieces[doc_id][start] = sequence.token_ids[
                2 * offset : 2 * (offset + count)
            ]
    reassembled = [
        (n, b"".join(parts[pos] for pos in sorted(parts)))
        for n, parts in pieces.items()
    ]
    assert_rows_equal(reassembled, tokens_df["doc_id", "token_ids"])
