"""Test the spilling queue, suffix array and substring deduplication against naive implementations."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartermill.llm import jobs
from quartermill.llm.induced_sorting import build_suffix_array
from quartermill.llm.repeated_strings import remove_repeated_strings
from quartermill.llm.spilling import ScratchSpace, SpillingQueue
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    read_rows,
    with_clashing_columns,
)


def brute_force_substring_dedup(rows, window_size):
    """Count all byte windows and yield (doc_id, text bytes, removed spans, retained bytes) per row."""
    texts = [(text or "").encode() for _, text in rows]
    hashes = [
        [hash(t[pos : pos + window_size]) for pos in range(len(t) - window_size + 1)]
        for t in texts
    ]
    counts = Counter(value for doc_hashes in hashes for value in doc_hashes)
    for (doc_id, _), text, doc_hashes in zip(rows, texts, hashes):
        mask = bytearray(len(text))
        for pos in (pos for pos, value in enumerate(doc_hashes) if counts[value] > 1):
            mask[pos : pos + window_size] = b"x" * window_size
        retained = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        yield doc_id, text, [
            match.span() for match in re.finditer(b"x+", mask)
        ], retained


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 9), max_size=9), st.integers(0, 7))),
    st.integers(1, 9),
)
def test_queue_orders_by_key_then_insertion_order(steps, block_size):
    queue = SpillingQueue(ScratchSpace(block=block_size), 2, 9 * len(steps), np.int32)
    expected = []
    for step, (keys, count) in enumerate(steps):
        entries = [(key, 10 * step + index) for index, key in enumerate(sorted(keys))]
        queue.push(np.array(entries, np.int32).reshape(-1, 2).T)
        expected = sorted(expected + entries)
        head = list(map(tuple, queue.peek(count + 1).T.tolist()))
        assert head == expected[: len(head)] and bool(head) == bool(expected)
        queue.drop(min(count, len(head)))
        expected = expected[min(count, len(head)) :]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
    st.sampled_from([2, 7, 500]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats, block_size):
    text = [*pattern * repeats, 0]
    suffix_array, lcp = build_suffix_array(
        np.array(text), ScratchSpace(block=block_size)
    )
    suffixes = sorted(text[pos:] for pos in range(len(text)))
    assert [text[pos:] for pos in suffix_array] == suffixes
    adjacent_pairs = zip(suffixes, [[], *suffixes])
    assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]


def test_external_sort_peak_memory_is_below_suffix_array_size(tmp_path):
    scratch = ScratchSpace(str(tmp_path), block=4096)
    text = scratch.zeros(400_000, dtype=np.uint16)
    text[:-1] = np.random.default_rng(0).integers(1, 60, len(text) - 1)
    text[1000:3000] = text[5000:7000]
    tracemalloc.start()
    suffix_array, lcp = build_suffix_array(text, scratch)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < suffix_array.nbytes / 2 and not list(tmp_path.iterdir())
    data = text.astype(np.uint8).tobytes()
    assert (
        np.array_equal(np.sort(suffix_array), np.arange(len(text)))
        and lcp.max() >= 2000
    )
    for prev_pos, pos, length in zip(
        suffix_array.tolist(), suffix_array[1:].tolist(), lcp[1:].tolist()
    ):
        assert data[prev_pos : prev_pos + length] == data[pos : pos + length]
        assert data[prev_pos + length] < data[pos + length]


def test_job_matches_brute_force(spark, corpus_dir):
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, text, spans, retained in brute_force_substring_dedup(
            read_rows(corpus_dir), 400
        )
    ]
    assert_rows_equal(jobs.deduplicated_strings(spark, corpus_dir), expected)


def test_job_measures_duplicate_length_in_bytes_not_words(spark, tmp_path):
    def make_passage(letter, n_bytes):
        return " ".join(f"{letter}{n:03}" for n in range(100))[:n_bytes]

    below_threshold = make_passage("a", 399)
    at_threshold = make_passage("b", 400)
    rows = [
        (1, f"<{below_threshold}>"),
        (2, f"({below_threshold})"),
        (3, f"<{at_threshold}>"),
        (4, f"({at_threshold})"),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.deduplicated_strings(spark, str(tmp_path))[
        "doc_id", "n_bytes", "n_removed"
    ]
    assert_rows_equal(
        result_df, [(1, 401, 0), (2, 401, 0), (3, 402, 400), (4, 402, 400)]
    )


@pytest.mark.parametrize("max_pieces_per_anchor", [2, 10_000])
def test_sharding_and_skewed_anchors_do_not_affect_results(
    spark, monkeypatch, max_pieces_per_anchor
):
    monkeypatch.setattr("quartermill.llm.repeated_strings.CUTTING_BYTES", 700)
    rng = random.Random(0)

    def random_text(length):
        return "".join(rng.choices("abé", k=length))

    common = random_text(45)
    at_threshold = "0123456789" * 2 + "ABCDEFGHIJ" * 2
    below_threshold = "z" * 39
    rows = [
        (n, random_text(rng.randrange(60)) + common[n % 20 :] + random_text(30))
        for n in range(150)
    ]
    rows += [(200, at_threshold), (201, f"<{at_threshold}>")]
    rows += [(202, below_threshold), (203, f"({below_threshold})")]
    rows += [
        (204, "y" * 40),
        (205, "w" * 41),
        (206, "pqr" * 14),
        (207, random_text(3000) + common),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows), "kept")
    actual = assert_extra_columns_preserved(
        remove_repeated_strings(docs_df, 40, 9000, max_pieces_per_anchor)
    )
    assert_rows_equal(
        [(row.doc_id, list(map(tuple, row.removed)), row.kept) for row in actual],
        [
            (doc_id, spans, retained)
            for doc_id, _, spans, retained in brute_force_substring_dedup(rows, 40)
        ],
    )
