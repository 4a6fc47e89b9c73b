"""Test Bloom filter guarantees, and check unigram and n-gram scores against exact-count models."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from quartermill.llm import (
    batches,
    bloom,
    jobs,
    ngram_keys,
    ngram_scoring,
    unigram_scoring,
)
from quartermill.llm.ngram_scoring import score_documents, train_ngram_model
from quartermill.llm.unigram_scoring import count_words, unigram_scores
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    read_rows,
    with_clashing_columns,
    split_words,
)

SHORT_ROWS = EDGE_CASE_ROWS[:-1]


def tokenize(text):
    return [*split_words(text), None]


def compute_add_one_scores(rows, training_rows):
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(math.log10((count + 1) / total) for count in token_counts)
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total - len(
            counts
        ) - 1, score


def compute_interpolated_scores(rows, min_count):
    """Yield reference interpolated trigram scores, quantising counts held in a dictionary."""

    def get_trigrams(text):
        padded = [0, 0, *tokenize(text)]
        return list(zip(padded, padded[1:], padded[2:]))

    counts = Counter(
        ngram[n:] for _, text in rows for ngram in get_trigrams(text) for n in range(3)
    )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1

    def estimate_count(ngram):
        if ngram[-1] == 0:
            return len(rows)
        lower_bound = 2 ** (counts[ngram].bit_length() - 1)
        count = (
            math.sqrt(lower_bound * (2 * lower_bound - 1))
            if counts[ngram] >= min_count
            else 0
        )
        return (
            min(count, estimate_count(ngram[1:]), estimate_count(ngram[:-1]))
            if len(ngram) > 1
            else count
        )

    for _, text in rows:
        score = 0.0
        for trigram in get_trigrams(text):
            probability = (estimate_count(trigram[2:]) + 1) / total
            for ngram in (trigram[1:], trigram):
                if context_count := estimate_count(ngram[:-1]):
                    weight = ngram_scoring.CONTEXT_WEIGHT
                    probability = (
                        weight * estimate_count(ngram) / context_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        yield text, score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.choice(2**32, 100_000, replace=False)
    levels = bloom.quantise(rng.zipf(1.7, len(keys)), 2)
    words = bloom.build_shard(keys, levels)
    actual = bloom.LogFrequencyFilter(words, np.array([0, len(words)])).levels(keys)
    assert (actual >= levels).all() and (actual > levels).mean() < 0.01
    assert bloom.quantise(np.array([0, 1, 2, 3, 4, 7, 8]), 2).tolist() == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
    ]


@pytest.mark.parametrize("hashing_bytes", [1, 1 << 20])
@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_keys_from_raw_bytes_match_keys_from_tokenized_words(
    monkeypatch, hashing_bytes, kind
):
    monkeypatch.setattr(ngram_keys, "HASHING_BYTES", hashing_bytes)
    # Synthetic inputs with control characters and very long words.
    edge_cases = [
        "a\0 \0\0 a",
        " \t",
        "\x08\x0e\x1f É\x0bé",
        " ".join("Z" * n for n in range(300)),
    ]
    texts = pa.array(
        ["left out", *edge_cases, *(text for _, text in SHORT_ROWS)], kind
    )[1:]
    vocabulary, indices, offsets = unigram_scoring.tokenize_texts(texts)
    keys, actual_offsets = ngram_keys.compute_ngram_keys(texts, 1, 7)
    assert actual_offsets.tolist() == offsets.tolist()
    assert (
        keys[0] == bloom.hashes_to_keys(batches.hash_strings(vocabulary)[indices], 7)
    ).all()


@pytest.mark.parametrize("shard", [0, 1 << 30])
def test_sort_with_indices_matches_stable_sort_for_any_key_width(shard):
    rng = np.random.default_rng(0)
    keys = rng.choice([0, shard << 32], 5000) | rng.integers(0, 3000, 5000)
    sorted_keys, indices = ngram_keys.sort_with_indices(keys)
    assert (sorted_keys == np.sort(keys)).all() and (
        indices == np.argsort(keys, kind="stable")
    ).all()


def test_ngrams_are_counted_without_materializing_words(monkeypatch):
    monkeypatch.delattr(batches, "split_words")
    shard_counts = ngram_scoring._count_ngrams_by_shard(
        pa.array(["a " * 70_000]), ngram_scoring.NgramConfig(2, 1, 0, 1, 1, 1)
    )
    assert sorted(ngram_scoring._unpack_uint32(shard_counts["counts"])) == [
        1,
        1,
        1,
        69_999,
        70_000,
    ]


def test_job_returns_exact_baseline_and_finite_scores(spark, corpus_dir):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = read_rows(corpus_dir)
    expected = compute_add_one_scores(
        rows, [row for row in rows if not is_held_out(row[0])]
    )
    actual = jobs.language_model_scores(spark, corpus_dir).collect()
    assert_rows_equal(
        [row[:-1] for row in actual],
        [(n, is_held_out(n), *rest) for n, *rest in expected],
    )
    assert all(-math.inf < row.score <= 0 for row in actual)


def test_model_outperforms_baseline_on_held_out_text(spark, medium_dir):
    held_out_df = jobs.language_model_scores(spark, medium_dir).filter("held_out")
    model_score, baseline_score = held_out_df.selectExpr(
        "sum(score)", "sum(base_score)"
    ).first()
    assert model_score > baseline_score


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2000])
def test_words_over_broadcast_limit_fall_back_to_join(spark, max_broadcast_bytes):
    counts = count_words(create_documents_df(spark, SHORT_ROWS[::2]))
    docs_df = with_clashing_columns(create_documents_df(spark, SHORT_ROWS), "n_known")
    rows = assert_extra_columns_preserved(
        unigram_scores(docs_df, counts, max_broadcast_bytes)
    )
    actual = [
        (r.doc_id, r.n_tokens, r.n_known, counts.n_tokens, r.base_score) for r in rows
    ]
    assert_rows_equal(actual, list(compute_add_one_scores(SHORT_ROWS, SHORT_ROWS[::2])))


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 30])
@pytest.mark.parametrize("options", [{}, {"min_count": 2}])
def test_oversized_bloom_filter_matches_reference_scores(
    spark, monkeypatch, max_broadcast_bytes, options
):
    monkeypatch.setattr(bloom, "BITS_PER_ENTRY", 4096)
    monkeypatch.setattr(ngram_scoring, "NGRAMS_PER_SHARD", 3000)
    monkeypatch.setattr(ngram_scoring, "ASKING_BYTES_PER_SHARD", 4000)
    monkeypatch.setattr(ngram_scoring, "COUNTING_BYTES", 5000)
    docs_df = with_clashing_columns(create_documents_df(spark, SHORT_ROWS), "score")
    model = train_ngram_model(docs_df, **options)
    rows = assert_extra_columns_preserved(
        score_documents(docs_df, model, max_broadcast_bytes)
    )
    expected = compute_interpolated_scores(SHORT_ROWS, options.get("min_count", 1))
    assert_rows_equal([(row.text, row.score) for row in rows], list(expected))


def test_job_distinguishes_singleton_from_unseen_ngrams(spark, tmp_path):
    held_out_ids = (n for n in range(1000) if zlib.crc32(str(n).encode()) % 7 == 2)
    texts = dict(zip(held_out_ids, ["red fox runs", "runs fox red", "blue owl sleeps"]))
    rows = [(None, "red fox runs"), *texts.items()]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    scores = dict(
        jobs.language_model_scores(spark, str(tmp_path))["doc_id", "score"].collect()
    )
    seen, reordered, unseen = (scores[n] for n in texts)
    assert seen > reordered > unseen


def test_blocks_split_across_arrow_batches_match_broadcast_scores(spark, monkeypatch):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_answers = ngram_scoring._answers
    original_batch_size = spark.conf.get(config_key)

    def probe_in_small_batches(blocks, model):
        spark.conf.set(config_key, 3)
        return original_answers(blocks, model)

    monkeypatch.setattr(ngram_scoring, "NGRAMS_PER_SHARD", 3000)
    monkeypatch.setattr(ngram_scoring, "_answers", probe_in_small_batches)
    docs_df = create_documents_df(spark, SHORT_ROWS)
    model = train_ngram_model(create_documents_df(spark, SHORT_ROWS[::2]))
    try:
        assert_rows_equal(
            score_documents(docs_df, model, 0),
            score_documents(docs_df, model).collect(),
        )
    finally:
        spark.conf.set(config_key, original_batch_size)


def test_probes_run_in_multiple_passes_without_shuffling_texts_or_shards(
    spark, monkeypatch
):
    def get_shuffle_keys(df):
        return re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))

    def spy_on_staged(df):
        shuffle_keys_per_pass.append(get_shuffle_keys(df))
        return original_staged(df)

    monkeypatch.setattr(ngram_scoring, "NGRAMS_PER_SHARD", 100)
    monkeypatch.setattr(ngram_scoring, "COUNTING_BYTES", 100)
    docs_df = create_documents_df(
        spark, [(n, f"w{n % 7} w{n % 11} w{n}") for n in range(200)]
    )
    model = train_ngram_model(docs_df)
    shuffle_keys_per_pass = []
    original_staged = ngram_scoring.staged
    monkeypatch.setattr(ngram_scoring, "staged", spy_on_staged)
    scored_df = score_documents(docs_df, model, 0)
    assert shuffle_keys_per_pass == [["shard"]] * 3 and get_shuffle_keys(scored_df) == [
        "block"
    ]
    assert_rows_equal(scored_df, score_documents(docs_df, model))
    assert not spark.catalog.listTables("default", "staged*")


def test_job_does_not_reshuffle_ngrams_or_collect_bloom_filter(
    spark, monkeypatch, small_dir
):
    monkeypatch.delattr(ngram_scoring, "_answers")
    monkeypatch.delattr(ngram_scoring, "_gathered")
    assert len(jobs.language_model_scores(spark, small_dir).collect()) == len(
        read_rows(small_dir)
    )


@pytest.mark.parametrize(("ngrams_per_shard", "min_count"), [(500, 1), (1 << 20, 2)])
def test_probing_during_training_does_not_affect_scores(
    spark, monkeypatch, ngrams_per_shard, min_count
):
    monkeypatch.setattr(ngram_scoring, "NGRAMS_PER_SHARD", ngrams_per_shard)
    monkeypatch.setattr(ngram_scoring, "COUNTING_BYTES", 5000)
    docs_df = with_clashing_columns(
        create_documents_df(spark, SHORT_ROWS), "score", "block", "is_counted"
    )
    training_df = create_documents_df(
        spark, [(n, text) for n, text in SHORT_ROWS if n is None or n % 3]
    )
    reference_model = train_ngram_model(training_df, min_count=min_count)
    model = train_ngram_model(
        docs_df, min_count=min_count, held_out=col("doc_id") % 3 == 0
    )
    assert model.probed and sorted(model.shards.collect()) == sorted(
        reference_model.shards.collect()
    )
    scored_df = score_documents(docs_df, model)
    expected_df = score_documents(docs_df, reference_model)
    assert scored_df.columns == expected_df.columns
    # Only the probe results and scores are shuffled, not the document texts.
    assert get_physical_plan(scored_df).count("Exchange hashpartitioning") == 2
    assert_rows_equal(assert_extra_columns_preserved(scored_df), expected_df.collect())
    other_df = create_documents_df(spark, [(1, "never seen"), *SHORT_ROWS[:5]])
    for max_broadcast_bytes in (0, 1 << 30):
        assert_rows_equal(
            score_documents(other_df, model, max_broadcast_bytes),
            score_documents(other_df, reference_model),
        )


def test_block_score_arrays_are_pruned_before_downstream_udf(spark):
    docs_df = create_documents_df(spark, SHORT_ROWS[:5])
    scored_df = score_documents(
        docs_df, train_ngram_model(docs_df, held_out=lit(False))
    )
    identity_udf = batches.make_batched_text_udf(lambda texts: texts, "string", 100)
    plan = get_physical_plan(scored_df.select("score", identity_udf("text")))
    assert plan.index("ArrowEvalPython") < plan.index("scores#")


def test_handles_block_with_no_ngrams_in_a_probe_pass(spark, monkeypatch):
    monkeypatch.setattr(ngram_scoring, "NGRAMS_PER_SHARD", 1)
    monkeypatch.setattr(ngram_scoring, "COUNTING_BYTES", 1)
    docs_df = create_documents_df(spark, [(1, "a b c d e f g h"), (2, "  "), (3, "z")])
    model = train_ngram_model(docs_df, order=1, held_out=col("doc_id") == 3)
    reference_model = train_ngram_model(docs_df.filter("doc_id < 3"), order=1)
    assert_rows_equal(
        score_documents(docs_df, model), score_documents(docs_df, reference_model)
    )


def test_training_skips_probing_when_held_out_texts_would_overload_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(ngram_scoring, "ASKING_BYTES_PER_SHARD", 1000)
    docs_df = create_documents_df(spark, SHORT_ROWS[:24])
    model = train_ngram_model(docs_df, held_out=col("doc_id") > 0)
    reference_model = train_ngram_model(create_documents_df(spark, SHORT_ROWS[:1]))
    assert model.probed is None
    assert_rows_equal(
        score_documents(docs_df, model), score_documents(docs_df, reference_model)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 1 << 30])
def test_model_trained_on_empty_corpus_scores_zero(spark, max_broadcast_bytes):
    model = train_ngram_model(create_documents_df(spark, []))
    scored_df = score_documents(
        create_documents_df(spark, [(1, "a b"), (2, None)]), model, max_broadcast_bytes
    )
    assert_rows_equal(scored_df, [(1, "a b", 0.0), (2, None, 0.0)])
