"""Tests for the CRF against brute force, and for language ID on held-out and mixed-language text."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from quartermill.llm import jobs, language_id
from quartermill.llm.crf import LinearChainCRF, SequenceBatch
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

CHAINS = SequenceBatch(
    kinds=np.array([0, 1, 2, 1, 3, 0, 2, 2]),
    offsets=np.array([0, 1, 1, 5, 8]),
    n_kinds=4,
    holders=np.array([0, 0, 1, 2, 2, 3]),
    features=np.array([0, 1, 1, 2, 3, 4]),
)
LABELS = np.array([0, 1, 1, 2, 0, 2, 2, 1])


def make_random_crf():
    rng = np.random.default_rng(1)
    return LinearChainCRF(*(rng.normal(size=(3, n)).astype(np.float32) for n in (5, 3)))


def brute_force_inference(crf):
    """Compute the marginals and the log-likelihood of `LABELS` by enumerating all label paths."""
    marginals = np.zeros((len(LABELS), 3))
    log_likelihood = 0.0
    for start, stop in itertools.pairwise(CHAINS.offsets):
        features = [
            CHAINS.features[CHAINS.holders == token_type]
            for token_type in CHAINS.kinds[start:stop]
        ]
        path_weights = {
            path: np.exp(
                sum(
                    crf.weights[y, feature_ids].sum(dtype=float)
                    for y, feature_ids in zip(path, features)
                )
                + sum(
                    float(crf.transitions[transition])
                    for transition in itertools.pairwise(path)
                )
            )
            for path in itertools.product(range(3), repeat=stop - start)
        }
        for path, weight in path_weights.items():
            marginals[range(start, stop), list(path)] += weight / sum(
                path_weights.values()
            )
        log_likelihood += np.log(
            path_weights[tuple(LABELS[start:stop])] / sum(path_weights.values())
        )
    return marginals, log_likelihood


def test_forward_backward_marginals_match_brute_force():
    crf = make_random_crf()
    assert crf.marginals(CHAINS) == pytest.approx(
        brute_force_inference(crf)[0], abs=1e-5
    )


def test_log_likelihood_gradient_matches_finite_differences():
    crf = make_random_crf()
    baseline = brute_force_inference(crf)[1]
    for param_name, gradient in zip(
        ("weights", "transitions"), crf.gradient(CHAINS, LABELS)
    ):
        for index in np.ndindex(gradient.shape):
            perturbed_crf = make_random_crf()
            getattr(perturbed_crf, param_name)[index] += 1e-3
            assert (
                brute_force_inference(perturbed_crf)[1] - baseline
            ) / 1e-3 == pytest.approx(gradient[index], abs=5e-3)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(seed, 80, language))
        for language in SYLLABLES
        for seed in range(200, 260)
    ]
    invalid_rows = [(None, generate_text(1, 50)), ("west", None), ("west", "1 2 3")]
    train_df = spark.createDataFrame(rows + invalid_rows, "lang string, text string")
    return language_id.train_language_model(with_clashing_columns(train_df, "label"))


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labelled_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out_df = (
        jobs.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 250 and accuracy > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus_dir, tmp_path):
    docs_df = spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")
    relabelled = when(jobs.in_fold(1, 3), "west").otherwise(col("lang"))
    docs_df.withColumn("lang", relabelled).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_df = jobs.document_languages(spark, odd_corpus_dir)
    assert_rows_equal(jobs.document_languages(spark, str(tmp_path)), expected_df)


def test_segments_mixed_language_text(spark, model):
    parts = [
        generate_text(1, 30, "east"),
        generate_text(2, 8, "south"),
        generate_text(3, 12, "north"),
    ]
    text = "\n 42 " + " -- ".join(parts) + " "
    result = language_id.identify_languages(
        create_documents_df(spark, [(0, "é"), (1, text)]), model
    )
    result = result.coalesce(1).filter("doc_id = 1").first()
    segments = [
        (text[segment.start : segment.end], segment.lang) for segment in result.segments
    ]
    assert segments == list(zip(parts, ["east", "south", "north"]))
    letter_counts = [sum(map(str.isalpha, part)) for part in parts]
    assert (result.lang_pred, result.n_words) == ("east", 50)
    assert result.score == pytest.approx(
        letter_counts[0] / sum(letter_counts), abs=0.02
    )


def test_learned_transitions_favour_same_language(model):
    assert (model.field.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    docs_df = with_clashing_columns(create_documents_df(spark, EDGE_CASE_ROWS), "score")
    rows = assert_extra_columns_preserved(
        language_id.identify_languages(docs_df, model)
    )
    assert_rows_equal([(row.doc_id, row.text) for row in rows], EDGE_CASE_ROWS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
            assert all(s.start < s.end <= len(row.text) for s in row.segments)
        else:
            assert (row.lang_pred, row.score, row.segments) == ("und", 0, [])


def test_documents_without_words_have_undetermined_language(spark, model):
    result_df = language_id.identify_languages(
        create_documents_df(spark, [(1, None), (2, ""), (3, "4")]), model
    )
    assert_rows_equal(
        result_df.select("lang_pred", "score", "n_words"), [("und", 0, 0)] * 3
    )


def test_keeps_only_requested_languages(spark, model):
    filtered_df = language_id.keep_identified(
        create_documents_df(spark, EDGE_CASE_ROWS[:28]), model, languages=["south"]
    )
    assert_rows_equal(filtered_df, EDGE_CASE_ROWS[1:24:3])


def test_model_trained_without_labels_predicts_undetermined(spark, empty_corpus_dir):
    assert jobs.document_languages(spark, empty_corpus_dir).count() == 0
    docs_df = create_documents_df(spark, [(1, "some words"), (2, "3")]).withColumn(
        "lang", lit(None)
    )
    empty_model = language_id.train_language_model(docs_df)
    assert_rows_equal(
        language_id.identify_languages(docs_df, empty_model)["lang_pred", "score"],
        [("und", 0)] * 2,
    )
    assert_rows_equal(
        language_id.keep_identified(docs_df, empty_model), [(1, "some words", None)]
    )
