"""Word-level language identification, with support for code-switched text.

A conditional random field (CRF) scores each word from its affixes, byte n-grams and lexicon
membership, and learns transition weights between languages. The lexicons are built from all
labelled documents. The weights are fitted on a bounded sample of word runs, concatenated into
synthetic code-switched sequences because each document has only one label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    substring,
    xxhash64,
)

from quartermill.llm import batches
from quartermill.llm.corpus import (
    WHITESPACE,
    WORD_PATTERN,
    broadcast,
    keeping_other_columns,
    staged,
    temporary_folder,
)
from quartermill.llm.crf import LinearChainCRF, SequenceBatch

UNDETERMINED = "und"
# Weights take about 0.5 MB per language, so these limits keep the broadcast under 150 MB.
MAX_LANGUAGES, HASHED_FEATURES = 256, 1 << 17
MAX_GRAM_BYTES = 4
MIN_LEXICON_COUNT = 3
RUN_WORDS, RUN_CHARS = 40, 1000
RUNS_PER_SEQUENCE = 3
RUNS_PER_BATCH = 96
MIN_UPDATES = 120
# Divided by the number of languages: a task holds one probability per word and language.
PORTION_BYTES = 14 << 20
COUNTING_BYTES = 8 << 20

_RESULT_SCHEMA = (
    "lang_pred string, score double, n_words long, "
    "segments array<struct<start: long, end: long, lang: string>>"
)


@dataclass
class LanguageModel:
    """The trained `languages`, their lexicons (sorted word hashes with labels) and the CRF."""

    languages: list[str]
    lexicon_words: np.ndarray
    lexicon_labels: np.ndarray
    field: LinearChainCRF | None = None


def train_language_model(
    labelled_docs: DataFrame, sample_runs: int = 8000, lexicon_size: int = 5000
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, skipping rows with no label or no letters.

    Collects at most `sample_runs` runs of up to 40 words, roughly balanced across languages. Each
    lexicon contains the words with a relative frequency of at least 1/`lexicon_size` in their
    language, so it has at most `lexicon_size` entries. Raises ValueError for more than 256
    languages. Returns a model with no languages if there are no usable rows.
    """
    rows = labelled_docs.select(col("lang").cast("string"), _valid_text().alias("text"))
    rows = rows.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    doc_counts = dict(sorted(rows.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    if not doc_counts:
        return LanguageModel([], np.empty(0, np.uint64), np.empty(0, np.int32))
    label = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    rows = rows.select(label.alias("label"), "text")
    model = LanguageModel(
        list(doc_counts), *_build_lexicons(rows, len(doc_counts), lexicon_size)
    )
    training_batches = list(
        _iter_training_batches(
            _sample_word_runs(rows, list(doc_counts.values()), sample_runs), model
        )
    )
    epochs = max(2, -(-MIN_UPDATES // max(len(training_batches), 1)))
    model.field = LinearChainCRF.fit(
        training_batches, len(doc_counts), HASHED_FEATURES + len(doc_counts), epochs
    )
    return model


@keeping_other_columns
def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score`, `n_words` and `segments`, computed from the full text alone.

    A word is a whitespace-delimited token with at least one letter. `lang_pred` is the most likely
    language, with ties broken by name, and `score` is the expected fraction of letters in it.
    `segments` are spans of consecutive words in one language, as end-exclusive code point offsets.

    Null, empty and letterless texts are labelled 'und' with score 0, as are all texts if the model
    has no languages. Long texts are not split. Every row gets a result, regardless of its id or of
    duplicates, and empty input returns no rows. Other columns are passed through unless their
    names collide with an output column.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    chunk_bytes = PORTION_BYTES // max(len(model.languages), 4)
    predict_udf = batches.make_batched_text_udf(
        lambda texts: _predict_languages(texts, broadcast_model.value),
        _RESULT_SCHEMA,
        chunk_bytes,
    )
    return docs.select("*", inline(array(predict_udf(_valid_text()))))


@keeping_other_columns
def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep documents with words that score at least `min_score`, optionally only in `languages`.

    If the model has no languages, every document with at least one word is kept.
    """
    is_accepted = col("n_words") > 0
    if model.languages:
        is_accepted &= col("lang_pred").isin(languages or model.languages)
        is_accepted &= col("score") >= min_score
    return identify_languages(docs, model).filter(is_accepted).select(*docs.columns)


def _valid_text() -> Column:
    return make_valid_utf8(col("text").cast("string"))


def _build_lexicons(
    rows: DataFrame, n_labels: int, lexicon_size: int
) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = rows.mapInArrow(_count_words, "label int, word long, n long")
    counts = partial_counts.groupBy("label", "word").agg(F.sum("n").alias("n"))
    with temporary_folder(rows.sparkSession, "word-counts") as staging_dir:
        counts = staged(counts.filter(col("n") >= MIN_LEXICON_COUNT), staging_dir)
        totals = dict(counts.filter("word IS NULL").select("label", "n").collect())
        label_total = lit([totals.get(label, 0) for label in range(n_labels)])[
            col("label")
        ]
        entries = counts.filter(
            col("word").isNotNull() & (col("n") * lexicon_size >= label_total)
        ).toArrow()
    word_hashes = entries["word"].to_numpy().view(np.uint64)
    labels = entries["label"].to_numpy()
    sort_order = np.lexsort((labels, word_hashes))
    return word_hashes[sort_order], labels[sort_order]


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per label and word hash; rows with a null word hold the totals."""
    for batch in rows:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for chunk in batches.iter_batch_slices(texts, COUNTING_BYTES):
                words, _ = _normalise_words(texts[chunk])
                counts = np.bincount(words.indices, minlength=len(words.vocabulary))
                hashes = pa.array(batches.hash_strings(words.vocabulary).view(np.int64))
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(counts) + 1),
                        "word": pa.concat_arrays([hashes, pa.nulls(1, pa.int64())]),
                        "n": np.append(counts, len(words.indices)),
                    }
                )


def _sample_word_runs(
    rows: DataFrame, doc_counts: list[int], sample_runs: int
) -> pa.Table:
    """Sample texts by hash, favouring rare languages, and take one run of words from each."""
    text_hash = pmod(xxhash64("text"), 1 << 52)
    priority = text_hash / (1 << 52) * lit(doc_counts)[col("label")]
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    start = (text_hash % greatest(F.size(words) - RUN_WORDS + 1, lit(1))).cast(
        "int"
    ) + 1
    run = substring(concat_ws(" ", F.slice(words, start, RUN_WORDS)), 1, RUN_CHARS)
    sampled_df = rows.filter(priority < sample_runs)
    runs = sampled_df.select(
        priority.alias("priority"), "label", run.alias("run")
    ).distinct()
    return runs.orderBy(*runs.columns).limit(sample_runs).toArrow()


def _iter_training_batches(
    sample: pa.Table, model: LanguageModel
) -> Iterator[tuple[SequenceBatch, np.ndarray]]:
    """Yield (sequences, word labels) batches; each sequence joins a few randomly truncated runs."""
    rng = np.random.default_rng(0)
    sample = sample.take(rng.permutation(len(sample)))
    for batch in sample.combine_chunks().to_batches(RUNS_PER_BATCH):
        words, _ = _normalise_words(batch["run"])
        lengths = np.diff(words.offsets)
        max_lengths = rng.integers(1, 2 * RUN_WORDS, len(lengths))
        words = words.only(
            batches.concat_ranges(0, lengths) < np.repeat(max_lengths, lengths)
        )
        labels = batch["label"].to_numpy()[batches.parent_indices(words.offsets)]
        sequence_offsets = np.append(
            words.offsets[:-1:RUNS_PER_SEQUENCE], words.offsets[-1]
        )
        yield _build_sequences(words._replace(offsets=sequence_offsets), model), labels


def _normalise_words(texts: pa.Array) -> tuple[batches.EncodedWords, np.ndarray]:
    """Return lowercased words with non-letters removed, and a mask of the tokens with letters."""
    words = batches.split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"\P{L}+", ""
    )
    has_letters = (pc.binary_length(normalised).to_numpy() > 0)[words.indices]
    return words._replace(vocabulary=normalised).only(has_letters), has_letters


def _build_sequences(
    words: batches.EncodedWords, model: LanguageModel
) -> SequenceBatch:
    """Build the CRF input sequences, extracting features once per distinct word."""
    data, offsets = batches.to_ragged_bytes(words.vocabulary)
    word_ids = batches.parent_indices(offsets).astype(np.int32)
    positions = batches.concat_ranges(0, np.diff(offsets))
    bytes_left = offsets[1:][word_ids] - np.arange(len(data))
    feature_word_ids, features = [], []
    ngram_hashes = np.zeros(len(data), np.uint64)
    for size in range(1, MAX_GRAM_BYTES + 1):
        ngram_hashes = batches.mix_hash64(ngram_hashes ^ np.roll(data, 1 - size))
        in_word = bytes_left >= size
        is_prefix = (bytes_left >= size) & (positions == 0)
        is_suffix = bytes_left == size
        for feature_type, mask in enumerate((in_word, is_prefix, is_suffix)):
            feature_word_ids.append(word_ids[mask])
            features.append(
                (ngram_hashes[mask] >> 20 * feature_type).astype(np.int32)
                & HASHED_FEATURES - 1
            )
    search_lexicon = partial(
        np.searchsorted, model.lexicon_words, batches.hash_strings(words.vocabulary)
    )
    match_starts = search_lexicon("left")
    match_counts = search_lexicon("right") - match_starts
    feature_word_ids.append(
        np.repeat(np.arange(len(match_starts), dtype=np.int32), match_counts)
    )
    features.append(
        HASHED_FEATURES
        + model.lexicon_labels[batches.concat_ranges(match_starts, match_counts)]
    )
    return SequenceBatch(
        words.indices,
        words.offsets,
        len(match_starts),
        np.concatenate(feature_word_ids),
        np.concatenate(features),
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    words, has_letters = _normalise_words(texts)
    label_names = pa.array([*model.languages, UNDETERMINED])
    if model.field:
        marginals = model.field.marginals(_build_sequences(words, model))
    else:
        marginals = np.zeros((len(words.indices), 1), np.float32)
    word_lengths = (
        pc.utf8_length(words.vocabulary).to_numpy().astype(np.float32)[words.indices]
    )
    expected_letters = batches.row_sums(
        marginals * word_lengths[:, None], words.offsets
    ).astype(np.float64)
    totals = expected_letters.sum(axis=1)
    return batches.struct_array(
        lang_pred=label_names.take(
            np.where(totals > 0, expected_letters.argmax(axis=1), len(label_names) - 1)
        ),
        score=np.round(
            expected_letters.max(axis=1) / np.where(totals > 0, totals, 1), 5
        ),
        n_words=np.diff(words.offsets),
        segments=_build_segments(
            texts, has_letters, words.offsets, marginals.argmax(axis=1), label_names
        ),
    )


def _build_segments(
    texts: pa.Array,
    has_letters: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    label_names: pa.Array,
) -> pa.ListArray:
    """Merge consecutive equal `labels` into segments; only tokens in `has_letters` have a label."""
    first_words = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
    first_words, last_words = first_words[:-1], first_words[1:] - 1
    segment_offsets = np.searchsorted(first_words, offsets)
    padded = pc.binary_replace_slice(texts.fill_null(""), 0, 0, " ")
    data, text_offsets = batches.to_ragged_bytes(padded)
    is_whitespace = np.isin(np.arange(256), list(WHITESPACE.encode()))[data]
    word_spans = (np.flatnonzero(np.diff(is_whitespace, append=True)) + 1).reshape(
        -1, 2
    )[has_letters]
    continuation_offsets = np.flatnonzero(data >> 6 == 2)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(text_offsets + 1)[
        batches.parent_indices(segment_offsets)
    ]
    segments = batches.struct_array(
        start=to_code_point_offsets(word_spans[first_words, 0]) - text_starts,
        end=to_code_point_offsets(word_spans[last_words, 1]) - text_starts,
        lang=label_names.take(labels[first_words]),
    )
    return batches.list_array(segments, segment_offsets)
