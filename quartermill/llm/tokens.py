"""Encode text as token ids with a pretrained tokenizer from the `tokenizers` library."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length
from tokenizers import Tokenizer

from quartermill.llm import batches
from quartermill.llm.corpus import broadcast, keeping_other_columns, text_or_empty

PORTION_BYTES = 4 << 20
MAX_REMEMBERED_BYTES = 32 << 20
WORDS_PER_TEXT, _MARK = 64, "\x01"
# Sample text used to detect tokenizers that preserve whitespace or use context across it.
_PROBE_TEXT = "one two One,\ttwo.\n\nIt's  3 4 cafe \u0301x - - etc. "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition`, vocabulary `size` and end-of-document token id.

    `by_word` declares that whitespace produces no tokens, and that no token spans whitespace or
    merges a period or comma with the preceding letter. Token ids are then cached per distinct word
    on each worker, which is several times faster and produces the same ids.
    """

    definition: str
    size: int
    end_id: int
    by_word: bool

    @classmethod
    def load(cls, path: str | Path, end_id: int, by_word: bool = False) -> Vocabulary:
        """Load a tokenizer file with padding and truncation disabled."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        parts = re.findall(r"[^\s.,]+|[.,]", _PROBE_TEXT)
        if by_word and list(_encode(tokenizer, [_PROBE_TEXT])[0]) != list(
            _encode(tokenizer, parts)[0]
        ):
            raise ValueError(
                f"{path} does not encode words independently of each other."
            )
        size = max(end_id, *tokenizer.get_vocab().values()) + 1
        return cls(tokenizer.to_str(), size, end_id, by_word)

    @property
    def id_type(self) -> np.dtype:
        """The little-endian integer dtype of the ids in a `token_ids` column."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def count(self, token_ids: Column | str) -> Column:
        """Return the number of ids in each row of a `token_ids` column."""
        return (octet_length(token_ids) / self.id_type.itemsize).cast("long")


@keeping_other_columns
def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, packed as `vocabulary.id_type`, and the token count `n_tokens`.

    The end-of-document token is appended to every text and is the only special token added, so a
    null or empty text has one token.
    """
    encoder = broadcast(docs.sparkSession, _Encoder(vocabulary))
    encode_udf = batches.make_batched_text_udf(
        lambda texts: encoder.value(texts), "binary", PORTION_BYTES
    )
    encoded_df = docs.withColumn(
        "token_ids", encode_udf(make_valid_utf8(text_or_empty()))
    )
    return encoded_df.withColumn("n_tokens", vocabulary.count("token_ids"))


class _Encoder:
    """Text encoder for one Python worker, with a size-limited cache of token ids per word."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.tokenizer = None
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.tokenizer is None:
            # Disable tokenizer parallelism because Spark allocates one core per task.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self.tokenizer = Tokenizer.from_str(self.vocabulary.definition)
        if self.vocabulary.by_word:
            ids, offsets = self._encode_by_word(texts)
        else:
            ids, offsets = _encode(self.tokenizer, texts.to_pylist())
        terminated_ids = np.insert(
            ids.astype(self.vocabulary.id_type), offsets[1:], self.vocabulary.end_id
        )
        return batches.binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.offsets = np.empty(0, self.vocabulary.id_type), np.zeros(
            1, np.int64
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = batches.split_words(texts)
        parts = pa.concat_arrays(
            _split_trailing_punctuation(words.vocabulary)
        ).dictionary_encode()
        cache_indices = self._remember(parts.dictionary)[parts.indices].reshape(2, -1)
        stems, punctuation = map(
            batches.binary_array(self.ids, self.offsets).take, cache_indices
        )
        encoded = pc.binary_join_element_wise(stems, punctuation, b"")
        data, offsets = batches.to_ragged_bytes(encoded.take(words.indices))
        return data.view(self.ids.dtype), offsets[words.offsets] // self.ids.itemsize

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct `words`, encoding and caching any misses."""
        if self.words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        matches = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        ids, offsets = _encode_words(self.tokenizer, new_words)
        self.offsets = np.append(self.offsets, len(self.ids) + offsets[1:])
        self.ids = np.append(self.ids, ids.astype(self.ids.dtype))
        self.words = pa.concat_arrays([self.words, new_words])
        return cache_indices


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split off a trailing period or comma that follows a-z, which greatly reduces cardinality."""
    data, offsets = batches.to_ragged_bytes(words)
    ends = offsets[1:]
    prev_byte, last_byte = np.pad(data, (2, 0))[[ends, ends + 1]]
    should_split = (
        np.isin(last_byte, list(b".,"))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    split_offsets = np.column_stack(
        [ends - (should_split & (np.diff(offsets) > 1)), ends]
    )
    parts = batches.binary_array(data, np.append(0, split_offsets)).view(pa.string())
    return [parts[0::2], parts[1::2]]


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_encode`, but batch words into delimited texts and split the ids on the delimiter."""
    batch_offsets = np.append(np.arange(0, len(words), WORDS_PER_TEXT), len(words))
    delimited = pc.binary_join_element_wise(words, _MARK, " ")
    ids, _ = _encode(
        tokenizer,
        pc.binary_join(batches.list_array(delimited, batch_offsets), " ").to_pylist(),
    )
    delimiter_ids, _ = _encode(tokenizer, [_MARK])
    split_indices = np.flatnonzero(np.isin(ids, delimiter_ids))
    if len(delimiter_ids) != 1 or len(split_indices) != len(words):
        return _encode(tokenizer, words.to_pylist())
    return np.delete(ids, split_indices), np.append(
        0, split_indices - np.arange(len(split_indices))
    )


def _encode(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of `texts` as a ragged array."""
    rows = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        for text in texts
    ]
    lengths = np.fromiter(map(len, rows), np.int64)
    return np.concatenate([np.empty(0, np.uint32), *rows]), batches.lengths_to_offsets(
        lengths
    )
