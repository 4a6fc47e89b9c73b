"""Test token IDs against the reference tokenizer, and check the token file round trip."""

import os
import zlib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from quartermill.llm import jobs, stream_vbyte, tokens
from quartermill.llm.token_files import read_token_files, write_token_files
from quartermill.llm.tokens import Vocabulary, tokenize
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    read_rows,
    with_clashing_columns,
)

BYTE_BPE_TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [*"  \n\x0b.,!'\x01asZΣ7\u0301\x85", "<|endoftext|>"]
FRAGMENTS = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)


def stream(rows):
    """Encode each text whole and yield (doc_id, start offset, token count, packed token IDs)."""
    tokenizer = Tokenizer.from_file(
        str(BYTE_BPE_TOKENIZER_PATH.with_name(jobs.VOCABULARY_FILE))
    )
    encoded = [
        (
            doc_id,
            np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u2"
            ),
        )
        for doc_id, text in rows
    ]
    encoded.sort(key=lambda row: xxhash.xxh64_intdigest(row[1], 42) ^ 1 << 63)
    encoded.sort(key=lambda row: (row[0] is None, row[0] or 0))
    start = 0
    for doc_id, token_ids in encoded:
        yield doc_id, start, len(token_ids), token_ids.astype("<u4").tobytes()
        start += len(token_ids)


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trips_with_minimal_bytes(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values
    assert (
        len(data)
        == sum(max(1, -(-v.bit_length() // 8)) for v in values) + -len(values) % 4
    )


def test_control_bytes_store_lengths_low_bits_first():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


@pytest.fixture(scope="module")
def encoders():
    vocabulary = jobs.load_word_vocabulary()
    return [
        tokens._Encoder(replace(vocabulary, by_word=by_word))
        for by_word in (False, True)
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
def test_encoding_by_word_equals_encoding_whole_texts(encoders, texts):
    whole_text, by_word = (encode(pa.array(texts)) for encode in encoders)
    assert by_word == whole_text


def test_job_matches_reference_tokenizer(spark, corpus_dir):
    expected = [(*row[:3], zlib.crc32(row[3])) for row in stream(read_rows(corpus_dir))]
    assert_rows_equal(jobs.stored_token_ids(spark, corpus_dir), expected)


def test_sharded_token_files_round_trip_compactly_and_detect_corruption(
    spark, tmp_path
):
    docs_df = with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "token_ids"
    )
    write_token_files(
        docs_df, jobs.load_word_vocabulary(), str(tmp_path), shard_tokens=40_000
    )
    expected = list(stream(EDGE_CASE_ROWS))
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)
    shards = sorted(tmp_path.glob("shards/part-*"))
    assert len(shards) > 2
    assert sum(shard.stat().st_size for shard in shards) < 1.3 * sum(
        row[2] for row in expected
    )

    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df.limit(0), jobs.load_word_vocabulary(), str(tmp_path))

    # Flip one bit to corrupt a shard, and delete its .crc file to bypass the filesystem checksum.
    content = bytearray(shards[0].read_bytes())
    content[-5] ^= 1
    shards[0].write_bytes(content)
    shards[0].with_name(f".{shards[0].name}.crc").unlink()
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_word_cache_eviction_does_not_affect_token_ids(spark, monkeypatch):
    monkeypatch.setattr("quartermill.llm.tokens.MAX_REMEMBERED_BYTES", 3000)
    monkeypatch.setattr("quartermill.llm.tokens.PORTION_BYTES", 1000)
    token_rows = tokenize(
        create_documents_df(spark, EDGE_CASE_ROWS[:30]), jobs.load_word_vocabulary()
    ).collect()
    widened = [
        (r.doc_id, np.frombuffer(r.token_ids, "<u2").astype("<u4").tobytes())
        for r in token_rows
    ]
    assert_rows_equal(
        widened, [(row[0], row[3]) for row in stream(EDGE_CASE_ROWS[:30])]
    )


def test_whitespace_preserving_vocabulary_requires_whole_text_encoding(spark):
    with pytest.raises(ValueError, match="independently"):
        Vocabulary.load(BYTE_BPE_TOKENIZER_PATH, 50256, by_word=True)
    docs_df = with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_ROWS[20:30]), "n_tokens"
    )
    tokenizer = Tokenizer.from_file(str(BYTE_BPE_TOKENIZER_PATH))
    for row in assert_extra_columns_preserved(
        tokenize(docs_df, Vocabulary.load(BYTE_BPE_TOKENIZER_PATH, 70_000))
    ):
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == [*expected, 70_000]
