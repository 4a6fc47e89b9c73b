"""Read and write compact binary files of token ids, sorted by ascending `doc_id`.

Token ids are replaced by their frequency rank in the corpus and encoded with Stream VByte, so the
256 most frequent tokens take one byte. The output directory contains:

- `shards/part-*`: one range of documents per file, stored as blocks. The block layout is, all
  little-endian: the magic `QMT1`; the document, token and data byte counts, and the CRC-32 of the
  body (uint32 each); the documents' ids (int64), token counts (uint32) and null-id flags (one byte
  each); the control bytes; the data bytes. A line feed follows every block.
- `ranks`: Parquet, mapping each `rank` to its `token_id`.
- `index`: Parquet, listing each shard's `file` and its `start` offset in the global token stream.
  It is written last, so a directory without it is incomplete.

All three are committed by Spark's built-in writers, so task retries leave no partial output. Tasks
read shards through PyArrow, one block at a time.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    regexp_extract,
    xxhash64,
)

from quartermill.llm import batches, stream_vbyte
from quartermill.llm.corpus import frugal_writes, staged, temporary_folder
from quartermill.llm.tokens import Vocabulary, tokenize
from quartermill.sources import landing

SHARD_TOKENS = 32_000_000
BLOCK_BYTES = 1 << 19
_HEADER, _MAGIC = "<4sIIII", b"QMT1"
_HEADER_BYTES = struct.calcsize(_HEADER)
_DOCUMENT_FIELD_DTYPES = np.dtype("<i8"), np.dtype("<u4"), np.dtype("?")


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append the end token, and write the result to `output_dir`.

    `output_dir` must not already contain token files. Null or empty text produces only the end
    token, and a very long text gets its own block. Every row is written, including duplicates.
    Null ids sort last, and rows sharing an id are ordered by the hash of their tokens. Ties in
    token frequency are broken by token id. Empty input produces files that read back empty. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    with temporary_folder(spark, "tokens") as temp_dir, frugal_writes(spark):
        tokens = tokenize(docs.select(col("doc_id").cast("long"), "text"), vocabulary)
        tokens = tokens.drop("text").withColumn("row", monotonically_increasing_id())
        tokens = staged(tokens, temp_dir)
        counts = _count_tokens(tokens, vocabulary)
        ids_by_rank = np.argsort(-counts, kind="stable")
        n_shards = max(math.ceil(counts.sum() / shard_tokens), n_cores)
        sort_keys = [asc_nulls_last("doc_id"), xxhash64("token_ids")]
        encode = partial(
            _encode_blocks,
            id_type=vocabulary.id_type,
            ranks=np.argsort(ids_by_rank).astype("<u4"),
        )
        blocks = (
            tokens.repartitionByRange(n_shards, *sort_keys, "row")
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(encode, "block binary")
        )
        blocks.select(col("block").cast("string")).write.text(
            f"{output_dir}/shards", "none"
        )
    ranks = pa.table({"rank": np.arange(len(ids_by_rank)), "token_id": ids_by_rank})
    spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{output_dir}/ranks")
    _build_index(spark, f"{output_dir}/shards").write.parquet(f"{output_dir}/index")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    Token ids are packed as little-endian uint32. A corrupt block fails the job.
    """
    ranks = spark.read.parquet(f"{input_dir}/ranks").toArrow().sort_by("rank")
    ids_by_rank = ranks["token_id"].to_numpy().astype("<u4")
    decode = partial(
        _decode_shards,
        place=landing.resolve_location(spark, f"{input_dir}/shards"),
        by_rank=ids_by_rank,
    )
    index = spark.read.parquet(f"{input_dir}/index")
    shards = index.repartitionById(max(index.count(), 1), "shard")
    return shards.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _count_tokens(tokens: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    vocab_size = vocabulary.size
    id_type = vocabulary.id_type

    def count_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in rows:
            for row_slice in batches.iter_batch_slices(batch["token_ids"], BLOCK_BYTES):
                token_ids = batches.to_ragged_bytes(batch["token_ids"][row_slice])[
                    0
                ].view(id_type)
                counts += np.bincount(token_ids, minlength=vocab_size)
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = tokens.select("token_ids").mapInArrow(
        count_partition, "token_id long, n long"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _build_index(spark: SparkSession, shards: str) -> DataFrame:
    """Build the shard index from block headers. Collects one row per shard file to the driver."""
    location = landing.resolve_location(spark, shards)

    def count_file_tokens(files: pa.Array) -> pa.Array:
        headers = (
            _read_blocks(location, file, with_bodies=False)
            for file in files.to_pylist()
        )
        return pa.array(
            [sum(n_tokens for n_tokens, _ in blocks) for blocks in headers], pa.int64()
        )

    files = landing.repartition_files(landing.list_files(spark, shards, ["part-*"]))
    shard_sizes = files.select(
        regexp_extract("relative_path", r"^part-(\d+)", 1).cast("int").alias("shard"),
        col("relative_path").alias("file"),
        arrow_udf(count_file_tokens, "long")("relative_path").alias("n_tokens"),
    )
    index = shard_sizes.toArrow().sort_by("shard")
    starts = batches.lengths_to_offsets(index["n_tokens"].to_numpy())[:-1]
    return spark.createDataFrame(index.append_column("start", [starts])).coalesce(1)


def _encode_blocks(
    rows: Iterator[pa.RecordBatch], id_type: np.dtype, ranks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for row_slice in batches.iter_batch_slices(batch["token_ids"], BLOCK_BYTES):
            doc_ids = batch["doc_id"][row_slice]
            lengths = batch["n_tokens"][row_slice]
            token_ids = batches.to_ragged_bytes(batch["token_ids"][row_slice])[0].view(
                id_type
            )
            control, data = stream_vbyte.encode(ranks.take(token_ids))
            fields = doc_ids.fill_null(0), lengths, doc_ids.is_null()
            body = b"".join(
                [*map(np.asarray, fields, _DOCUMENT_FIELD_DTYPES), control, data]
            )
            header = _MAGIC, len(doc_ids), len(token_ids), len(data), zlib.crc32(body)
            yield pa.record_batch({"block": [struct.pack(_HEADER, *header) + body]})


def _read_blocks(
    place: str, file: str, with_bodies: bool
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each block's token count and five body sections, read and verified if `with_bodies`."""
    fs, root = landing.open_filesystem(place)
    with fs.open_input_file(f"{root}/{file}") as stream:
        while header := stream.read(_HEADER_BYTES):
            magic, n_documents, n_tokens, n_data_bytes, checksum = struct.unpack(
                _HEADER, header
            )
            field_sizes = [
                n_documents * dtype.itemsize for dtype in _DOCUMENT_FIELD_DTYPES
            ]
            *split_points, body_size = np.cumsum(
                [*field_sizes, stream_vbyte.control_size(n_tokens), n_data_bytes]
            )
            next_block_offset = stream.tell() + body_size + len(b"\n")
            body = np.frombuffer(stream.read(body_size if with_bodies else 0), np.uint8)
            if magic != _MAGIC or with_bodies and zlib.crc32(body) != checksum:
                raise ValueError(f"A block of token ids in {file} is damaged.")
            yield n_tokens, np.split(body, split_points)
            stream.seek(next_block_offset)


def _decode_shards(
    shards: Iterator[pa.RecordBatch], place: str, by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in shards:
        for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            for n_tokens, (*fields, control, data) in _read_blocks(
                place, file, with_bodies=True
            ):
                doc_ids, lengths, is_null = map(
                    np.frombuffer, fields, _DOCUMENT_FIELD_DTYPES
                )
                token_ids = by_rank.take(stream_vbyte.decode(control, data, n_tokens))
                offsets = batches.lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids.copy(), mask=is_null),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": batches.binary_array(token_ids, offsets),
                    }
                )
                start += n_tokens
