"""Landing folders: one file per row, written, listed and read by the executors.

A landing folder is laid out as `<source name>/<shard>/<shard>/<file>`. The source name is the
publisher's file name, so a refresh can read the folder as is. Shards are created on demand.
They keep directories small and let multiple tasks list one source in parallel.
"""

from __future__ import annotations

import operator
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import lru_cache, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, floor, lit, sha2, substring_index

from quartermill.sources.folders import Folder
from quartermill.workspace import truncate_lineage, is_local

_ENTRY_SCHEMA = (
    "relative_path string, size_bytes bigint, modified_ns bigint, is_folder boolean"
)
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "relative_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_ns": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
FILES_PER_SHARD = 1000
# Within all of these limits, scanning a source on the driver is faster than running a Spark job.
FEW_FOLDERS = 32
FEW_ENTRIES = 10_000
FEW_FILES = 64
_BYTES_PER_BATCH = 16 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_WRITTEN_BATCH = "1m"


def normalise_path(folder: str) -> str:
    """Strip trailing slashes and any `file:` scheme from a folder path."""
    return re.sub(r"^file:(//)?", "", folder).rstrip("/")


def resolve_location(spark: SparkSession, folder: str) -> str:
    """Return the full location of an existing `folder`, using Spark's path resolution rules.

    On a cluster, a local file system path must have an explicit `file:` scheme, which declares
    that it is mounted on every node.
    """
    directory = Folder(spark, folder)
    if not directory.exists(""):
        raise FileNotFoundError(f"[PATH_NOT_FOUND] There is no folder {directory.path}")
    if (
        directory.path.startswith("file:")
        and not folder.startswith("file:")
        and not is_local(spark)
    ):
        raise ValueError(
            f"{folder} is local to each machine. If all share it, write {directory.path}"
        )
    return directory.resolved()


def open_filesystem(place: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a `resolve_location` result. Usable in tasks."""
    if place.startswith("file:"):
        return fs.LocalFileSystem(), normalise_path(place)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", place), safe=":/@"))


def hashed_path(source: Column, key: Column) -> Column:
    """Build a sharded file path from the hash of a string key, such as a URL."""
    digest = sha2(key, 256)
    return concat_ws("/", source, digest.substr(1, 2), digest.substr(3, 2), digest)


def numbered_path(source: str, sequence_no: Column, suffix: str) -> Column:
    """Build a file path from a sequence number, grouping consecutive files into shards."""
    shards = (floor(sequence_no / FILES_PER_SHARD**level) for level in (2, 1))
    return concat_ws("/", lit(source), *shards, concat(sequence_no, lit(suffix)))


def write_files(
    df: DataFrame, folder: str, convert: Callable[[bytes], bytes] = bytes
) -> DataFrame:
    """Write each row's binary `content` to its `relative_path`, skipping null paths.

    Returns the rows without `content` once all files are written. Each task buffers about 1 MB
    of content at a time and applies `convert` to each file only as it is written.
    Files are written under a temporary name and then renamed, so readers never see a partial
    file, and retried or duplicate task attempts are idempotent.
    """
    Folder(df.sparkSession, folder).create("")
    location = resolve_location(df.sparkSession, folder)
    output_schema = df.drop("content").schema

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(location)
        ensure_dir = lru_cache(FILES_PER_SHARD)(filesystem.create_dir)
        for batch in batches:
            for path, content in zip(
                batch["relative_path"].to_pylist(), batch["content"]
            ):
                if path is None:
                    continue
                parent = posixpath.dirname(f"{root}/{path}")
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                ensure_dir(parent)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(convert(content.as_py() or b""))
                filesystem.move(temp_path, f"{root}/{path}")
            yield batch.drop_columns("content")

    with _limit_batch_size(df.sparkSession):
        return truncate_lineage(df.mapInArrow(write_batches, output_schema))


@contextmanager
def _limit_batch_size(spark: SparkSession) -> Iterator[None]:
    previous_limit = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, _WRITTEN_BATCH)
    try:
        yield
    finally:
        # With concurrent writes, only a caller that saw the session's original value restores it.
        if previous_limit != _WRITTEN_BATCH:
            spark.conf.set(_BATCH_SETTING, previous_limit)


def read_files(df: DataFrame, folder: str, max_bytes: int | None = None) -> DataFrame:
    """Read each row's `relative_path` into a binary `content` column, up to `max_bytes` if set.

    A null path yields null, and a missing file fails the job. Compressed files are decompressed.
    """
    location = resolve_location(df.sparkSession, folder)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(location)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for rows_read, path in enumerate(batch["relative_path"].to_pylist(), 1):
                contents.append(
                    path and _read_content(filesystem, f"{root}/{path}", max_bytes)
                )
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or rows_read == len(batch):
                    chunk = batch[rows_read - len(contents) : rows_read]
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return df.mapInArrow(
        read_batches, df.withColumn("content", lit(None).cast("binary")).schema
    )


def _read_content(filesystem: fs.FileSystem, path: str, max_bytes: int | None) -> bytes:
    with filesystem.open_input_stream(path) as stream:
        return stream.read(max_bytes)


def _list_entries(filesystem: fs.FileSystem, root: str, path: str) -> pa.RecordBatch:
    entries = [
        dict(
            zip(
                _ENTRY_ARROW_SCHEMA.names,
                (e.path[len(root) + 1 :], e.size, e.mtime_ns, not e.is_file),
            )
        )
        for e in filesystem.get_file_info(fs.FileSelector(f"{root}/{path}".rstrip("/")))
        if not e.base_name.startswith((".", "_"))
    ]
    return pa.RecordBatch.from_pylist(entries, _ENTRY_ARROW_SCHEMA)


def _expand_subfolders(entries_df: DataFrame, place: str, recursive: bool) -> DataFrame:
    """Replace each subfolder in `entries_df` with its children, listing one directory at a time."""

    def expand_batch(
        filesystem: fs.FileSystem, root: str, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(_ENTRY_ARROW_SCHEMA)
        for path in batch["relative_path"].filter(is_folder).to_pylist():
            children = _list_entries(filesystem, root, path)
            yield from (
                expand_batch(filesystem, root, children) if recursive else [children]
            )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(place)
        return (
            entries
            for batch in batches
            for entries in expand_batch(filesystem, root, batch)
            if len(entries)
        )

    return entries_df.mapInArrow(expand_batches, _ENTRY_SCHEMA)


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition files across all cores. Rows are small, but each needs a storage request."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "relative_path"
    )


def source_name() -> Column:
    """Return a listed file's source name, the first segment of its `relative_path`."""
    return substring_index("relative_path", "/", 1)


def is_under(source: str) -> Column:
    """Check whether a listed file belongs to `source`; a trailing `*` matches any suffix."""
    prefix = source.removesuffix("*")
    return (
        source_name().startswith(prefix)
        if prefix != source
        else source_name() == source
    )


def _list_files_if_small(place: str, sources: Sequence[str]) -> pa.Table | None:
    """List the files of `sources` on the driver, or return None if the listing is too large."""
    filesystem, root = open_filesystem(place)
    root_entries = _list_entries(filesystem, root, "").to_pylist()
    entries = [
        e
        for e in root_entries
        if any(fnmatchcase(e["relative_path"], pattern) for pattern in sources)
    ]
    folders = (entry["relative_path"] for entry in entries if entry["is_folder"])
    for folders_listed, path in enumerate(folders):
        if folders_listed >= FEW_FOLDERS or len(entries) > FEW_ENTRIES:
            return None
        entries += _list_entries(filesystem, root, path)[: FEW_ENTRIES + 1].to_pylist()
    files = pa.Table.from_pylist(
        [e for e in entries if not e["is_folder"]], _ENTRY_ARROW_SCHEMA
    )
    return files.drop_columns("is_folder") if len(entries) <= FEW_ENTRIES else None


def read_file_heads(
    spark: SparkSession, folder: str, source: str, max_bytes: int
) -> DataFrame:
    """Return each source file's `relative_path` and its first `max_bytes` bytes as `content`."""
    location = resolve_location(spark, folder)
    files = _list_files_if_small(location, [source])
    if files is None or len(files) > FEW_FILES:
        return read_files(
            list_files(spark, folder, [source]).select("relative_path"),
            folder,
            max_bytes,
        )
    (filesystem, root), paths = open_filesystem(location), files["relative_path"]
    heads = pa.array(
        [_read_content(filesystem, f"{root}/{path}", max_bytes) for path in paths],
        pa.binary(),
    )
    return spark.createDataFrame(pa.table({"relative_path": paths, "content": heads}))


def list_files(
    spark: SparkSession, folder: str, sources: Sequence[str] = ("*",)
) -> DataFrame:
    """List the non-hidden files of `sources` with `relative_path`, `size_bytes` and `modified_ns`.

    Spark's built-in file sources are unsuitable: they hold the entire listing on the driver and
    skip empty files.
    """
    location = resolve_location(spark, folder)
    if (files := _list_files_if_small(location, sources)) is not None:
        return spark.createDataFrame(files)
    root_df = spark.sql("SELECT '', 0L, 0L, true").toDF(*_ENTRY_ARROW_SCHEMA.names)
    sources_df = _expand_subfolders(root_df, location, False).filter(
        reduce(operator.or_, map(is_under, sources))
    )
    shards_df = _expand_subfolders(repartition_files(sources_df), location, False)
    return _expand_subfolders(repartition_files(shards_df), location, True).drop(
        "is_folder"
    )
