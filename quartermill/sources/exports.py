"""Parquet exports with stable file paths for consumers outside Spark."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame

from quartermill.sources.folders import Folder

_PART_FILE_PATTERN = re.compile(r"export-(\d+)\.parquet")


def export(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a folder as `export-<n>.parquet` files and return a DataFrame that reads them.

    All files are staged first, then replace the previous export's files one at a time. Leftover
    export files are overwritten with zero-row files. Nothing else in the folder is modified.
    """
    spark = df.sparkSession
    folder = Folder(df.sparkSession, path)
    existing_indices = [
        int(match[1])
        for match in map(_PART_FILE_PATTERN.fullmatch, folder.names())
        if match
    ]
    staging_dir = f"_staging-{uuid.uuid4().hex}"
    part_files = []
    try:
        while len(part_files) <= max(existing_indices, default=0):
            write_dir = f"{staging_dir}/{len(part_files)}"
            (df.limit(0) if part_files else df).write.parquet(
                f"{folder.path}/{write_dir}"
            )
            part_files += [
                f"{write_dir}/{name}"
                for name in folder.names(write_dir)
                if name.startswith("part-")
            ]
        for index, part_file in enumerate(part_files):
            folder.replace(f"export-{index:05d}.parquet", by=part_file)
    finally:
        folder.remove(staging_dir)
    return spark.read.schema(df.schema).parquet(f"{folder.path}/export-*.parquet")
