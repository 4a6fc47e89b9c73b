"""Readers and writers for tab-delimited text with space-padded headers and cells."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    desc,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    transform,
    trim,
    when,
)

from quartermill.functions.text import SPACE, quoted_name, trim_cell
from quartermill.session import prefer_small_splits
from quartermill.sources.landing import read_file_heads
from quartermill.sources.tables import text_schema

# Quotes inside a quoted cell are escaped by doubling; backslashes are literal.
DIALECT = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

HEADER_BYTES, MAX_SPELLINGS = 1 << 16, 10_000

# Matches one cell and its trailing tab. A cell is either fully quoted or contains no tabs.
_CELL_PATTERN = r'("[^"]*"|[^\t]*)\t'
_QUOTED_CELL_PATTERN = r'^"([^"]*)"\z'


def trim_cells(df: DataFrame, padding: str = SPACE) -> DataFrame:
    """Trim whitespace from column names and `padding` from every cell."""
    cells = (trim_cell(col(quoted_name(name)), padding) for name in df.columns)
    return df.select(
        *(cell.alias(name.strip()) for cell, name in zip(cells, df.columns))
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    padding: str = SPACE,
    names: Sequence[str] | None = None,
    path_column: str | None = None,
) -> DataFrame:
    """Read a file, or a folder of files with the same column order, as trimmed strings.

    Column names come from `names` if given, otherwise from one file's header. `path_column` adds
    a column with each row's source file path. Blank lines are skipped, short lines are padded
    with nulls and extra cells are dropped. Multiline cells are not supported, which allows Spark
    to split large files.
    """
    prefer_small_splits(spark)
    reader = spark.read.options(header="true", recursiveFileLookup="true", **DIALECT)
    raw_df = reader.csv(path, names and text_schema(list(map(quoted_name, names))))
    trimmed_df = trim_cells(raw_df, padding)
    has_text = reduce(
        operator.or_, (col(quoted_name(name)) != "" for name in trimmed_df.columns)
    )
    if path_column:
        trimmed_df = trimmed_df.withColumn(
            path_column, raw_df.metadataColumn("_metadata").file_path
        )
    return trimmed_df.filter(has_text)


def read_common_header(spark: SparkSession, folder: str, source: str) -> list[str]:
    """Return the column names of a source's landed files, or an empty list if all are blank.

    Headers may differ in case, padding, byte-order marks and trailing tabs, and one may be a
    prefix of another. Any other difference raises a ValueError, as it would misalign columns.
    """
    text = regexp_replace(col("content").cast("string"), "^\ufeff", "")
    header_line = regexp_extract(text, r"(?m)^[ \t]*+[^ \t\r\n][^\r\n]*", 0)
    names = transform(
        split_cells(rtrim(header_line, lit(" \t"))), lambda name: trim(name)
    )
    distinct_headers = (
        read_file_heads(spark, folder, source, HEADER_BYTES)
        .filter(header_line != "")
        .groupBy(names.alias("names"))
        .agg(F.min("relative_path").alias("example"))
        .orderBy(desc(size("names")), "example")
        .take(MAX_SPELLINGS + 1)
    )
    if len(distinct_headers) > MAX_SPELLINGS:
        raise ValueError(
            f"The files of one source have over {MAX_SPELLINGS} different headers"
        )
    reference_header, reference_path = (
        distinct_headers[0] if distinct_headers else ([], None)
    )
    for header, example_path in distinct_headers:
        if any(
            a.strip().lower() != b.strip().lower()
            for a, b in zip(header, reference_header)
        ):
            raise ValueError(
                f"{example_path} has the columns {header}, but {reference_path} has {reference_header}"
            )
    return [name.strip() or f"_c{index}" for index, name in enumerate(reference_header)]


def write_delimited(df: DataFrame, path: str) -> None:
    """Write tab-delimited files with headers to a new folder, preserving padding."""
    df.write.options(header="true", emptyValue="", **DIALECT).csv(path)


def data_lines(text: Column) -> Column:
    """Split a file's text into lines, dropping blank lines and the header."""
    lines = F.filter(split(text, r"\r?\n"), lambda line: btrim(line, lit(" \t")) != "")
    return F.filter(lines, lambda _, index: index > 0)


def split_cells(line: Column) -> Column:
    """Split a line into untrimmed cells. Fully quoted cells are unquoted and may contain tabs."""
    cells = regexp_extract_all(concat(line, lit("\t")), lit(_CELL_PATTERN), 1)
    unquoted = transform(
        cells, lambda cell: regexp_replace(cell, _QUOTED_CELL_PATTERN, "$1")
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, "\t"))
