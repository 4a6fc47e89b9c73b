"""Helpers for trimming, parsing and quoting strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    substring,
    substring_index,
    trim,
    when,
)

# The only non-numeric literals accepted as numbers.
NON_FINITE_LITERALS = ("NaN", "Infinity", "+Infinity", "-Infinity")
# Only spaces are trimmed by default; callers can opt in to tabs and non-breaking spaces.
SPACE, ANY_PADDING = " ", " \t\u00a0"


def trim_cell(cell: Column, padding: str = SPACE) -> Column:
    """Trim `padding` characters from both ends of a cell; return null for zero-length input."""
    return when(
        cell != "", trim(cell) if padding == SPACE else btrim(cell, lit(padding))
    )


def _has_numeric_ends(text: Column) -> Column:
    """Check whether the first and last characters look like those of a plain number.

    Spark's casts accept surrounding tabs, type suffixes (`1d`) and words (`inf`). Rejecting these
    by byte comparison is cheaper than a regex, and for most placeholder values it avoids the cost
    of the cast throwing and catching an exception.
    """
    return (text >= "+") & (text < ":") & substring(text, -1, 1).between(".", "9")


def parse_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer; return null for anything else."""
    return when(_has_numeric_ends(text), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a decimal with optional exponent, NaN or Infinity; return null for anything else."""
    is_hex = text.contains("x") | text.contains("X")
    is_parseable = (_has_numeric_ends(text) & ~is_hex) | text.isin(*NON_FINITE_LITERALS)
    return when(is_parseable, text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal and truncate it exactly to a bigint; null if invalid or out of range."""
    integer_part = substring_index(text, ".", 1)
    return (
        when(parse_double(text).isNull(), None)
        .when(
            lower(text).contains("e"),
            text.try_cast("decimal(38, 18)").try_cast("bigint"),
        )
        .when(integer_part.isin("", "+", "-"), 0)
        .otherwise(integer_part.try_cast("bigint"))
    )


def quoted_name(name: str) -> str:
    """Quote `name` as a single Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_text(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
