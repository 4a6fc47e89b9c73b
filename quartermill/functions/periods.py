"""Column expressions for quarterly periods.

A quarter index numbers quarters consecutively across years, so the distance between two quarters
is a subtraction. It is a bigint to avoid overflow for any 32-bit year, even an implausible one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import shiftright, substring, when

# The publisher's period codes: the four quarters and the annual average.
QUARTERS = ("Q01", "Q02", "Q03", "Q04")
ANNUAL_AVERAGE = "Q05"


def is_quarter(period: Column) -> Column:
    """Check whether the period code is one of the four quarters."""
    return period.isin(*QUARTERS)


def quarter_number(period: Column) -> Column:
    """Return the quarter number (1-4), or null if the period code is not a quarter."""
    return when(is_quarter(period), substring(period, 3, 1).try_cast("int"))


def quarter_index(year: Column, quarter: Column) -> Column:
    """Convert a year and quarter (1-4) to a quarter index."""
    return year.cast("bigint") * 4 + quarter - 1


def year_of(index: Column) -> Column:
    """Extract the year from a quarter index."""
    return shiftright(index, 2).cast("int")


def quarter_of(index: Column) -> Column:
    """Extract the quarter (1-4) from a quarter index."""
    return (index.bitwiseAND(3) + 1).cast("int")


def year_and_quarter(index: Column, prefix: str = "") -> list[Column]:
    """Split a quarter index into `<prefix>year` and `<prefix>quarter` columns."""
    return [
        year_of(index).alias(f"{prefix}year"),
        quarter_of(index).alias(f"{prefix}quarter"),
    ]
