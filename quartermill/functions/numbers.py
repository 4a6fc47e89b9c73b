"""Floating-point helpers that keep results independent of summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

DECIMALS = 6
ZERO_TOLERANCE = 1e-9


def round_for_comparison(value: Column) -> Column:
    """Round off floating-point error so that mathematically equal sums compare as equal."""
    return F.round(value, DECIMALS)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities (Spark orders NaN above infinity), and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), value)


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with exactly zero."""
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
