"""Series registry lookups that tolerate duplicate and conflicting entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def get_series_codes(registry: DataFrame, *code_cols: str) -> DataFrame:
    """Return the distinct combinations of `series_id` and `code_cols` where no code is empty."""
    all_non_empty = " AND ".join(f"{column} != ''" for column in code_cols)
    return registry.filter(all_non_empty).select("series_id", *code_cols).distinct()


def single_code_agg(column: str, codes: tuple[str, ...]) -> Column:
    """Build an aggregate that returns a series' code if exactly one of `codes` occurs, else null."""
    code = when(col(column).isin(*codes), col(column))
    return when(F.min(code) == F.max(code), F.min(code))
