"""An optimizer barrier that avoids recomputing expensive column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on `columns` so that later filters reuse their computed values.

    Spark pushes filters below projections, duplicating the column expressions in the predicate.
    A generator prevents this without changing the data. Filters on other columns still reach
    the scan.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(struct(*columns)))).select(*df.columns)
