"""Deduplication that keeps the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def newest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by the `order` columns, plus any aliased `aggregates`.

    Uses an aggregation instead of a window, so each task shuffles at most one row per key
    regardless of skew. Ties on `order` are broken by the remaining columns.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    agg_df = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("newest"), *aggregates
    )
    output_cols = [name if name in keys else f"newest.{name}" for name in rows.columns]
    return agg_df.select(*output_cols, *agg_df.columns[len(keys) + 1 :])
