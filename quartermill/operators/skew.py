"""Skew detection: find hot keys with too many rows for a single task.

Rows are counted in a fixed number of hash buckets. This keeps the shuffle small regardless of
key cardinality, and a hot key shows up as an oversized bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# A key is hot if it exceeds the average row count per core, clamped to these bounds. Keys below
# the minimum are not worth salting, and keys above the maximum are too slow for a single task.
MIN_HOT_ROWS, MAX_GROUP_ROWS = 100_000, 2_000_000
BUCKETS_PER_SALT = 64


def get_salt_count(df: DataFrame) -> int:
    """Return the number of salt values for a hot key: one per cluster core, and at least two."""
    return max(2, df.sparkSession.sparkContext.defaultParallelism)


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Return the hash bucket index for each row's key."""
    return pmod(xxhash64(lit(0), *keys), num_buckets)


def flag_hot_buckets(
    counts: np.ndarray, num_buckets: int, num_salts: int
) -> np.ndarray:
    """Return a mask of buckets with a hot key, given the row counts of the non-empty buckets."""
    total = counts.sum()
    return counts - total / num_buckets > min(
        max(total / num_salts, MIN_HOT_ROWS), MAX_GROUP_ROWS
    )


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching all hot keys with few false positives, or None if none are hot."""
    num_salts = get_salt_count(df)
    num_buckets = BUCKETS_PER_SALT * num_salts
    bucket = hash_bucket(keys, num_buckets)
    counts = df.groupBy(bucket.alias("counter")).count().toArrow()
    hot_buckets = counts["counter"].filter(
        flag_hot_buckets(counts["count"].to_numpy(), num_buckets, num_salts)
    )
    return bucket.isin(hot_buckets.to_pylist()) if len(hot_buckets) else None
