"""Joins that handle skewed keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from quartermill.functions.text import quoted_name, quoted_text
from quartermill.operators.skew import get_salt_count
from quartermill.workspace import truncate_lineage

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MIN_LISTED_KEYS = 512
HOT_KEY_SHARE = 0.001
COPIES_PER_CHUNK = 10_000
_ROW_OVERHEAD_BYTES = 32


class Lookup:
    """A lookup table with few rows per key, for joining to large, skewed fact tables.

    Its size is estimated once, and it is broadcast if it fits within `max_broadcast_bytes`.
    Otherwise a shuffle join is used: hot keys in the fact table are salted, and only their lookup
    rows are replicated for each salt. The rows are checkpointed first unless `is_stored` is set.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        is_stored: bool = False,
    ):
        self.key = key
        self.rows = rows if is_stored else truncate_lineage(rows)
        row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
        self.row_count, total_bytes = self.rows.agg(
            count("*"), F.sum(row_bytes)
        ).first()
        self.is_small = (total_bytes or 0) <= max_broadcast_bytes

    def attach_to(self, fact_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `fact_df` to the lookup table. `how` must be 'inner' or 'left'."""
        if self.is_small:
            return fact_df.join(broadcast(self.rows), self.key, how)
        hot_keys = fact_df.freqItems([self.key], HOT_KEY_SHARE).first()[0]
        is_hot = col(self.key).isin([key for key in hot_keys if key is not None])
        num_salts = when(is_hot, get_salt_count(fact_df)).otherwise(1)
        # Salt by input partition ID, which spreads identical rows and is stable across task retries.
        salted_df = fact_df.withColumn("lane", pmod(spark_partition_id(), num_salts))
        replicated_df = self.rows.withColumn(
            "lane", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [self.key, "lane"], how).drop("lane")


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the `rows` whose `key`, a string or integer column, appears in `keys_df`.

    When there are too few keys to span every input file, an IN predicate lets the Parquet scan
    skip data. Larger key sets are joined through a `Lookup`, with the same result.
    """
    lookup = Lookup(keys_df.select(key).distinct(), key)
    if not lookup.is_small or lookup.row_count > max(
        MIN_LISTED_KEYS, len(rows.inputFiles())
    ):
        return lookup.attach_to(rows)
    values = lookup.rows.dropna().toArrow()[key].to_pylist()
    literals = [
        quoted_text(value) if isinstance(value, str) else f"{value:d}"
        for value in values
    ]
    return rows.filter(f"{quoted_name(key)} IN ({', '.join(literals) or 'NULL'})")


def with_group_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    agg_expr: Column,
    spread_by: str,
    min_rows: int = 1,
) -> DataFrame:
    """Add the aliased group aggregate `agg_expr` to each row, dropping groups under `min_rows`.

    A window would process each group in a single task. Instead, rows are salted by a hash of
    `spread_by`, and the aggregate is joined back on the group's salts. Keys must not be null.
    """
    salted_df = rows.withColumn("lane", pmod(xxhash64(spread_by), get_salt_count(rows)))
    agg_df = (
        salted_df.groupBy(*keys)
        .agg(
            agg_expr, collect_set("lane").alias("lanes"), count("*").alias("group_rows")
        )
        .filter(col("group_rows") >= min_rows)
        .withColumn("lane", explode("lanes"))
    )
    return salted_df.join(agg_df, [*keys, "lane"]).drop("lane", "lanes", "group_rows")


def repeat_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` (at least 1) times to restore duplicates collapsed before a join.

    Large counts are split into chunks first so that no single array or task holds all the copies.
    """
    chunks = sequence(num_copies, lit(1), lit(-COPIES_PER_CHUNK))
    copy_indexes = sequence(lit(1), least("remaining", lit(COPIES_PER_CHUNK)))
    return (
        rows.withColumn("remaining", explode(chunks))
        .hint("rebalance")
        .withColumn("copy", explode(copy_indexes))
        .drop("remaining", "copy")
    )
