"""Key and code audits: duplicate keys inflate sums, and unmatched join keys leave labels blank."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    when,
)

from quartermill.sources.tables import CODE_LISTS


def summarise_duplicate_keys(
    df: DataFrame, keys: Sequence[str], common_values: Sequence[str] = ()
) -> DataFrame:
    """Return a single-row summary of duplicate `keys` in `df`.

    To save memory, the `common_values` of the last key column share one group and are counted
    with conditional aggregates. Every other value gets its own group, so the choice of
    `common_values` does not affect the result.
    """
    last_key = col(keys[-1])
    is_common = last_key.isin(*common_values).eqNullSafe(True)
    counts = [
        count_if(~is_common),
        *(count_if(last_key == value) for value in common_values),
    ]
    return (
        df.groupBy(*keys[:-1], when(~is_common, last_key))
        .agg(array(*counts).alias("counts"))
        .select(explode("counts").alias("copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            "count_if(copies > 0) AS key_count",
            "count_if(copies > 1) AS repeated_keys",
            "coalesce(max(copies), 0) AS max_copies",
        )
    )


def find_orphans(observations_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Find series present only in the observations or only in the registry, with row counts."""
    series_ids_df = observations_df.selectExpr("series_id", "true AS observed").union(
        registry_df.selectExpr("series_id", "false AS observed")
    )
    return (
        series_ids_df.groupBy("series_id")
        .agg(count_if("observed").alias("observed_rows"), count("*").alias("row_count"))
        .filter("observed_rows IN (0, row_count)")
        .selectExpr(
            "series_id",
            "if(observed_rows = 0, 'no_observations', 'unregistered') AS problem",
            "row_count",
        )
    )


def find_undescribed_codes(
    registry_df: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Find registry codes with no lookup entry ('no_entry') or a blank description ('no_text')."""
    code_cols = [col(column).alias(name) for name, column in CODE_LISTS.items()]
    used_codes_df = (
        registry_df.unpivot("series_id", code_cols, "lookup", "code")
        .filter("code != ''")
        .groupBy("lookup", "code")
        .agg(count_distinct("series_id").alias("series_count"))
    )
    lookup_dfs = [
        lookup_df.selectExpr(
            f"'{name}' AS lookup", f"{name}_code AS code", f"{name}_name AS name"
        )
        for name, lookup_df in lookups.items()
    ]
    description_counts_df = (
        reduce(DataFrame.union, lookup_dfs)
        .groupBy("lookup", "code")
        .agg(count_if(col("name") != "").alias("descriptions"))
    )
    return (
        used_codes_df.join(description_counts_df, ["lookup", "code"], "left")
        .filter("coalesce(descriptions, 0) = 0")
        .selectExpr(
            "lookup",
            "code",
            "nvl2(descriptions, 'no_text', 'no_entry') AS reason",
            "series_count",
        )
    )
