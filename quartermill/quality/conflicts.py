"""Checks for conflicting values and inconsistent names in the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, count, lit, lower, min_by, struct

from quartermill.functions.text import ANY_PADDING
from quartermill.operators.joins import with_group_aggregate


def find_registry_conflicts(registry_df: DataFrame) -> DataFrame:
    """Return each conflicting value (`cell`) and its `line_count` per series and registry column.

    A series with conflicts gets multiple labels and is counted in multiple sectors or units.
    Nulls are reported as empty strings.
    """
    value_counts_df = (
        registry_df.fillna("")
        .unpivot("series_id", None, "column_name", "cell")
        .groupBy("series_id", "column_name", "cell")
        .agg(count("*").alias("line_count"))
    )
    variant_count = count("*").alias("variant_count")
    return with_group_aggregate(
        value_counts_df, ["series_id", "column_name"], variant_count, "cell", min_rows=2
    )


def find_nation_name_variants(population_df: DataFrame) -> DataFrame:
    """Find nation names that differ from the canonical `usual_name` only in case or padding.

    Reports filter on the exact nation name, so they miss these records. The canonical name is the
    most frequent one, with ties going to the name that sorts first.
    """
    name_counts_df = (
        population_df.filter("nation IS NOT NULL")
        .groupBy("nation")
        .agg(count("*").alias("record_count"))
        .withColumn("plain_name", lower(btrim("nation", lit(ANY_PADDING))))
    )
    canonical_name = min_by("nation", struct(-col("record_count"), "nation")).alias(
        "usual_name"
    )
    variants_df = with_group_aggregate(
        name_counts_df, ["plain_name"], canonical_name, "nation", min_rows=2
    )
    return variants_df.filter("nation != usual_name").drop("plain_name")
