"""Profiling of raw string columns before type casting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, count, expr, length, lit, trim

from quartermill.functions.text import ANY_PADDING


def profile_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank, padded and distinct counts and the maximum length per string column.

    All columns are profiled in one scan. Each gets an output row even if the input is empty.
    """
    value_stats_df = (
        raw_df.unpivot([], list(columns), "column_name", "cell")
        .withColumn("text", trim("cell"))
        .groupBy("column_name", "text")
        .agg(
            count("*").alias("cells"),
            expr("count_if(cell != text) AS padded"),
            F.max(length("cell")).alias("longest"),
        )
    )
    placeholders_df = raw_df.sparkSession.tvf.explode(lit(list(columns))).selectExpr(
        "col", "NULL", "0", "0", "NULL"
    )
    return (
        value_stats_df.union(placeholders_df)
        .groupBy("column_name")
        .agg(
            expr("sum(cells) AS row_count"),
            expr("sum(if(text IS NULL, cells, 0)) AS null_count"),
            expr("sum(if(text = '', cells, 0)) AS blank_count"),
            expr("sum(if(text != '', padded, 0)) AS padded_count"),
            expr("count_if(text != '') AS distinct_count"),
            expr("max(longest) AS max_length"),
        )
    )


def find_residual_padding(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values still padded after `trim` and flag whether their repaired form already exists."""
    value_counts_df = (
        raw_df.unpivot(
            [], [trim(name).alias(name) for name in columns], "column_name", "cell"
        )
        .groupBy("column_name", "cell")
        .agg(count("*").alias("row_count"))
    )
    repaired_df = value_counts_df.withColumn(
        "repaired", btrim("cell", lit(ANY_PADDING))
    )
    existing_df = value_counts_df.selectExpr(
        "column_name", "cell AS repaired", "true AS joins_existing"
    )
    return (
        repaired_df.filter("cell != repaired")
        .join(existing_df, ["column_name", "repaired"], "left")
        .fillna({"joins_existing": False})
        .select("column_name", "cell", "repaired", "row_count", "joins_existing")
    )
