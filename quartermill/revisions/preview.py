"""Dry run that shows how loading new rows would change the current values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from quartermill.functions.numbers import finite_or_null, round_for_comparison
from quartermill.operators.quarters import OBSERVATION_KEY, latest_row_agg


def preview_load(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare cleaned `incoming` rows with `existing` rows, summarised per incoming series.

    Each incoming observation is counted once: as new if its key has not been loaded, as outdated
    if the existing row is at least as recent, and otherwise as unchanged or changed by value.
    `largest_change` is the maximum finite absolute difference among the changed observations.
    """
    is_incoming = col("is_offered")
    combined = existing.withColumn("is_offered", lit(False)).unionByName(
        incoming.withColumn("is_offered", lit(True))
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "new")
        .when(old.dropFields("value") >= new.dropFields("value"), "outdated")
        .when(old["value"].eqNullSafe(new["value"]), "unchanged")
        .otherwise("changed")
    )
    abs_change = when(
        col("effect") == "changed", finite_or_null(F.abs(new["value"] - old["value"]))
    )
    return (
        combined.groupBy(*OBSERVATION_KEY)
        .agg(
            latest_row_agg(~is_incoming).alias("old"),
            latest_row_agg(is_incoming).alias("new"),
        )
        .filter(new.isNotNull())
        .withColumn("effect", change_type)
        .groupBy("series_id")
        .agg(
            *(
                count_if(col("effect") == name).alias(f"{name}_figures")
                for name in ("new", "outdated", "unchanged", "changed")
            ),
            round_for_comparison(F.max(abs_change)).alias("largest_change"),
        )
    )
