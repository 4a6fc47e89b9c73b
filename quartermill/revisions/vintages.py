"""Best years by data vintage, and before and after deduplication. Each job scans its input once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from quartermill.functions.numbers import round_for_comparison
from quartermill.operators.best_year import (
    select_best_year,
    best_year_agg,
    filter_quarterly,
)
from quartermill.operators.quarters import OBSERVATION_KEY, latest_row_agg


def best_year_as_of(observations: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return each series' best year as of each date, from the latest rows that landed before it."""
    vintages = {
        f"vintage_{index}": lit(as_of)
        for index, as_of in enumerate(sorted(set(as_of_dates)))
    }
    latest_aggs = [
        latest_row_agg(col("landed_at") < as_of.cast("timestamp_ntz")).alias(name)
        for name, as_of in vintages.items()
    ]
    yearly_aggs = [
        struct(
            as_of.alias("as_of"),
            count(name).alias("figures"),
            round_for_comparison(F.sum(f"{name}.value")).alias("summed_value"),
        )
        for name, as_of in vintages.items()
    ]
    yearly_sums = (
        filter_quarterly(observations)
        .filter(col("landed_at") < lit(max(as_of_dates)).cast("timestamp_ntz"))
        .groupBy(*OBSERVATION_KEY)
        .agg(*latest_aggs)
        .groupBy("series_id", "year")
        .agg(array(*yearly_aggs).alias("vintages"))
        .select("series_id", "year", inline("vintages"))
        .filter("figures > 0")
    )
    return select_best_year(yearly_sums, keys=("as_of", "series_id"))


def compare_deduplicated_best_years(observations: DataFrame) -> DataFrame:
    """Compare best years before and after deduplicating to the latest row per observation.

    Returns both results for each series where they differ.
    """
    sides = ("all_rows", "latest")
    return (
        filter_quarterly(observations)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.sum("value").alias("all_rows"), latest_row_agg()["value"].alias("latest")
        )
        .groupBy("series_id", "year")
        .agg(*(round_for_comparison(F.sum(side)).alias(side) for side in sides))
        .groupBy("series_id")
        .agg(*(best_year_agg(col(side)).alias(side) for side in sides))
        .filter("all_rows IS DISTINCT FROM latest")
        .unpivot("series_id", list(sides), "side", "best")
        .select("side", "series_id", "best.best_year", "best.summed_value")
    )
