"""Yearly totals of quarterly values and best-year selection per series.

Totals follow Spark's ordering for doubles: NaN ranks above all numbers and null below.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct

from quartermill.functions.numbers import round_for_comparison
from quartermill.functions.periods import is_quarter

TieBreak = Literal["earlier", "later"]
_YEAR_SIGN = {"earlier": -1, "later": 1}


def filter_quarterly(observations: DataFrame) -> DataFrame:
    """Keep only quarterly rows. Including the annual average would double-count the year."""
    return observations.filter(is_quarter(col("period")))


def sum_by_year(observations: DataFrame) -> DataFrame:
    """Aggregate quarterly rows into `summed_value` and `row_count` per series and year."""
    return (
        filter_quarterly(observations)
        .groupBy("series_id", "year")
        .agg(
            round_for_comparison(F.sum("value")).alias("summed_value"),
            count("*").alias("row_count"),
        )
    )


def best_year_agg(total: Column, ties: TieBreak = "earlier") -> Column:
    """Build an aggregate over years that returns a struct with `best_year` and `summed_value`."""
    tiebreaker = col("year").cast("bigint") * _YEAR_SIGN[ties]
    year = col("year").alias("best_year")
    return F.max(
        struct(total.alias("summed_value"), tiebreaker.alias("preference"), year)
    )


def select_best_year(
    yearly_sums: DataFrame,
    ties: TieBreak = "earlier",
    keys: Sequence[str] = ("series_id",),
) -> DataFrame:
    """Return one row per key with its `best_year` and that year's `summed_value`."""
    best_df = yearly_sums.groupBy(*keys).agg(
        best_year_agg(col("summed_value"), ties).alias("best")
    )
    return best_df.select(*keys, "best.best_year", "best.summed_value")


def select_best_years_with_ties(yearly_sums: DataFrame) -> DataFrame:
    """Return all years tied for the highest total in each series, with a `tied_years` count."""
    series_window = Window.partitionBy("series_id")
    rank = F.rank().over(series_window.orderBy(desc("summed_value")))
    return (
        yearly_sums.withColumn("standing", rank)
        .filter("standing = 1")
        .select(
            "series_id",
            col("year").alias("best_year"),
            "summed_value",
            count("*").over(series_window).alias("tied_years"),
        )
    )


def rank_years(yearly_sums: DataFrame) -> DataFrame:
    """Add `year_rank` per series, where 1 is the highest total and the earlier year wins ties."""
    rank_window = Window.partitionBy("series_id").orderBy(desc("summed_value"), "year")
    return yearly_sums.withColumn("year_rank", row_number().over(rank_window))
