"""Best years among complete years only, so duplicates and missing quarters cannot bias results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, lead, row_number

from quartermill.functions.numbers import round_for_comparison
from quartermill.operators.quarters import sum_complete_years


def best_complete_year(grid: DataFrame) -> DataFrame:
    """Return each series' best complete year, the runner-up year and the margin between them."""
    rank_window = Window.partitionBy("series_id").orderBy(desc("summed_value"), "year")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    margin = col("summed_value") - lead("summed_value").over(rank_window)
    return (
        sum_complete_years(grid)
        .select(
            "series_id",
            col("year").alias("best_year"),
            "summed_value",
            lead("year").over(rank_window).alias("runner_up_year"),
            round_for_comparison(margin).alias("lead_value"),
            count("*").over(unbounded_window).alias("complete_years"),
            row_number().over(rank_window).alias("place"),
        )
        .filter("place = 1")
        .drop("place")
    )
