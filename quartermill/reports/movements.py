"""Analytical views of the latest values: wide format, period changes and rebased levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from quartermill.functions.numbers import round_for_comparison
from quartermill.functions.periods import ANNUAL_AVERAGE
from quartermill.operators import quarters
from quartermill.sources.tables import LEVEL


def pivot_periods(observations_df: DataFrame) -> DataFrame:
    """Pivot to one row per series and year with `q1` to `q4` and the published `annual_average`."""
    periods = {**quarters.QUARTER_COLUMNS, "annual_average": ANNUAL_AVERAGE}
    return quarters.build_year_grid(observations_df, periods)


def compute_period_changes(grid_df: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year changes and the trailing four-quarter sum.

    Lags are measured in calendar quarters, so a result is null if a quarter it needs is missing.
    """
    lag_cols = {f"back_{lag}": quarters.value_at(-lag) for lag in (1, 2, 3, 4)}
    return (
        quarters.points(grid_df)
        .withColumns(lag_cols)
        .select(
            "series_id",
            "year",
            "quarter",
            "value",
            round_for_comparison(expr("value - back_1")).alias("quarter_change"),
            expr("try_divide(100 * (value - back_4), abs(back_4)) AS year_change_pct"),
            round_for_comparison(expr("value + back_1 + back_2 + back_3")).alias(
                "trailing_sum"
            ),
        )
    )


def rebased_levels(
    grid_df: DataFrame, registry_df: DataFrame, base_year: int = 2019
) -> DataFrame:
    """Rebase each level series so that it averages 100 in the base year.

    Series whose base year is incomplete or has a non-positive mean are excluded.
    """
    levels_df = quarters.filter_series(
        grid_df, registry_df.filter(col("duration_code") == LEVEL)
    )
    is_complete_base_year = (col("year") == base_year) & quarters.is_complete()
    base_mean = when(
        is_complete_base_year, round_for_comparison(expr("(q1 + q2 + q3 + q4) / 4"))
    )
    return (
        quarters.points(levels_df.withColumn("base", base_mean))
        .withColumn("base", F.max("base").over(Window.partitionBy("series_id")))
        .filter("base > 0")
        .selectExpr(
            "series_id",
            "year",
            "quarter",
            "value",
            "100 * value / base AS rebased_value",
        )
    )
