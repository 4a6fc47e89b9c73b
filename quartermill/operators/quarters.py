"""Latest quarterly values in three formats for analysis: wide, long and per-series arrays.

An *observation* is keyed by series, year and period, and is redelivered with every revision.
A *point* is the latest value of a quarterly observation, provided that value is finite.

Revisions are deduplicated with partial aggregation before the shuffle. This leaves one row per
series and year regardless of input skew, so per-series windows and arrays are bounded by the
time span rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from quartermill.functions.numbers import (
    finite_or_null,
    is_finite,
    round_for_comparison,
)
from quartermill.functions.periods import QUARTERS, quarter_index

OBSERVATION_KEY = ("series_id", "year", "period")
# Sort key for revisions of an observation. The highest is the latest.
RELEASE_ORDER = ("released_at", "file_id", "line_no")
QUARTER_COLUMNS = dict(zip(("q1", "q2", "q3", "q4"), QUARTERS))


def latest_row_agg(condition: Column | None = None) -> Column:
    """Build an aggregate that returns a struct with the latest `value`.

    If `condition` is given, only matching rows are considered. The result is null if there are none.
    """
    row = struct(*RELEASE_ORDER, "value")
    return F.max(row if condition is None else when(condition, row))


def build_year_grid(
    observations: DataFrame, periods: Mapping[str, str] = QUARTER_COLUMNS
) -> DataFrame:
    """Pivot to one row per series and year, with a column for each period's latest value."""
    period = col("period")
    latest_values = [
        latest_row_agg(period == code)["value"].alias(name)
        for name, code in periods.items()
    ]
    filtered_df = observations.filter(period.isin(*periods.values()))
    return filtered_df.groupBy("series_id", "year").agg(*latest_values)


def filter_series(grid: DataFrame, selected_series: DataFrame) -> DataFrame:
    """Keep the rows whose `series_id` appears in `selected_series`.

    Avoids a semi join because Spark may push it below the aggregation, where a high-volume
    series would cause skew.
    """
    return grid.join(selected_series.select("series_id").distinct(), "series_id")


def compute_year_totals(grid: DataFrame) -> DataFrame:
    """Return the number of `points` and their `total` per series and year, omitting empty years."""
    values = [finite_or_null(col(name)) for name in QUARTER_COLUMNS]
    return grid.select(
        "series_id",
        "year",
        sum(value.isNotNull().cast("int") for value in values).alias("points"),
        sum(coalesce(value, lit(0.0)) for value in values).alias("total"),
    ).filter("points > 0")


def is_complete() -> Column:
    """Return a predicate for year grid rows with finite values in all four quarters."""
    q1, q2, q3, q4 = (is_finite(col(name)) for name in QUARTER_COLUMNS)
    return q1 & q2 & q3 & q4


def sum_complete_years(grid: DataFrame) -> DataFrame:
    """Return the `summed_value` for each series and year with four finite quarterly values."""
    total = round_for_comparison(expr("q1 + q2 + q3 + q4"))
    return grid.filter(is_complete()).select(
        "series_id", "year", total.alias("summed_value")
    )


def points(grid: DataFrame) -> DataFrame:
    """Unpivot the grid to one row per point, with `quarter`, `value` and `quarter_index`.

    Other columns are preserved. Repartitioning by series before the unpivot shuffles a quarter
    of the rows that downstream windows and aggregations otherwise would.
    """
    unpivot_expr = expr("stack(4, 1, q1, 2, q2, 3, q3, 4, q4) AS (quarter, value)")
    return (
        grid.repartition("series_id")
        .select("*", unpivot_expr)
        .drop(*QUARTER_COLUMNS)
        .filter(is_finite(col("value")))
        .withColumn("quarter_index", quarter_index(col("year"), col("quarter")))
    )


def series_time_window() -> WindowSpec:
    """Return a window partitioned by series and ordered chronologically."""
    return Window.partitionBy("series_id").orderBy("quarter_index")


def value_at(offset: int) -> Column:
    """Return the series' value `offset` calendar quarters from each point, or null if missing."""
    return F.max("value").over(series_time_window().rangeBetween(offset, offset))


def collect_histories(grid: DataFrame) -> DataFrame:
    """Collect each non-empty series into time-ordered parallel arrays `indexes` and `values`."""
    history = sort_array(collect_list(struct("quarter_index", "value")))
    return (
        points(grid)
        .groupBy("series_id")
        .agg(history.alias("path"))
        .selectExpr(
            "series_id", "path.quarter_index AS indexes", "path.value AS values"
        )
    )
