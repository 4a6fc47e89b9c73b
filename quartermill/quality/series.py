"""Time series checks on the latest values: coverage, gaps, annual averages and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    get,
    lag,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from quartermill.functions.numbers import is_finite, round_for_comparison
from quartermill.functions.periods import (
    ANNUAL_AVERAGE,
    quarter_index,
    quarter_number,
    year_and_quarter,
)
from quartermill.functions.text import parse_int
from quartermill.operators import quarters
from quartermill.operators.columns import prevent_filter_pushdown
from quartermill.plans.silver import SPAN_COLUMNS

# Maximum rounding error for values published to one decimal place.
ANNUAL_AVERAGE_TOLERANCE = 0.05
# Candidate offsets for a misplaced decimal point, in places to the left or right.
DECIMAL_SHIFTS = (-3, -2, -1, 1, 2, 3)


def compute_coverage(grid_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Count expected, present and out-of-range quarters per registered date range of a series."""

    def get_boundary_index(prefix: str) -> Column:
        return quarter_index(
            col(f"{prefix}_year"), quarter_number(col(f"{prefix}_period"))
        )

    first_index = col("first_index")
    last_index = col("last_index")
    ranges_df = (
        registry_df.select("series_id", *SPAN_COLUMNS)
        .withColumns(
            {name: parse_int(col(name)) for name in ("begin_year", "end_year")}
        )
        .withColumns(
            {
                "first_index": get_boundary_index("begin"),
                "last_index": get_boundary_index("end"),
            }
        )
        .filter(first_index <= last_index)
        .distinct()
    )
    indexes = coalesce("indexes", array())
    present_count = size(
        F.filter(indexes, lambda index: index.between(first_index, last_index))
    ).cast("bigint")
    return ranges_df.join(
        quarters.collect_histories(grid_df), "series_id", "left"
    ).select(
        "series_id",
        *SPAN_COLUMNS,
        (last_index - first_index + 1).alias("expected_quarters"),
        present_count.alias("present_quarters"),
        (size(indexes) - present_count).alias("outside_quarters"),
    )


def find_gaps(grid_df: DataFrame) -> DataFrame:
    """Find runs of missing quarters between consecutive data points in each series."""
    first_missing = lag("quarter_index").over(quarters.series_time_window()) + 1
    return (
        quarters.points(grid_df)
        .withColumn("first_missing", first_missing)
        .filter("first_missing < quarter_index")
        .select(
            "series_id",
            *year_and_quarter(col("first_missing"), "from_"),
            *year_and_quarter(col("quarter_index") - 1, "to_"),
            expr("quarter_index - first_missing AS missing_quarters"),
        )
    )


def find_annual_average_mismatches(
    observations_df: DataFrame, tolerance: float = ANNUAL_AVERAGE_TOLERANCE
) -> DataFrame:
    """Find complete years whose published average and quarterly mean differ by over `tolerance`."""
    periods = {**quarters.QUARTER_COLUMNS, "annual_value": ANNUAL_AVERAGE}
    return (
        quarters.build_year_grid(observations_df, periods)
        .filter(quarters.is_complete() & is_finite(col("annual_value")))
        .withColumn(
            "quarter_mean", round_for_comparison(expr("(q1 + q2 + q3 + q4) / 4"))
        )
        .withColumn(
            "difference", round_for_comparison(expr("annual_value - quarter_mean"))
        )
        .filter(F.abs("difference") > tolerance)
        .drop(*quarters.QUARTER_COLUMNS)
    )


def _sorted_array_median(array_col: str) -> Column:
    """Return the median of a sorted array column, averaging the middle pair for even lengths."""
    lower, upper = (
        f"{array_col}[(size({array_col}) - {offset}) div 2]" for offset in (1, 0)
    )
    return expr(f"({lower} + {upper}) / 2")


def _find_outliers_with_history(
    grid_df: DataFrame, mad_threshold: float, min_points: int
) -> DataFrame:
    """Return each outlier `point` with its series' history, `median_value` and `spread`.

    `spread` is the median absolute deviation (MAD).
    """
    median = col("median_value")
    mad = col("spread")
    abs_deviations = transform(
        "values", lambda value: round_for_comparison(F.abs(value - median))
    )
    outliers = F.filter(
        arrays_zip("indexes", "values", "distances"),
        lambda point: (mad > 0) & (point["distances"] > col("limit")),
    )
    return (
        quarters.collect_histories(grid_df)
        .filter(size("values") >= min_points)
        .withColumn("sorted_values", sort_array("values"))
        .withColumn(
            "median_value", round_for_comparison(_sorted_array_median("sorted_values"))
        )
        .withColumn("distances", abs_deviations)
        .withColumn("sorted_distances", sort_array("distances"))
        .withColumn(
            "spread", round_for_comparison(_sorted_array_median("sorted_distances"))
        )
        .withColumn("limit", round_for_comparison(mad * mad_threshold))
        .withColumn("point", explode(outliers))
        .select(
            "*", *year_and_quarter(col("point.indexes")), expr("point.values AS value")
        )
    )


def find_outliers(
    grid_df: DataFrame, mad_threshold: float = 10, min_points: int = 8
) -> DataFrame:
    """Find values more than `mad_threshold` median absolute deviations from the series median."""
    outliers_df = _find_outliers_with_history(grid_df, mad_threshold, min_points)
    return outliers_df.select(
        "series_id", "year", "quarter", "value", "median_value", "spread"
    )


def find_decimal_shift_errors(
    grid_df: DataFrame,
    mad_threshold: float = 10,
    min_points: int = 8,
    max_residual_mads: float = 3,
) -> DataFrame:
    """Find outliers explained by a misplaced decimal point, with a `proposed_value` for review.

    The value must also be more than `mad_threshold` median absolute deviations (MADs) from the
    mean of the adjacent quarters, and within `max_residual_mads` MADs of it once divided by
    `10 ** shift`. The shift with the smallest residual is chosen. The residual must not exceed
    half the magnitude of that mean either, since any value can be shifted close to zero.
    """
    neighbour_mean = expr("(value_before + value_after) / 2")

    def get_neighbour_value(offset: int) -> Column:
        position = array_position("indexes", col("point.indexes") + offset).cast("int")
        return get("values", position - 1)

    def compute_residual(shift: int) -> Column:
        return round_for_comparison(F.abs(col("value") / 10.0**shift - neighbour_mean))

    candidates = (
        struct(compute_residual(shift).alias("miss"), lit(shift).alias("shift"))
        for shift in DECIMAL_SHIFTS
    )
    tolerance = round_for_comparison(
        least(col("spread") * max_residual_mads, F.abs(neighbour_mean) / 2)
    )
    neighbour_cols = {
        "value_before": get_neighbour_value(-1),
        "value_after": get_neighbour_value(1),
    }
    outliers_df = _find_outliers_with_history(
        grid_df, mad_threshold, min_points
    ).withColumns(neighbour_cols)
    return (
        prevent_filter_pushdown(outliers_df, *neighbour_cols, "spread", "limit")
        .withColumn("best", least(*candidates))
        .filter((compute_residual(0) > col("limit")) & (col("best.miss") <= tolerance))
        .select(
            "series_id",
            "year",
            "quarter",
            "value",
            "best.shift",
            round_for_comparison(expr("value / pow(10, best.shift)")).alias(
                "proposed_value"
            ),
            "value_before",
            "value_after",
        )
    )
