"""Sector-level reports. The duration code is a series' unit, and units are never mixed.

The data is skewed: a few sectors contain most series. Values are therefore pre-aggregated per
series before the registry join, and sector is only used as a key in aggregations or rankings
that do a map-side combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, row_number

from quartermill.functions.numbers import round_for_comparison
from quartermill.operators.best_year import select_best_year
from quartermill.operators.quarters import sum_complete_years, compute_year_totals
from quartermill.operators.registry import get_series_codes


def count_best_years(grid: DataFrame, registry: DataFrame) -> DataFrame:
    """Count series by sector and best complete year, with each count's share of the sector.

    Series without a sector are grouped under an empty sector code.
    """
    sector_total = F.sum("series_count").over(Window.partitionBy("sector_code"))
    return (
        select_best_year(sum_complete_years(grid))
        .join(get_series_codes(registry, "sector_code"), "series_id", "left")
        .fillna({"sector_code": ""})
        .groupBy("sector_code", "best_year")
        .agg(count("*").alias("series_count"))
        .withColumn("share", col("series_count") / sector_total)
    )


def select_top_series(
    grid: DataFrame, registry: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` series by annual sum for each sector, unit and complete year."""
    partition_cols = ("sector_code", "duration_code", "year")
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("summed_value"), "series_id"
    )
    return (
        sum_complete_years(grid)
        .join(get_series_codes(registry, "sector_code", "duration_code"), "series_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*partition_cols, "place", "series_id", "summed_value")
    )


def rollup_by_sector_year(grid: DataFrame, registry: DataFrame) -> DataFrame:
    """Count and average each unit's data points by sector and year, including all subtotals."""
    unit_col = "duration_code"
    grouping_sets = [
        (unit_col, "sector_code", "year"),
        (unit_col, "sector_code"),
        (unit_col, "year"),
        (unit_col,),
    ]
    grain = expr("elt(int(grouping_id()) + 1, 'sector_year', 'sector', 'year', 'all')")
    return (
        compute_year_totals(grid)
        .join(get_series_codes(registry, "sector_code", unit_col), "series_id")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain.alias("grain"),
            F.sum("points").alias("point_count"),
            count_distinct("series_id").alias("series_count"),
            (round_for_comparison(F.sum("total")) / F.sum("points")).alias(
                "mean_value"
            ),
        )
        .select(
            unit_col,
            "grain",
            "sector_code",
            "year",
            "point_count",
            "series_count",
            "mean_value",
        )
    )
