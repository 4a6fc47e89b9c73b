"""Population statistics and reports that join series values to national population."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from quartermill.functions.numbers import is_finite, snap_to_zero
from quartermill.operators.joins import Lookup
from quartermill.operators.quarters import build_year_grid
from quartermill.plans.gold import FIRST_YEAR, LAST_YEAR, NATION, PERIOD, SERIES_ID
from quartermill.revisions.latest import latest_population, get_national_population


def compute_stats_by_nation(
    population: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute the mean, sample stddev and population stddev per nation over a year range."""
    population_in_range = when(
        col("year").between(first_year, last_year), col("population")
    )
    return (
        population.filter("nation IS NOT NULL")
        .groupBy("nation")
        .agg(
            count(population_in_range).alias("num_years"),
            avg(population_in_range).alias("mean_population"),
            stddev_samp(population_in_range).alias("stddev_sample"),
            stddev_pop(population_in_range).alias("stddev_whole"),
        )
    )


def interpolate_gaps(population: DataFrame, max_gap_years: int = 5) -> DataFrame:
    """Linearly interpolate short gaps in the latest populations and add year-over-year growth."""
    year_window = Window.partitionBy("nation").orderBy("year")
    known = latest_population(population).selectExpr(
        "nation", "bigint(year) AS year", "double(population) AS known"
    )
    years_to_next = lead("year").over(year_window) - col("year")
    num_steps = when(years_to_next <= max_gap_years + 1, years_to_next).otherwise(1)
    exploded = known.select(
        "*",
        ((lead("known").over(year_window) - col("known")) / years_to_next).alias(
            "slope"
        ),
        sequence(lit(0), num_steps - 1).alias("steps"),
    ).withColumn("step", explode("steps"))
    interpolated = exploded.selectExpr(
        "nation",
        "int(year + step) AS year",
        "if(step = 0, known, known + slope * step) AS population",
        "step > 0 AS estimated",
    )
    is_consecutive = lag("year").over(year_window) + 1 == col("year")
    growth = col("population") / lag("population").over(year_window)
    return interpolated.withColumn("growth_factor", when(is_consecutive, growth))


def join_population(
    observations: DataFrame,
    population: DataFrame,
    period: str = PERIOD,
    nation: str = NATION,
) -> DataFrame:
    """Left-join each series' latest value for `period` to the nation's population on year."""
    values = build_year_grid(observations, {"q1_value": period})
    population_lookup = Lookup(get_national_population(population, nation), "year")
    return population_lookup.attach_to(values, "left").select(
        "series_id", "year", "q1_value", "population"
    )


def join_population_for_series(
    observations: DataFrame,
    population: DataFrame,
    series_id: str = SERIES_ID,
    period: str = PERIOD,
    nation: str = NATION,
) -> DataFrame:
    """Left-join one series' latest values to a nation's latest population, sorted by year."""
    values = build_year_grid(
        observations.filter(col("series_id") == series_id), {"q1_value": period}
    )
    joined = values.join(get_national_population(population, nation), "year", "left")
    return joined.select("year", "q1_value", "population").orderBy("year")


def add_value_per_million(joined: DataFrame) -> DataFrame:
    """Add `value_per_million`, the value per million people, to the output of `join_population`."""
    return joined.withColumn(
        "value_per_million", expr("q1_value * 1000000 / population")
    )


def compute_correlations(joined: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute the Pearson correlation between value and population for each series.

    Expects the output of `join_population`. The correlation is null if either column is constant.
    """
    both_vary = expr(
        "min(q1_value) < max(q1_value) AND min(population) < max(population)"
    )
    stddev_product = stddev_pop("q1_value") * stddev_pop("population")
    pearson = try_divide(covar_pop("q1_value", "population"), stddev_product)
    return (
        joined.filter(is_finite(col("q1_value")) & col("population").isNotNull())
        .groupBy("series_id")
        .agg(
            count("*").alias("year_count"),
            when(both_vary, snap_to_zero(pearson)).alias("correlation"),
        )
        .filter(col("year_count") >= min_years)
    )
