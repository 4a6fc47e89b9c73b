"""Reporting jobs that run on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators.best_year import (
    select_best_year,
    rank_years,
    select_best_years_with_ties,
    sum_by_year,
)
from quartermill.plans import inputs
from quartermill.plans.gold import FIRST_YEAR, LAST_YEAR, NATION, PERIOD, SERIES_ID
from quartermill.reports import load, movements, population, sectors, years
from quartermill.sources import exports
from quartermill.workspace import new_scratch_path


def best_year_later_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' best year across all ingested rows, with ties going to the later year."""
    return select_best_year(
        sum_by_year(inputs.load_observations(spark, data_dir)), ties="later"
    )


def best_year_all_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all years tied for the highest sum of quarterly values in each series."""
    return select_best_years_with_ties(
        sum_by_year(inputs.load_observations(spark, data_dir))
    )


def ranked_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' years by the sum of their quarterly values, highest first."""
    return rank_years(sum_by_year(inputs.load_observations(spark, data_dir)))


def best_complete_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' best year using only the latest values and complete years."""
    return years.best_complete_year(inputs.load_year_grid(spark, data_dir))


def best_year_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that peaked in each year, by sector."""
    return sectors.count_best_years(
        inputs.load_year_grid(spark, data_dir), inputs.load_registry(spark, data_dir)
    )


def top_series_per_sector(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top-ranked series for each sector, year and unit."""
    grid_df = inputs.load_year_grid(spark, data_dir)
    registry_df = inputs.load_registry(spark, data_dir)
    return sectors.select_top_series(grid_df, registry_df, places)


def sector_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest quarterly values by unit, sector and year, with subtotals."""
    return sectors.rollup_by_sector_year(
        inputs.load_year_grid(spark, data_dir), inputs.load_registry(spark, data_dir)
    )


def quarters_wide(
    spark: SparkSession, data_dir: str, export: str | None = None
) -> DataFrame:
    """Export the latest values in wide format to a directory, overwriting the previous export."""
    wide_df = movements.pivot_periods(inputs.load_observations(spark, data_dir))
    return exports.export(wide_df, export or new_scratch_path(spark, "export"))


def quarterly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year changes and the trailing four-quarter sum."""
    return movements.compute_period_changes(inputs.load_year_grid(spark, data_dir))


def rebase_levels(
    spark: SparkSession, data_dir: str, base_year: int = 2019
) -> DataFrame:
    """Rebase all level series to a common base year so that they can be compared."""
    grid_df = inputs.load_year_grid(spark, data_dir)
    registry_df = inputs.load_registry(spark, data_dir)
    return movements.rebased_levels(grid_df, registry_df, base_year)


def population_stats_by_nation(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute population statistics for each nation over a range of years."""
    return population.compute_stats_by_nation(
        inputs.load_population(spark, data_dir), first_year, last_year
    )


def population_gap_fill(
    spark: SparkSession, data_dir: str, longest_gap: int = 5
) -> DataFrame:
    """Interpolate missing years in each nation's population and compute annual growth."""
    return population.interpolate_gaps(
        inputs.load_population(spark, data_dir), longest_gap
    )


def series_vs_one_nation(
    spark: SparkSession,
    data_dir: str,
    series_id: str = SERIES_ID,
    period: str = PERIOD,
    nation: str = NATION,
) -> DataFrame:
    """Join one series' latest values to one nation's latest population, with one row per year."""
    observations_df = inputs.load_series_observations(spark, data_dir, series_id)
    population_df = inputs.load_nation_population(spark, data_dir, nation)
    return population.join_population_for_series(
        observations_df, population_df, series_id, period, nation
    )


def _load_values_with_population(
    spark: SparkSession, data_dir: str, nation: str
) -> DataFrame:
    observations_df = inputs.load_observations(spark, data_dir)
    population_df = inputs.load_nation_population(spark, data_dir, nation)
    return population.join_population(observations_df, population_df, nation=nation)


def values_per_capita(
    spark: SparkSession, data_dir: str, nation: str = NATION
) -> DataFrame:
    """Compute each series' first-quarter values per million people."""
    return population.add_value_per_million(
        _load_values_with_population(spark, data_dir, nation)
    )


def series_population_correlation(
    spark: SparkSession, data_dir: str, nation: str = NATION
) -> DataFrame:
    """Compute the correlation of each series' first-quarter values with the national population."""
    return population.compute_correlations(
        _load_values_with_population(spark, data_dir, nation)
    )


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and observation keys per year."""
    return load.estimate_distinct_counts(inputs.load_observations(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the ingested quarterly values per unit and year."""
    observations_df = inputs.load_observations(spark, data_dir)
    return load.estimate_value_quantiles(
        observations_df, inputs.load_registry(spark, data_dir)
    )


def heavy_hitter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume series that would cause data skew in a job partitioned by series."""
    return load.find_heavy_hitters(inputs.load_observations(spark, data_dir))
