"""Model jobs over the raw tables in a data directory. All use current, finite quarterly values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartermill.models import (
    breaks,
    classification,
    clustering,
    effects,
    forecasting,
    imputation,
    neighbours,
    outlook,
    republished,
    seasons,
    shapes,
    trends,
)
from quartermill.plans.inputs import load_year_grid, load_registry


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series."""
    return trends.fit_linear_trends(load_year_grid(spark, data_dir))


def smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend and cycle with the Hodrick-Prescott filter."""
    return trends.apply_hp_filter(load_year_grid(spark, data_dir))


def structural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level and trend breaks in each series. Totals are not comparable across a break."""
    return breaks.detect_structural_breaks(load_year_grid(spark, data_dir))


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly seasonal factors for each unadjusted series."""
    return seasons.compute_seasonal_factors(
        load_year_grid(spark, data_dir), load_registry(spark, data_dir)
    )


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust all unadjusted series and return them with their components."""
    return seasons.seasonally_adjust(
        load_year_grid(spark, data_dir), load_registry(spark, data_dir)
    )


def classify_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each series is seasonally adjusted, including those with no registry label."""
    return classification.classify_seasonality(
        load_year_grid(spark, data_dir), load_registry(spark, data_dir)
    )


def forecast_quarters(
    spark: SparkSession, data_dir: str, first_test_year: int = 2023
) -> DataFrame:
    """Backtest one-quarter-ahead forecasts from a model trained on years before `first_test_year`."""
    return forecasting.backtest(
        load_year_grid(spark, data_dir), load_registry(spark, data_dir), first_test_year
    )


def year_outlook(
    spark: SparkSession, data_dir: str, first_test_year: int = 2022
) -> DataFrame:
    """Project each incomplete year's total and whether it would be the series' best year."""
    return outlook.project_year_totals(
        load_year_grid(spark, data_dir), load_registry(spark, data_dir), first_test_year
    )


def impute_missing_values(
    spark: SparkSession, data_dir: str, hide: tuple[int, int] | None = (2019, 2)
) -> DataFrame:
    """Impute isolated missing quarters, plus one quarter held out for evaluation."""
    return imputation.fill_single_gaps(
        load_year_grid(spark, data_dir), load_registry(spark, data_dir), hide
    )


def similar_series(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each series' nearest neighbours by shape over 2013 to 2018."""
    return neighbours.find_nearest_neighbours(
        shapes.standardise_series(load_year_grid(spark, data_dir)), count
    )


def cluster_series(spark: SparkSession, data_dir: str, clusters: int = 8) -> DataFrame:
    """Cluster series by shape over 2013 to 2018."""
    return clustering.cluster_shapes(
        shapes.standardise_series(load_year_grid(spark, data_dir)), clusters
    )


def common_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of all series over 2013 to 2018."""
    return shapes.compute_principal_components(load_year_grid(spark, data_dir))


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate year fixed effects across all series of yearly percent changes."""
    return effects.estimate_year_effects(
        load_year_grid(spark, data_dir), load_registry(spark, data_dir)
    )


def republished_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series republished under different ids, linking overlapping histories transitively."""
    return republished.group_linked_series(load_year_grid(spark, data_dir))


def spliced_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice each group of republished series into one continuous history."""
    return republished.splice_histories(load_year_grid(spark, data_dir))
