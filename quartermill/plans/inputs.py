"""Load the raw input tables from a data directory and apply the silver-layer cleaning rules."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quartermill.functions.json_values import may_contain_text
from quartermill.operators.quarters import build_year_grid
from quartermill.plans import bronze, silver
from quartermill.plans.dataset import Dataset
from quartermill.sources.delimited import trim_cells
from quartermill.sources.tables import CODE_LISTS, read_table
from quartermill.workspace import run_concurrently


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid version of each observation, with its file, line number and timestamps."""
    return silver.clean_observations(read_table(spark, data_dir, "observations"))


def load_series_observations(
    spark: SparkSession, data_dir: str, series_id: str
) -> DataFrame:
    """Load the valid observations for one series.

    Raw IDs may be padded, so the scan is prefiltered with a substring match.
    """
    raw_df = read_table(spark, data_dir, "observations")
    cleaned_df = silver.clean_observations(
        raw_df.filter(col("series_id").contains(series_id))
    )
    return cleaned_df.filter(col("series_id") == series_id)


def load_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest values of the four quarters for each series and year."""
    return build_year_grid(load_observations(spark, data_dir))


def load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid population records with their source response metadata."""
    return silver.clean_population(read_table(spark, data_dir, "population_responses"))


def load_nation_population(
    spark: SparkSession, data_dir: str, nation: str
) -> DataFrame:
    """Load the valid population records for one nation.

    Responses that cannot contain the nation's name are filtered out before parsing.
    """
    responses_df = read_table(spark, data_dir, "population_responses")
    population_df = silver.clean_population(
        responses_df.filter(may_contain_text(col("body"), nation))
    )
    return population_df.filter(col("nation") == nation)


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trimmed series registry rows that have a series ID."""
    registry_df = trim_cells(read_table(spark, data_dir, "series_registry"))
    return registry_df.filter(silver.VALID_SERIES_ID.condition)


def load_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the five trimmed lookup tables by name, each with `<name>_code` and `<name>_name`."""

    def load_lookup(name: str) -> DataFrame:
        return trim_cells(
            bronze.select_code_and_name(
                read_table(spark, data_dir, f"{name}_codes"), name
            )
        )

    return dict(
        zip(
            CODE_LISTS,
            run_concurrently(
                spark, [partial(load_lookup, name) for name in CODE_LISTS]
            ),
        )
    )


@contextmanager
def shared(spark: SparkSession, data_dir: str) -> Iterator[None]:
    """Cache the results of `load_year_grid` and `load_population` for the jobs in this block.

    Spark matches cached data by query plan and materializes it lazily on first use.
    """
    cached_dfs = [
        load_year_grid(spark, data_dir).persist(),
        load_population(spark, data_dir).persist(),
    ]
    try:
        yield
    finally:
        for df in cached_dfs:
            df.unpersist()


def load_silver_candidates(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """Load the rows for a silver table before its expectations are applied."""
    if dataset == silver.OBSERVATIONS:
        return silver.build_observation_candidates(
            read_table(spark, data_dir, "observations")
        )
    if dataset == silver.SERIES:
        registry_df = trim_cells(read_table(spark, data_dir, "series_registry"))
        return silver.build_series_candidates(
            registry_df, load_lookups(spark, data_dir)
        )
    if dataset == silver.POPULATION:
        population_df = silver.parse_responses(
            read_table(spark, data_dir, "population_responses")
        )
        return population_df.select(*silver.POPULATION_COLUMNS)
    raise ValueError(f"{dataset.name} is not a silver table")
