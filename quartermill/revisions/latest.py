"""Deduplication of observations and population records to their latest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from quartermill.operators.newest import newest_per_key
from quartermill.operators.quarters import OBSERVATION_KEY, RELEASE_ORDER
from quartermill.plans.dataset import Dataset
from quartermill.plans.gold import NATION
from quartermill.sources.tables import OBSERVATION_CELLS

POPULATION_KEY = ("nation", "year")
# Sort columns that order the records for a nation and year from oldest to newest.
FETCH_ORDER = ("fetched_at", "response_id", "record_no")

OBSERVATIONS = Dataset(
    "latest_observations", "The newest row of each series, year and period."
)


def select_delivery_columns(observations: DataFrame) -> DataFrame:
    """Select the data columns and release ordering columns from cleaned observations."""
    return observations.select(*OBSERVATION_CELLS, *RELEASE_ORDER)


def latest_observations(observations: DataFrame) -> DataFrame:
    """Return the most recently released row for each observation, even if its value is null."""
    row_count = count("*").alias("row_count")
    latest_df = newest_per_key(
        select_delivery_columns(observations), OBSERVATION_KEY, RELEASE_ORDER, row_count
    )
    return latest_df.drop("line_no")


def latest_population(population: DataFrame) -> DataFrame:
    """Return the most recently fetched valid record for each nation and year."""
    valid_df = population.filter("nation IS NOT NULL")
    latest_df = newest_per_key(
        valid_df, POPULATION_KEY, FETCH_ORDER, count("*").alias("record_count")
    )
    return latest_df.select(
        *POPULATION_KEY, "population", "response_id", "record_count"
    )


def get_national_population(population: DataFrame, nation: str = NATION) -> DataFrame:
    """Return the latest `population` per `year` for one nation."""
    nation_df = population.filter(col("nation") == nation)
    return latest_population(nation_df).select("year", "population")
