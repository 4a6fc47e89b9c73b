"""Revision jobs that read the raw tables in a data directory.

Jobs that publish a table use a new scratch warehouse unless one is provided.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quartermill.plans import inputs, silver
from quartermill.revisions import bias, history, incremental, latest, preview, vintages
from quartermill.sources.tables import read_table
from quartermill.sources.warehouse import Warehouse
from quartermill.sourcing.downloads import observation_lines

AS_OF_DAYS = (date(2023, 1, 1), date(2024, 1, 1), date(2025, 1, 1))


def _split_loads(
    observations: DataFrame, since: date, is_stored: bool
) -> list[DataFrame]:
    """Split rows at `since` into a backfill (skipped if `is_stored`) and an incremental batch."""
    is_new = col("landed_at") >= lit(since).cast("timestamp_ntz")
    backfill = [] if is_stored else [observations.filter(~is_new)]
    return [*backfill, observations.filter(is_new)]


def latest_observations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one current row per series, year and period."""
    latest_df = latest.latest_observations(inputs.load_observations(spark, data_dir))
    return latest.OBSERVATIONS.publish(warehouse or Warehouse.scratch(spark), latest_df)


def latest_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest population record for each nation and year."""
    return latest.latest_population(inputs.load_population(spark, data_dir))


def download_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview, per series, what loading the downloaded observation files would add or change."""
    incoming = silver.clean_observations(
        observation_lines(read_table(spark, data_dir, "downloads"))
    )
    return preview.preview_load(inputs.load_observations(spark, data_dir), incoming)


def merge_revisions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: date = date(2024, 1, 1),
) -> DataFrame:
    """Upsert the rows that landed on or after `since` into the merged observations table.

    If the table does not exist, it is first backfilled from the rows that landed earlier.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = incremental.MERGED_OBSERVATIONS
    for batch in _split_loads(
        inputs.load_observations(spark, data_dir), since, table.exists(warehouse)
    ):
        incremental.merge_observations(warehouse, batch)
    return table.read(warehouse).drop("line_no")


def incremental_best_year(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: date = date(2024, 11, 8),
) -> DataFrame:
    """Recompute the stored best year of each series with rows that landed on or after `since`.

    If the table does not exist, it is first backfilled from the rows that landed earlier.
    `refreshed` flags the series that this update recomputed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = incremental.BEST_YEARS
    for batch in _split_loads(
        inputs.load_observations(spark, data_dir), since, table.exists(warehouse)
    ):
        incremental.update_best_years(warehouse, batch)
    is_refreshed = col("update_no") == table.upsert_count(warehouse)
    return table.read(warehouse).withColumn("refreshed", is_refreshed).drop("update_no")


def observation_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of every observation."""
    history_df = history.build_scd2_history(inputs.load_observations(spark, data_dir))
    return history.HISTORY.publish(warehouse or Warehouse.scratch(spark), history_df)


def population_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the SCD Type 2 population history for each nation and year."""
    records = inputs.load_population(spark, data_dir).filter("nation IS NOT NULL")
    history_df = history.build_scd2_history(
        records, latest.POPULATION_KEY, latest.FETCH_ORDER, "population"
    )
    return history.POPULATION_HISTORY.publish(
        warehouse or Warehouse.scratch(spark), history_df
    )


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each series' revisions between the first and latest releases."""
    return history.summarise_revisions(inputs.load_observations(spark, data_dir))


def first_release_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and direction of revisions after the first release, per unit."""
    observations = inputs.load_observations(spark, data_dir)
    return bias.compute_first_release_bias(
        observations, inputs.load_registry(spark, data_dir)
    )


def stale_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's arrival delay and how many of its rows were already superseded."""
    return history.compute_staleness(inputs.load_observations(spark, data_dir))


def best_year_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = AS_OF_DAYS
) -> DataFrame:
    """Return each series' point-in-time best year for each date in `days`."""
    return vintages.best_year_as_of(inputs.load_observations(spark, data_dir), days)


def best_year_dedup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best years that change when superseded and duplicate rows are removed."""
    return vintages.compare_deduplicated_best_years(
        inputs.load_observations(spark, data_dir)
    )
