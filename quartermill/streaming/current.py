"""Streaming upserts that maintain current-state tables regardless of arrival order.

Upserts keep the latest row per key, so replaying a batch after a failure is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quartermill.operators.best_year import filter_quarterly
from quartermill.operators.quarters import OBSERVATION_KEY, RELEASE_ORDER
from quartermill.operators.upsert import UpsertTable
from quartermill.plans import silver
from quartermill.plans.dataset import Dataset
from quartermill.revisions.incremental import BEST_YEARS, update_best_years
from quartermill.revisions.latest import (
    FETCH_ORDER,
    POPULATION_KEY,
    select_delivery_columns,
)
from quartermill.sources.documents import with_outcome
from quartermill.sources.tables import repartition_if_oversized
from quartermill.streaming.runner import StreamTarget

OBSERVATIONS = UpsertTable(
    "current_observations",
    "The newest row of each series, year and period.",
    OBSERVATION_KEY,
    RELEASE_ORDER,
    together=("series_id", "year"),
)
POPULATION = UpsertTable(
    "current_population",
    "The newest valid record per nation and year.",
    POPULATION_KEY,
    FETCH_ORDER,
)
QUARANTINED_RESPONSES = Dataset(
    "quarantine_responses",
    "Population responses with an error status or a malformed body.",
)


def upsert_observations(lines: DataFrame, target: StreamTarget) -> list[StreamingQuery]:
    """Clean a stream of raw observation lines and upsert them into `OBSERVATIONS`."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        OBSERVATIONS.upsert(target.warehouse, batch_df)

    observations_df = select_delivery_columns(silver.clean_observations(lines))
    return [target.each_batch(observations_df, OBSERVATIONS.name, process_batch)]


def track_best_years(lines: DataFrame, target: StreamTarget) -> list[StreamingQuery]:
    """Incrementally update `BEST_YEARS` from a stream of raw observation lines."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        update_best_years(target.warehouse, repartition_if_oversized(batch_df))

    quarterly_df = filter_quarterly(silver.clean_observations(lines)).select(
        *OBSERVATION_KEY, "value", *RELEASE_ORDER
    )
    return [target.each_batch(quarterly_df, BEST_YEARS.name, process_batch)]


def upsert_population(
    responses: DataFrame, target: StreamTarget
) -> list[StreamingQuery]:
    """Upsert records into `POPULATION` and append invalid responses to `QUARANTINED_RESPONSES`."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        POPULATION.upsert(target.warehouse, batch_df)

    records_df = silver.clean_population(responses).filter("nation IS NOT NULL")
    return [
        target.each_batch(records_df, POPULATION.name, process_batch),
        target.append(
            with_outcome(responses).filter("outcome != 'saved'"), QUARANTINED_RESPONSES
        ),
    ]
