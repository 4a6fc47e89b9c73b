"""Quarantine tables that retain rows dropped by validation for tracing and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from quartermill.operators.expectations import get_rejected_rows
from quartermill.plans import silver
from quartermill.plans.dataset import Dataset
from quartermill.sources.tables import OBSERVATION_CELLS

OBSERVATIONS = Dataset(
    "quarantine_observations",
    "Dropped lines of the values files, untouched, with the reasons.",
)
POPULATION = Dataset(
    "quarantine_population",
    "Dropped population records, with their response and the reasons.",
)


def get_dropped_observations(raw_df: DataFrame) -> DataFrame:
    """Return the rows dropped from the silver table, with their raw values and `broken_rules`."""
    typed_df = silver.cast_observations(
        raw_df.withColumn("delivered", struct(*OBSERVATION_CELLS))
    )
    dropped_df = get_rejected_rows(typed_df, silver.OBSERVATIONS.expectations)
    return dropped_df.select("file_id", "line_no", "delivered.*", "broken_rules")


def get_dropped_population(responses_df: DataFrame) -> DataFrame:
    """Return the typed records from accepted responses that fail silver validation."""
    dropped_df = get_rejected_rows(
        silver.parse_responses(responses_df), silver.POPULATION.expectations
    )
    return dropped_df.drop("fetched_at")
