"""Streaming ingestion: parse, validate, deduplicate or enrich lines and append them to tables.

Each function takes a streaming DataFrame of raw rows and returns the queries it started.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quartermill.operators.appends import GrowingTable
from quartermill.operators.best_year import filter_quarterly
from quartermill.operators.joins import Lookup, filter_by_keys
from quartermill.plans import silver
from quartermill.plans.dataset import Dataset
from quartermill.plans.gold import UNKNOWN_SERIES
from quartermill.quality.quarantine import get_dropped_observations
from quartermill.sources.tables import OBSERVATION_CELLS
from quartermill.sourcing.downloads import observation_lines
from quartermill.streaming.runner import BATCH_ID, StreamTarget
from quartermill.workspace import run_concurrently

LINE_KEY = ("file_id", "line_no")
STRETCH_LINES = 128

DOWNLOADED_LINES = Dataset(
    "downloaded_lines", "The lines of the values files, as downloaded."
)
VALID_LINES = Dataset(
    "streamed_observations", "Typed values, appended as their files arrive."
)
DROPPED_LINES = Dataset(
    "streamed_quarantine",
    "Arriving lines that validation dropped, untouched, with the reasons.",
)
DISTINCT_LINES = GrowingTable(
    "distinct_lines",
    "Every delivered line of the values files, once.",
    BATCH_ID,
    "file_id",
)
LABELLED = GrowingTable(
    "labelled_observations",
    "Quarterly values with their label and national population.",
    BATCH_ID,
)


def split_downloads(downloads: DataFrame, target: StreamTarget) -> list[StreamingQuery]:
    """Split each downloaded values file into lines and append them to `DOWNLOADED_LINES`.

    The rows are raw observations, so the table's directory can be the source of the other streams.
    """
    return [target.append(observation_lines(downloads), DOWNLOADED_LINES)]


def load_silver(lines: DataFrame, target: StreamTarget) -> list[StreamingQuery]:
    """Append valid lines to `VALID_LINES` as typed rows; quarantine the rest in `DROPPED_LINES`."""
    valid_df = silver.clean_observations(lines).select(*LINE_KEY, *OBSERVATION_CELLS)
    return [
        target.append(valid_df, VALID_LINES),
        target.append(get_dropped_observations(lines), DROPPED_LINES),
    ]


def drop_replays(lines: DataFrame, target: StreamTarget) -> list[StreamingQuery]:
    """Append deduplicated lines to `DISTINCT_LINES`, no matter how late duplicates arrive.

    The table itself serves as the deduplication state. Only stored lines with a `file_id` in the
    batch are checked, so replaying one old file does not pull in every later file. Lines are
    shuffled in small per-file chunks, which compress well regardless of the partition count.
    """
    warehouse = target.warehouse

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        chunk_id = expr(f"line_no div {STRETCH_LINES} AS stretch")
        line_struct = struct("line_no", *batch_df.drop(*LINE_KEY).columns)
        chunks_df = batch_df.groupBy("file_id", chunk_id).agg(
            collect_set(line_struct).alias("lines")
        )
        new_lines = col("lines")
        if DISTINCT_LINES.last_part(warehouse) is not None:
            seen_df = filter_by_keys(
                DISTINCT_LINES.read(warehouse), batch_df, "file_id"
            )
            seen_df = seen_df.groupBy("file_id", chunk_id).agg(
                collect_set("line_no").alias("seen")
            )
            chunks_df = chunks_df.join(seen_df, ["file_id", "stretch"], "left")
            new_lines = F.filter(
                new_lines, lambda line: ~array_contains("seen", line["line_no"])
            )
            new_lines = when(isnull("seen"), col("lines")).otherwise(new_lines)
        DISTINCT_LINES.add(
            warehouse, batch_id, chunks_df.select("file_id", inline(new_lines))
        )
        DISTINCT_LINES.fold(warehouse)

    return [target.each_batch(lines, DISTINCT_LINES.name, process_batch)]


def label_observations(
    lines: DataFrame,
    target: StreamTarget,
    series_df: DataFrame,
    population_df: DataFrame,
) -> list[StreamingQuery]:
    """Enrich quarterly values and append them to `LABELLED` without dropping or duplicating any.

    `series_df` is the silver series table and `population_df` is one nation's population per year.
    Both are read once, when the stream starts. If a series has several labels, the minimum is used.
    """
    labels_df = series_df.groupBy("series_id").agg(
        F.min("series_label").alias("series_label")
    )
    lookup_builders = [
        partial(Lookup, labels_df, "series_id"),
        partial(Lookup, population_df, "year"),
    ]
    label_lookup, population_lookup = run_concurrently(
        lines.sparkSession, lookup_builders
    )
    columns = [*LINE_KEY, "series_id", "year", "period", "value"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = population_lookup.attach_to(
            label_lookup.attach_to(batch_df, "left"), "left"
        )
        label = coalesce("series_label", lit(UNKNOWN_SERIES)).alias("series_label")
        LABELLED.add(
            target.warehouse,
            batch_id,
            enriched_df.select(*columns, label, "population"),
        )
        LABELLED.fold(target.warehouse)

    quarterly_df = filter_quarterly(silver.clean_observations(lines)).select(*columns)
    return [target.each_batch(quarterly_df, LABELLED.name, process_batch)]
