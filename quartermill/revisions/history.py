"""SCD Type 2 history, revision summaries and staleness metrics for late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, lit, struct

from quartermill.functions.numbers import is_finite, round_for_comparison
from quartermill.operators.newest import newest_per_key
from quartermill.operators.ordered import OrderedGroups
from quartermill.operators.quarters import OBSERVATION_KEY, RELEASE_ORDER
from quartermill.plans.dataset import Dataset

HISTORY = Dataset(
    "observation_history",
    "Every version of every figure, with the time in which it was current.",
)
POPULATION_HISTORY = Dataset(
    "population_history",
    "Every count given for a nation and year, with the time it was current.",
)


def build_scd2_history(
    records: DataFrame,
    keys: Sequence[str] = OBSERVATION_KEY,
    order: Sequence[str] = RELEASE_ORDER,
    value_col: str = "value",
) -> DataFrame:
    """Build an SCD Type 2 history of `value_col` per key, with `valid_from` and `valid_to`.

    The first column of `order` is the release timestamp, and only the last row per key and
    release is used. A release that leaves the value unchanged does not create a new version.
    The current version has a null `valid_to`.
    """
    groups = OrderedGroups(keys, order)
    time_col = order[0]

    def find_version_starts(df: DataFrame) -> DataFrame:
        releases = groups.following(df, "next").filter(
            f"next.{time_col} IS DISTINCT FROM {time_col}"
        )
        releases = groups.previous(releases, "prior", value_col)
        changes = releases.filter(
            f"prior IS NULL OR {value_col} IS DISTINCT FROM prior.{value_col}"
        )
        changes = groups.before(changes, "earlier_versions", F.sum, lit(1))
        return groups.following(changes, "next")

    deduplicate_releases = partial(
        newest_per_key, keys=[*keys, time_col], order=order[1:]
    )
    projected = records.select(*keys, *order, value_col)
    return groups.walk(
        projected, find_version_starts, thinned=deduplicate_releases
    ).selectExpr(
        *keys,
        "int(coalesce(earlier_versions, 0) + 1) AS version_no",
        value_col,
        f"{time_col} AS valid_from",
        f"next.{time_col} AS valid_to",
    )


def summarise_revisions(observations: DataFrame) -> DataFrame:
    """Summarise, per series, the change from each observation's first to last finite value."""
    release_struct = struct(*RELEASE_ORDER, "value")
    revision = round_for_comparison(
        F.max(release_struct)["value"] - F.min(release_struct)["value"]
    )
    abs_revision = expr("abs(nullif(revision, 0))")
    return (
        observations.filter(is_finite(col("value")))
        .groupBy(*OBSERVATION_KEY)
        .agg(revision.alias("revision"))
        .groupBy("series_id")
        .agg(
            count("*").alias("figure_count"),
            count(abs_revision).alias("revised_count"),
            round_for_comparison(F.sum("revision")).alias("net_revision"),
            avg(abs_revision).alias("mean_abs_revision"),
            F.max(abs_revision).alias("max_abs_revision"),
        )
    )


def compute_staleness(observations: DataFrame) -> DataFrame:
    """Compute each file's arrival delay and how many of its lines were already superseded.

    An observation's lines are ordered by release time, then by arrival time. A following line
    that landed earlier must therefore belong to a later release, so a running minimum replaces
    a pairwise comparison.
    """
    order = ("released_at", "landed_at", "file_id", "line_no")
    groups = OrderedGroups(OBSERVATION_KEY, order)
    sort_key = struct(*order)

    def annotate_and_deduplicate(df: DataFrame) -> DataFrame:
        df = groups.after(df, "overtaken_at", F.min, col("landed_at"))
        df = groups.after(df, "next_line", F.min, sort_key)
        return df.filter(~sort_key.eqNullSafe(col("next_line")))

    projected = observations.select(*OBSERVATION_KEY, *order)
    delay_seconds = expr("max(landed_at - released_at)").cast("decimal(26, 6)")
    return (
        groups.walk(
            projected, annotate_and_deduplicate, thinned=lambda df: df.distinct()
        )
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            expr("count_if(overtaken_at < landed_at) AS stale_lines"),
            floor(delay_seconds / 3600).cast("bigint").alias("delay_hours"),
        )
    )
