"""Bias of first-release values relative to their latest revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    split,
    struct,
    transform,
    trim,
)

from quartermill.functions.numbers import is_finite, round_for_comparison
from quartermill.operators.best_year import filter_quarterly
from quartermill.operators.quarters import OBSERVATION_KEY, RELEASE_ORDER
from quartermill.operators.registry import get_series_codes

# Footnote code that marks an observation as preliminary.
PRELIMINARY = "P"


def compute_first_release_bias(
    observations: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compare first and latest releases, grouped by unit and the `preliminary` flag.

    Only quarterly observations with finite values in at least two releases are included. A
    revision is the latest value minus the first, so a positive `mean_revision` means that first
    releases underestimate. `sign_changes` counts the observations that flipped from growth to
    decline or vice versa.
    """
    release_struct = struct(*RELEASE_ORDER, "value", "footnote_codes")
    footnote_codes = transform(
        split("first.footnote_codes", ","), lambda code: trim(code)
    )
    series_stats = (
        filter_quarterly(observations)
        .filter(is_finite(col("value")))
        .groupBy(*OBSERVATION_KEY)
        .agg(F.min(release_struct).alias("first"), F.max(release_struct).alias("last"))
        .filter("first.released_at < last.released_at")
        .withColumn("revision", round_for_comparison(expr("last.value - first.value")))
        .withColumn(
            "preliminary", array_contains(footnote_codes, PRELIMINARY).eqNullSafe(True)
        )
        .groupBy("series_id", "preliminary")
        .agg(
            expr("count(*) AS figure_count"),
            expr("count_if(revision != 0) AS revised_count"),
            expr("count_if(sign(first.value) * sign(last.value) < 0) AS sign_changes"),
            expr("sum(revision) AS net"),
            expr("sum(abs(revision)) AS gross"),
        )
    )
    count_cols = ("figure_count", "revised_count", "sign_changes")
    return (
        series_stats.join(get_series_codes(registry, "duration_code"), "series_id")
        .groupBy("duration_code", "preliminary")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            (round_for_comparison(F.sum("net")) / F.sum("figure_count")).alias(
                "mean_revision"
            ),
            (round_for_comparison(F.sum("gross")) / F.sum("figure_count")).alias(
                "mean_abs_revision"
            ),
        )
    )
