"""Low-cost summary statistics over all ingested rows, for monitoring the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from quartermill.functions.numbers import is_finite
from quartermill.operators.best_year import filter_quarterly
from quartermill.operators.joins import Lookup
from quartermill.operators.quarters import OBSERVATION_KEY
from quartermill.operators.registry import get_series_codes

# 2**14 HyperLogLog registers give a standard error of 0.8 percent and use 16 kB.
SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def estimate_distinct_counts(observations_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series and observation keys, per year and in total.

    The grand total row has a null year. It merges the yearly HyperLogLog sketches, so the input
    is read only once.
    """
    sketch_inputs = {
        "series_estimate": col("series_id"),
        "figure_estimate": xxhash64(*OBSERVATION_KEY),
    }
    yearly_df = observations_df.groupBy("year").agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(expr, SKETCH_BITS).alias(name)
            for name, expr in sketch_inputs.items()
        ),
    )
    total_df = yearly_df.select(
        lit(None),
        coalesce(F.sum("row_count"), lit(0)),
        *(hll_union_agg(name) for name in sketch_inputs),
    )
    return yearly_df.union(total_df).withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_inputs}
    )


def estimate_value_quantiles(
    observations_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Estimate quantiles of all ingested finite quarterly values per unit and year."""
    quarterly_df = filter_quarterly(observations_df).filter(is_finite(col("value")))
    unit_lookup = Lookup(get_series_codes(registry_df, "duration_code"), "series_id")
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        unit_lookup.attach_to(quarterly_df)
        .groupBy("duration_code", "year")
        .agg(
            count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(observations_df: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find the series that account for at least `min_percent` percent of all rows.

    The counts are exact. Each file contains few series, so partial aggregation shuffles less data
    than one frequent-items sketch per task would, and avoids a single-task merge.
    """
    counts_df = observations_df.groupBy("series_id").agg(
        count("*").alias("row_estimate")
    )
    total_rows = counts_df.agg(F.sum("row_estimate")).scalar()
    return counts_df.withColumn("total_rows", total_rows).filter(
        col("row_estimate") * 100 >= col("total_rows") * min_percent
    )
