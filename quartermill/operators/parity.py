"""Parity checks that compare two versions of a result as multisets, in both directions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from quartermill.functions.numbers import is_finite
from quartermill.operators.ordered import OrderedGroups
from quartermill.workspace import truncate_lineage

RELATIVE_TOLERANCE = 1e-9
_COUNT_COLUMNS = ("in_primary", "in_twin")


def count_row_occurrences(
    primary: DataFrame, secondary: DataFrame, tolerance: float = RELATIVE_TOLERANCE
) -> DataFrame:
    """Count each distinct row's occurrences in `primary` (`in_primary`) and `secondary` (`in_twin`).

    Only the columns of `primary` are compared. Null equals null and NaN equals NaN. Among
    otherwise equal rows, floats match if they are linked by a chain of values, each within the
    relative `tolerance` of the next. This requires a sort, skipped when all rows match exactly.
    """
    columns = primary.columns

    def tag_source(df: DataFrame, count_col: str) -> DataFrame:
        return df.select(
            *columns,
            *(lit(int(name == count_col)).alias(name) for name in _COUNT_COLUMNS),
        )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*columns).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )

    counts_df = sum_counts(
        tag_source(primary, "in_primary").union(tag_source(secondary, "in_twin"))
    )
    float_cols = [
        name for name, dtype in primary.dtypes if dtype in ("double", "float")
    ]
    if (
        not float_cols
        or not tolerance
        or counts_df.filter("in_primary != in_twin").isEmpty()
    ):
        return counts_df

    group_cols = [name for name in columns if name not in float_cols]
    for name in float_cols:
        counts_df = _merge_close_values(
            truncate_lineage(counts_df), group_cols, name, tolerance
        )
        group_cols = [*group_cols, name]
    return sum_counts(counts_df)


def _merge_close_values(
    df: DataFrame, keys: list[str], column: str, tolerance: float
) -> DataFrame:
    """Replace each run of approximately equal values with its minimum, within each key group."""
    groups = OrderedGroups(
        keys, [column, *(c for c in df.columns if c not in (*keys, column))]
    )
    value = col(column)
    prev_value = col("value_below")
    gap = value - prev_value
    is_close = is_finite(gap) & (
        gap <= tolerance * greatest(F.abs(value), F.abs(prev_value))
    )
    starts_run = ~coalesce(is_close, lit(False))

    def mark_runs(part_df: DataFrame) -> DataFrame:
        part_df = groups.before(part_df, "value_below", F.max, value)
        return groups.before(part_df, "run_start", F.max, when(starts_run, value))

    run_min = when(starts_run, value).otherwise(col("run_start"))
    return groups.walk(df, mark_runs).withColumn(column, run_min).select(*df.columns)


def find_mismatches(
    primary: DataFrame, secondary: DataFrame, tolerance: float = RELATIVE_TOLERANCE
) -> DataFrame:
    """Return the rows from `count_row_occurrences` whose counts differ between the two inputs."""
    return count_row_occurrences(primary, secondary, tolerance).filter(
        "in_primary != in_twin"
    )


def summarise_parity(
    primary: DataFrame, secondary: DataFrame, tolerance: float = RELATIVE_TOLERANCE
) -> DataFrame:
    """Return a single-row summary of the comparison.

    It counts each side's total and unmatched rows, and the distinct rows missing from `secondary`.
    """
    exact_summary = _summarise_counts(
        count_row_occurrences(primary, secondary, tolerance=0)
    ).toArrow()
    if (
        exact_summary["only_primary"][0].as_py()
        == exact_summary["only_twin"][0].as_py()
        == 0
    ):
        return primary.sparkSession.createDataFrame(exact_summary)
    return _summarise_counts(count_row_occurrences(primary, secondary, tolerance))


def _summarise_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr(
        "coalesce(sum(in_primary), 0) AS primary_rows",
        "coalesce(sum(in_twin), 0) AS twin_rows",
        "count_if(in_twin = 0) AS missing_distinct",
        "coalesce(sum(greatest(in_primary - in_twin, 0)), 0) AS only_primary",
        "coalesce(sum(greatest(in_twin - in_primary, 0)), 0) AS only_twin",
    )
