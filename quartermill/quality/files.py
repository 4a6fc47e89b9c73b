"""Row count reconciliation for ingested files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    shiftright,
    try_subtract,
    when,
)

from quartermill.operators.expectations import is_dropped
from quartermill.plans import silver

ROW_STATUSES = ("dropped", "null_value", "valid")


def reconcile(raw_df: DataFrame) -> DataFrame:
    """Count each file's raw rows by status, along with its missing lines.

    `delivered_rows` is the sum of `replayed_rows` (duplicates from retried loads),
    `dropped_lines`, `null_value_lines` and `valid_lines`. `missing_lines` counts the line numbers
    absent between the file's first and last line.

    Lines are tracked in one bitmap per status, so 64 consecutive lines need only one group.
    """
    row_status = (
        when(is_dropped(silver.OBSERVATIONS.expectations), "dropped")
        .when(silver.VALID_VALUE.violated(), "null_value")
        .otherwise("valid")
    )
    line_mask = expr("shiftleft(1L, int(coalesce(line_no & 63, 0)))")
    distinct_line_counts = [
        bit_count(bit_or(when(col("verdict") == status, line_mask).otherwise(0))).alias(
            status
        )
        for status in ROW_STATUSES
    ]
    total_lines = F.sum(sum(map(col, ROW_STATUSES)))
    return (
        silver.cast_observations(raw_df)
        .select("file_id", "line_no", row_status.alias("verdict"))
        .groupBy("file_id", shiftright("line_no", 6))
        .agg(
            count("*").alias("copies"),
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
            *distinct_line_counts,
        )
        .groupBy("file_id")
        .agg(
            F.sum("copies").alias("delivered_rows"),
            (F.sum("copies") - total_lines).alias("replayed_rows"),
            *(F.sum(status).alias(f"{status}_lines") for status in ROW_STATUSES),
            (try_subtract(F.max("last"), F.min("first")) - (total_lines - 1)).alias(
                "missing_lines"
            ),
        )
    )
