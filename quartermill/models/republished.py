"""Link and splice series that share one history but were republished under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, lead

from quartermill.operators import quarters
from quartermill.operators.components import connected_components
from quartermill.operators.joins import with_group_aggregate
from quartermill.operators.newest import newest_per_key
from quartermill.workspace import truncate_lineage


def find_overlap_links(grid: DataFrame) -> DataFrame:
    """Link series that have the same eight values, not all equal, over two consecutive years.

    Each series is linked only to the smallest id that shares the span (`first_id`), so there is
    at most one link per series and span, however many duplicates exist.
    """
    year_window = Window.partitionBy("series_id").orderBy("year")
    quarter_values = array(*quarters.QUARTER_COLUMNS)
    spans = (
        grid.filter(quarters.is_complete())
        .select(
            "series_id",
            "year",
            lead("year").over(year_window).alias("next_year"),
            concat(quarter_values, lead(quarter_values).over(year_window)).alias(
                "stretch"
            ),
        )
        .filter("next_year - 1 = year AND array_min(stretch) < array_max(stretch)")
        .drop("next_year")
    )
    first_id = F.min("series_id").alias("first_id")
    linked = with_group_aggregate(
        truncate_lineage(spans), ["year", "stretch"], first_id, "series_id", min_rows=2
    )
    return linked.filter("series_id != first_id").select("series_id", "first_id")


def group_linked_series(grid: DataFrame) -> DataFrame:
    """Return each linked series with the smallest id and the size of its connected component."""
    members = connected_components(find_overlap_links(grid), "series_id", "first_id")
    members = members.toDF("series_id", "group_id")
    group_size = count("*").alias("group_size")
    with_size = with_group_aggregate(
        members, ["group_id"], group_size, spread_by="series_id"
    )
    return with_size.select("series_id", "group_id", "group_size")


def splice_histories(grid: DataFrame) -> DataFrame:
    """Build one continuous history per group, taking each quarter from the member that ends last.

    That member is the successor and still receives revisions. `source_count` is the number of
    members that have the quarter, and `sources_agree` is true if their values are equal.
    """
    grid = truncate_lineage(grid)
    members = grid.join(
        group_linked_series(grid).select("series_id", "group_id"), "series_id"
    )
    ends_at = F.max("quarter_index").over(Window.partitionBy("series_id"))
    spliced = newest_per_key(
        quarters.points(members).withColumn("ends_at", ends_at),
        ["group_id", "year", "quarter"],
        ["ends_at", "series_id"],
        count("*").alias("source_count"),
        (F.min("value") == F.max("value")).alias("sources_agree"),
    )
    source_id = col("series_id").alias("source_series_id")
    return spliced.select(
        "group_id",
        "year",
        "quarter",
        "value",
        source_id,
        "source_count",
        "sources_agree",
    )
