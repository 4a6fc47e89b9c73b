"""Tables that are updated incrementally from newly landed rows.

Every update is idempotent, so it is safe to rerun after completion or an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from quartermill.functions.numbers import round_for_comparison
from quartermill.operators.appends import GrowingTable
from quartermill.operators.best_year import select_best_year, filter_quarterly
from quartermill.operators.joins import filter_by_keys
from quartermill.operators.quarters import (
    OBSERVATION_KEY,
    QUARTER_COLUMNS,
    RELEASE_ORDER,
    latest_row_agg,
)
from quartermill.operators.upsert import UpsertTable
from quartermill.revisions.latest import select_delivery_columns
from quartermill.sources.warehouse import Warehouse

LOAD_NO = "load_no"

# The latest row is 'updated' if it replaces a row from the initial load. Rows marked 'inserted'
# have the lowest priority in a tie, so a duplicate does not count as an update.
_CHANGE_KIND = """if(
  {newest}.change_kind = 'inserted' AND bool_or(change_kind != 'inserted'),
  'updated',
  {newest}.change_kind
)"""

MERGED_OBSERVATIONS = UpsertTable(
    "merged_observations",
    "The newest row of each figure, marked with what merges have done to it since the first load.",
    OBSERVATION_KEY,
    (*RELEASE_ORDER, "change_kind"),
    {"change_kind": _CHANGE_KIND},
    together=("series_id", "year"),
)
QUARTER_LOADS = GrowingTable(
    "quarter_loads",
    "Per load, series and year, the newest delivery of each quarter. Old loads are folded.",
    LOAD_NO,
    searched_by="series_id",
)
BEST_YEARS = UpsertTable(
    "current_best_year",
    "Each series' best year by its current values, and the update that last computed it.",
    ("series_id",),
    ("update_no",),
)


def merge_observations(warehouse: Warehouse, observations: DataFrame) -> None:
    """Upsert cleaned rows into `MERGED_OBSERVATIONS`.

    Late-arriving data never overwrites a newer release. `change_kind` is 'kept' for rows from the
    initial load, 'updated' once such a row is replaced, and 'inserted' for keys added later.
    """
    change_kind = "inserted" if MERGED_OBSERVATIONS.exists(warehouse) else "kept"
    MERGED_OBSERVATIONS.upsert(
        warehouse,
        select_delivery_columns(observations).withColumn(
            "change_kind", lit(change_kind)
        ),
    )


def update_best_years(warehouse: Warehouse, observations: DataFrame) -> None:
    """Update `BEST_YEARS` from cleaned rows, recomputing only the affected series.

    A revision can lower the best year's total, so all years of an affected series are summed
    again. They are read from `QUARTER_LOADS`, which updates only append to. `BEST_YEARS` records
    the last load it processed, so each update also completes any earlier interrupted update.
    """
    load_no = (QUARTER_LOADS.last_part(warehouse) or 0) + 1
    QUARTER_LOADS.add(warehouse, load_no, _get_latest_quarters(observations))
    loads = QUARTER_LOADS.read(warehouse)
    if metadata := BEST_YEARS.parts.notes(warehouse):
        loads = filter_by_keys(
            loads, loads.filter(col(LOAD_NO) > metadata[LOAD_NO]), "series_id"
        )
    update_no = BEST_YEARS.upsert_count(warehouse) + 1
    best_years = select_best_year(_sum_latest_quarters(_merge_loads(loads))).withColumn(
        "update_no", lit(update_no)
    )
    BEST_YEARS.upsert(warehouse, best_years, load_no=load_no)
    QUARTER_LOADS.fold(warehouse, _merge_loads)


def _get_latest_quarters(observations: DataFrame) -> DataFrame:
    """Return the latest record for each quarter, pivoted to one row per series and year."""
    period = col("period")
    latest_aggs = [
        latest_row_agg(period == code).alias(name)
        for name, code in QUARTER_COLUMNS.items()
    ]
    return filter_quarterly(observations).groupBy("series_id", "year").agg(*latest_aggs)


def _merge_loads(loads: DataFrame) -> DataFrame:
    """Merge `_get_latest_quarters` output across loads, keeping each quarter's latest record."""
    latest_aggs = [F.max(name).alias(name) for name in QUARTER_COLUMNS]
    return loads.groupBy("series_id", "year").agg(*latest_aggs)


def _sum_latest_quarters(latest_quarters: DataFrame) -> DataFrame:
    """Sum the latest values of each year's four quarters. The sum is null if all four are null."""
    values = [col(name)["value"] for name in QUARTER_COLUMNS]
    total = when(coalesce(*values).isNotNull(), sum(map(zeroifnull, values)))
    return latest_quarters.select(
        "series_id", "year", round_for_comparison(total).alias("summed_value")
    )
