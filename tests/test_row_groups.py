"""Tests that row groups too large for one task are repartitioned before sorting or grouping."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from quartermill.models import jobs as models
from quartermill.quality import jobs as quality
from quartermill.reports import jobs as reports
from quartermill.revisions import jobs as revisions
from quartermill.sources import tables
from tests import awkward
from tests.comparing import assert_rows_equal, get_physical_plan

TASK_ROWS = 100


def shrink_tasks(monkeypatch):
    for name, value in {
        "TASK_ROWS": TASK_ROWS,
        "STRETCH_LINES": 4,
        "UNCOUNTED_BYTES": 0,
    }.items():
        monkeypatch.setattr(tables, name, value, raising=False)


def write_duplicate_row_group(table_dir):
    """Write one Parquet file with a single row group whose rows all share an observation key."""
    timestamps = awkward.observations()[0][7:]
    rows = [
        ("A", "2020", "Q01", str(n), "", 1, n, *timestamps)
        for n in range(10 * TASK_ROWS)
    ]
    table_dir.mkdir()
    pq.write_table(
        awkward.make_arrow_table("observations", rows), table_dir / "0.parquet"
    )


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_oversized_row_group_is_repartitioned(spark, tmp_path, monkeypatch):
    shrink_tasks(monkeypatch)
    write_duplicate_row_group(tmp_path / "observations.parquet")
    df = tables.read_table(spark, str(tmp_path), "observations")
    assert get_max_partition_rows(df) <= 2 * TASK_ROWS
    assert_rows_equal(df.select("line_no"), list(zip(range(10 * TASK_ROWS))))
    assert "EqualTo(year,2020)" in get_physical_plan(df.filter("year = '2020'"))


@pytest.mark.parametrize("n_lines", [0, 4 * TASK_ROWS])
def test_small_partitions_are_not_shuffled(spark, monkeypatch, n_lines):
    shrink_tasks(monkeypatch)
    df = spark.range(0, n_lines, 1, 4).selectExpr("1L AS file_id", "id AS line_no")
    assert tables.repartition_if_oversized(df) is df


@pytest.mark.parametrize(
    "job",
    [
        reports.best_complete_year,
        reports.best_year_by_sector,
        quality.coverage_vs_registry,
        models.forecast_quarters,
        models.impute_missing_values,
        revisions.incremental_best_year,
        quality.missing_quarter_runs,
        reports.quarterly_changes,
        reports.rebase_levels,
        models.republished_series_groups,
        models.seasonal_adjustment,
        models.series_trend,
    ],
)
def test_job_repartitions_before_grouping_by_series_and_year(
    spark, small_dir, monkeypatch, job
):
    class GroupByReached(Exception):
        pass

    def intercept_group_by(df, *keys):
        if [key for key in keys if isinstance(key, str)] == ["series_id", "year"]:
            raise GroupByReached(get_physical_plan(df))
        return original_group_by(df, *keys)

    shrink_tasks(monkeypatch)
    original_group_by = type(spark.range(0)).groupBy
    monkeypatch.setattr(type(spark.range(0)), "groupBy", intercept_group_by)
    with pytest.raises(
        GroupByReached, match=re.escape("Exchange hashpartitioning(file_id")
    ):
        job(spark, small_dir)
