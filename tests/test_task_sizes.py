"""Tests that task count, rather than task size, grows with the number of observations."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from quartermill.models import jobs as models
from quartermill.operators.upsert import UpsertTable
from quartermill.quality import jobs as quality
from quartermill.reports import jobs as reports
from quartermill.revisions import incremental
from quartermill.revisions import jobs as revisions
from quartermill.sources.tables import read_table
from quartermill.sources.warehouse import Warehouse
from quartermill.streaming import current
from tests import awkward
from tests.comparing import assert_rows_equal, get_physical_plan

NUM_FILES = 16


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.fixture
def backlog(tmp_path, monkeypatch):
    """Create an observations folder in which each file is the size of one input split."""
    folder = tmp_path / "observations.parquet"
    folder.mkdir()
    observations = awkward.make_arrow_table("observations", awkward.observations())
    for i in range(NUM_FILES):
        pq.write_table(observations, folder / f"{i}.parquet")
    monkeypatch.setattr(
        "quartermill.session.SPLIT_BYTES", (folder / "0.parquet").stat().st_size
    )
    return folder


def get_shuffle_partition_counts(df):
    return {
        int(n)
        for n in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), ", get_physical_plan(df)
        )
    }


@pytest.mark.parametrize("copies", [2, 200_000])
def test_upsert_colocates_rows_unless_key_is_skewed(spark, warehouse, copies):
    table = UpsertTable(
        "t", "newest rows", ["year", "period"], ["at"], together=["year"]
    )
    df = spark.range(copies).selectExpr(
        "int(id div 1000000) AS year", "id % 2 period", "id at"
    )
    year_partitioning = re.search(
        r"hashpartitioning\(year#\d+, \d+\)", get_physical_plan(table._reduced(df))
    )
    assert bool(year_partitioning) == (copies == 2)
    table.upsert(warehouse, df)
    assert_rows_equal(table.read(warehouse), [(0, 0, copies - 2), (0, 1, copies - 1)])
    assert "EqualTo(year,0)" in get_physical_plan(
        table.read(warehouse).filter("year = 0")
    )


def test_shuffle_partitions_scale_with_stored_table_size(
    spark, session, warehouse, backlog
):
    writer_warehouse = Warehouse(session, warehouse.root.path, warehouse.schema)
    merged_df = revisions.merge_revisions(
        session, str(backlog.parent), writer_warehouse
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("quartermill.session.SPLIT_BYTES", 1)
        patch.setattr("quartermill.session.MAX_TASKS", 20)
        reader_warehouse = Warehouse(
            spark.newSession(), warehouse.root.path, warehouse.schema
        )
        stored_df = incremental.MERGED_OBSERVATIONS.read(reader_warehouse)
    assert get_shuffle_partition_counts(stored_df) == {20}
    assert_rows_equal(stored_df.drop("line_no"), merged_df)


def test_scan_partitions_respect_split_size(session, backlog):
    observations_df = read_table(session, str(backlog.parent), "observations")
    partition_sizes_df = (
        observations_df.groupBy(spark_partition_id()).count().select("count")
    )
    assert_rows_equal(partition_sizes_df, [(len(awkward.observations()),)] * NUM_FILES)


def test_session_config_for_smaller_partitions_is_preserved(session, backlog):
    user_conf = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.shuffle.partitions": "50",
    }
    for setting in user_conf.items():
        session.conf.set(*setting)
    observations_df = read_table(session, str(backlog.parent), "observations")
    assert {key: session.conf.get(key) for key in user_conf} == user_conf
    assert get_shuffle_partition_counts(observations_df.distinct()) == {50}


@pytest.mark.parametrize(
    "job",
    [
        revisions.merge_revisions,
        quality.duplicate_key_audit,
        quality.file_reconciliation,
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
def test_shuffle_partitions_scale_with_job_input(
    session, backlog, awkward_dir, monkeypatch, job
):
    for table_path in Path(awkward_dir).glob("*.parquet"):
        if table_path.name != backlog.name:
            backlog.with_name(table_path.name).symlink_to(table_path)
    partition_counts = set()
    original_checkpoint = type(session.range(0)).checkpoint

    def checkpoint_spy(df):
        partition_counts.update(get_shuffle_partition_counts(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(session.range(0)), "checkpoint", checkpoint_spy)
    partition_counts.update(
        get_shuffle_partition_counts(job(session, str(backlog.parent)))
    )
    assert partition_counts == {NUM_FILES}
