"""Tests that jobs with a DuckDB reference query return exactly the same results as that query."""

from pathlib import Path

import pytest

import quartermill
from quartermill.cli import JOBS
from quartermill.crosscheck import build_sql_statement
from tests.comparing import assert_matches_duckdb

SQL_FILE_STEMS = {
    path.stem for path in Path(quartermill.__file__).parent.glob("*/sql/*.sql")
}
SQL_JOBS = [name for name in JOBS if name in SQL_FILE_STEMS]


@pytest.mark.parametrize(
    "name",
    ["observation_history", "stale_on_arrival", "listing_changes", "merge_revisions"],
)
def test_splitting_skewed_groups_does_not_affect_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("quartermill.operators.skew.MAX_GROUP_ROWS", 5)
    assert_matches_duckdb(
        JOBS[name](spark, awkward_dir), build_sql_statement(name), awkward_dir
    )


@pytest.mark.parametrize(
    "name", ["stale_on_arrival", "best_year_as_of", "merge_revisions"]
)
def test_session_time_zone_does_not_affect_results(spark, awkward_dir, name):
    pacific_session = spark.newSession()
    pacific_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert_matches_duckdb(
        JOBS[name](pacific_session, awkward_dir), build_sql_statement(name), awkward_dir
    )


@pytest.mark.parametrize("name", ["series_vs_one_nation"])
def test_rows_are_sorted_by_year_ascending(spark, small_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    years = [row.year for row in JOBS[name](session, small_dir).collect()]
    assert years == sorted(years) and len(set(years)) > 10
