"""Test incremental table updates for idempotency, failure recovery and downward revisions."""

from datetime import date, datetime
from unittest.mock import Mock

import pytest

from quartermill.operators.upsert import UpsertTable
from quartermill.revisions import jobs
from quartermill.revisions.incremental import (
    BEST_YEARS,
    MERGED_OBSERVATIONS,
    merge_observations,
    update_best_years,
)
from tests.comparing import assert_rows_equal

SCHEMA = (
    "series_id string, year int, period string, value double, footnote_codes string, "
    "released_at timestamp_ntz, file_id bigint, line_no bigint"
)


def create_release_df(spark, day, *observations):
    rows = [
        (series_id, year, "Q01", value, None, datetime(2024, 1, day), day, line_no)
        for line_no, (series_id, year, value) in enumerate(observations)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_is_idempotent(spark, warehouse):
    initial_df = create_release_df(
        spark, 5, ("kept", 2000, 1.0), ("updated", 2000, 1.0)
    )
    late_arriving_df = create_release_df(
        spark, 1, ("kept", 2000, 9.0), ("inserted", 2000, 2.0)
    )
    newer_df = create_release_df(
        spark, 9, ("updated", 2000, None), ("inserted", 2000, 3.0)
    )
    for batch_df in (
        initial_df,
        late_arriving_df,
        newer_df,
        initial_df.union(newer_df),
    ):
        merge_observations(warehouse, batch_df)
    assert_rows_equal(
        MERGED_OBSERVATIONS.read(warehouse).select("series_id", "value", "change_kind"),
        [
            ("kept", 1.0, "kept"),
            ("updated", None, "updated"),
            ("inserted", 3.0, "inserted"),
        ],
    )


def test_interrupted_update_can_be_retried(spark, warehouse, monkeypatch):
    observations = [("A", 2000, 9.0), ("A", 2001, 5.0), ("B", 2000, 1.0)]
    update_best_years(warehouse, create_release_df(spark, 1, *observations))
    downward_revision_df = create_release_df(spark, 2, ("A", 2000, 2.0))

    def fail_best_years_commit(staged, comment, **metadata):
        if staged.table == BEST_YEARS.parts.name:
            raise ConnectionError
        return type(warehouse).commit(warehouse, staged, comment, **metadata)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "commit", fail_best_years_commit)
        update_best_years(warehouse, downward_revision_df)
    assert_rows_equal(
        BEST_YEARS.read(warehouse), [("A", 2000, 9.0, 1), ("B", 2000, 1.0, 1)]
    )

    update_best_years(warehouse, downward_revision_df)
    assert_rows_equal(
        BEST_YEARS.read(warehouse), [("A", 2001, 5.0, 2), ("B", 2000, 1.0, 1)]
    )


def test_next_update_completes_interrupted_update(spark, warehouse, monkeypatch):
    update_best_years(
        warehouse, create_release_df(spark, 1, ("A", 2000, 9.0), ("B", 2000, 1.0))
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(UpsertTable, "upsert", Mock(side_effect=ConnectionError))
        update_best_years(warehouse, create_release_df(spark, 2, ("A", 2000, None)))

    update_best_years(warehouse, create_release_df(spark, 3, ("C", 2000, 4.0)))
    expected = [("A", 2000, None, 2), ("B", 2000, 1.0, 1), ("C", 2000, 4.0, 2)]
    assert_rows_equal(BEST_YEARS.read(warehouse), expected)


def test_existing_table_merges_only_rows_landed_since_cutoff(
    spark, warehouse, awkward_dir
):
    merge_observations(warehouse, create_release_df(spark, 1, ("stored", 2000, 1.0)))
    merged_df = jobs.merge_revisions(
        spark, awkward_dir, warehouse, since=date(2100, 1, 1)
    )
    assert_rows_equal(
        merged_df.select("series_id", "change_kind"), [("stored", "kept")]
    )
