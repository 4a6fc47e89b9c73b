"""Regression tests for physical plans: column pruning, predicate pushdown and shuffle counts."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import expr, rank

from quartermill.operators.joins import filter_by_keys
from quartermill.operators.upsert import UpsertTable
from quartermill.plans import inputs, silver
from quartermill.reports.jobs import (
    best_complete_year,
    heavy_hitter_series,
    population_gap_fill,
)
from quartermill.revisions import history
from tests.comparing import assert_plan_scales, assert_rows_equal, get_physical_plan


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_detects_unscalable_plans(spark):
    df = spark.range(3)
    ranked_df = df.select(rank().over(Window.orderBy("id")))
    for result in (df.join(spark.range(2).toDF("n"), expr("id < n")), ranked_df):
        with pytest.raises(AssertionError):
            assert_plan_scales(result)


def test_cleaning_parses_year_once_and_pushes_down_other_filters(spark, small_dir):
    plan = get_physical_plan(
        inputs.load_observations(spark, small_dir).filter("file_id > 3").select("year")
    )
    assert plan.count("try_cast") == 1 and "GreaterThan(file_id,3)" in plan


def test_heavy_hitter_series_reads_only_key_columns(spark, small_dir):
    read_schemas = set(
        re.findall(
            r"ReadSchema: (\S+)",
            get_physical_plan(heavy_hitter_series(spark, small_dir)),
        )
    )
    assert read_schemas == {"struct<series_id:string,year:string,period:string>"}


def test_inputs_are_cached_only_inside_shared_context(spark, small_dir):
    jobs = (best_complete_year, population_gap_fill)
    with inputs.shared(spark, small_dir):
        assert all(
            "InMemoryTableScan" in get_physical_plan(job(spark, small_dir))
            for job in jobs
        )
    assert not any(
        "InMemoryTableScan" in get_physical_plan(job(spark, small_dir)) for job in jobs
    )


def test_silver_layer_has_no_shuffles(spark, small_dir):
    for table in silver.TABLES:
        assert (
            count_shuffles(inputs.load_silver_candidates(spark, small_dir, table)) == 0
        )


def test_scd2_history_uses_one_shuffle_and_one_sort(spark, small_dir):
    history_df = history.build_scd2_history(inputs.load_observations(spark, small_dir))
    assert (
        count_shuffles(history_df)
        == get_physical_plan(history_df).count("- Sort ")
        == 1
    )


def test_upsert_uses_one_shuffle_and_scans_no_stored_files(
    spark, warehouse, monkeypatch
):
    table = UpsertTable("t", "newest rows", ["key"], ["at"])
    df = spark.range(5000).selectExpr("id % 4000 AS key", "id AS at")
    table.upsert(warehouse, df)

    written_dfs = []
    monkeypatch.setattr(
        warehouse, "replace_partitions", lambda *args, **_: written_dfs.append(args[1])
    )
    table.upsert(warehouse, df)
    assert [
        (count_shuffles(merged_df), merged_df.inputFiles()) for merged_df in written_dfs
    ] == [(1, [])]


def test_filter_by_small_key_set_avoids_shuffle(spark):
    for n_keys in (5, 5000):
        assert (
            count_shuffles(
                filter_by_keys(spark.range(10**12), spark.range(n_keys), "id")
            )
            == 0
        )


@pytest.mark.parametrize("keys", [0, 50, 5000])
def test_small_key_set_is_pushed_down(spark, warehouse, keys):
    stored_df = warehouse.publish("t", spark.range(9000), "numbers")
    result = filter_by_keys(
        stored_df, spark.range(2 * keys).selectExpr("id div 2 AS id"), "id"
    )
    assert ("PushedFilters: [In(id," in get_physical_plan(result)) == (keys == 50)
    assert_rows_equal(result, spark.range(keys))


def test_key_pushdown_limit_grows_with_file_count(spark, warehouse, monkeypatch):
    monkeypatch.setattr("quartermill.operators.joins.MIN_LISTED_KEYS", 2)
    names_df = spark.range(600, numPartitions=12).selectExpr('"it\'s " || id AS name')
    result = filter_by_keys(
        warehouse.publish("t", names_df, "names"), names_df.limit(12), "name"
    )
    assert (
        "PushedFilters: [In(name," in get_physical_plan(result) and result.count() == 12
    )


def test_series_id_filter_is_pushed_down(spark, small_dir):
    assert "StringContains(series_id" in get_physical_plan(
        inputs.load_series_observations(spark, small_dir, "S")
    )
