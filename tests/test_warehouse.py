"""Tests for publishing, replacing and upserting named tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, lit
from quartermill.sources.landing import normalise_path
from quartermill.sources.warehouse import RETAINED_VERSIONS, Warehouse
from tests.comparing import assert_rows_equal


def test_publishing_replaces_rows_schema_and_comment(spark, warehouse):
    warehouse.publish("t", spark.range(5), "first")
    warehouse.publish("t", spark.range(2), "first")
    assert_rows_equal(spark.table(warehouse.qualified("t")), [(0,), (1,)])

    warehouse.publish("t", spark.sql("SELECT 'x' AS `a name`"), "it's the second")
    assert_rows_equal(warehouse.sql("SELECT `a name` FROM t"), [("x",)])
    assert (
        spark.catalog.getTable(warehouse.qualified("t")).description
        == "it's the second"
    )
    assert spark.catalog.currentDatabase() == "default"


def test_table_can_be_rebuilt_from_itself(spark, warehouse):
    original_df = warehouse.publish("t", spark.range(2), "numbers")
    assert_rows_equal(
        warehouse.publish("t", original_df.selectExpr("id + 5 AS id"), "numbers"),
        [(5,), (6,)],
    )
    assert_rows_equal(original_df, [(0,), (1,)])


def test_failed_and_uncommitted_writes_are_not_visible(spark, warehouse):
    warehouse.publish("t", spark.range(2), "numbers")
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(Exception, match="is not true"):
        warehouse.publish("t", failing_df, "numbers")
    warehouse.stage("t", spark.range(7))
    warehouse.stage("never_committed", spark.range(7))

    assert_rows_equal(warehouse.read("t"), [(0,), (1,)])
    assert warehouse.tables() == ["t"]
    assert len(warehouse.unused_folders("t")) == 2
    with pytest.raises(LookupError):
        warehouse.read("never_committed")


def test_tables_persist_independently_of_catalog(spark, tmp_path):
    root = str(tmp_path / "a folder's name")
    original_warehouse = Warehouse(spark, root, "first_catalog")
    original_warehouse.publish("plain", spark.range(2), "numbers")
    for part in (1, 2, 1):
        df = spark.range(part).withColumn("part", lit(part))
        original_warehouse.replace_partitions("parts", df, "part", "numbers in parts")

    reopened_warehouse = Warehouse(spark, root, "spark_catalog.second_catalog")
    assert_rows_equal(reopened_warehouse.sql("SELECT * FROM plain"), [(0,), (1,)])
    assert_rows_equal(reopened_warehouse.read("parts"), [(0, 1), (0, 2), (1, 2)])


def test_cleanup_deletes_only_expired_folders_written_by_same_instance(
    spark, warehouse
):
    def write_partition(target, part):
        df = spark.range(1).withColumn("part", lit(part))
        target.replace_partitions("t", df, "part", "numbers in parts")
        return Path(
            normalise_path(target.root.path),
            target.current("t").partitions[f"part={part}"],
        )

    previous_run_dir = write_partition(
        Warehouse(spark, warehouse.root.path, warehouse.schema), 1
    )
    active_dir = write_partition(warehouse, 2)
    version_dirs = [write_partition(warehouse, 1) for _ in range(RETAINED_VERSIONS + 2)]

    assert [folder.exists() for folder in version_dirs] == [False] + [True] * (
        RETAINED_VERSIONS + 1
    )
    assert previous_run_dir.exists() and active_dir.exists()
    assert_rows_equal(warehouse.read("t"), [(0, 1), (0, 2)])


@pytest.mark.parametrize("external", [False, True])
def test_publish_rejects_table_created_outside_library(
    spark, warehouse, tmp_path, external
):
    write_options = {"path": str(tmp_path / "theirs")} if external else {}
    spark.range(3).write.saveAsTable(warehouse.qualified("theirs"), **write_options)
    with pytest.raises(ValueError, match="not published by this library"):
        warehouse.publish("theirs", spark.range(1), "numbers")
    assert spark.table(warehouse.qualified("theirs")).count() == 3
