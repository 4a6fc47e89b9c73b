"""Tests comparing the generic operators with brute-force implementations."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand

from quartermill.operators import components, expectations, joins, parity
from quartermill.operators.expectations import Expectation
from tests.comparing import assert_rows_equal

EXPECTATIONS = [
    Expectation("positive", "n > 0"),
    Expectation("named", "name != ''"),
    Expectation("small", "n < 10", on_violation="warn"),
]


def test_expectations_drop_warn_and_count(spark):
    rows = [(1, "a"), (50, "b"), (None, "c"), (-1, None)]
    df = spark.createDataFrame(rows, "n int, name string")
    assert_rows_equal(expectations.enforce(df, EXPECTATIONS), rows[:2])
    assert_rows_equal(expectations.enforce(df, EXPECTATIONS[2:]), rows)
    assert_rows_equal(
        expectations.get_rejected_rows(df, EXPECTATIONS),
        [(None, "c", "positive"), (-1, None, "positive,named")],
    )
    assert_rows_equal(
        expectations.build_report(df, EXPECTATIONS),
        [("positive", "drop", 2, 2), ("named", "drop", 3, 1), ("small", "warn", 2, 2)],
    )


def test_expectation_rejects_unknown_action():
    with pytest.raises(ValueError):
        Expectation("x", "true", on_violation="ignore")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_broadcast_and_salted_lookups_match_plain_join(spark, how, limit):
    fact_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 2500, 1)) AS key", "id % 2 AS x"
    )
    lookup_df = spark.range(2000).selectExpr("nullif(id % 1500, 3) AS key", "id AS y")
    lookup = joins.Lookup(lookup_df, "key", max_broadcast_bytes=limit)
    assert lookup.is_small == bool(limit)
    assert_rows_equal(
        lookup.attach_to(fact_df, how), fact_df.join(lookup_df, "key", how)
    )


def test_group_aggregate_is_added_to_every_row_in_group(spark):
    df = spark.range(300).selectExpr("if(id < 100, 0, id) AS key", "id")
    result = joins.with_group_aggregate(
        df, ["key"], F.max("id").alias("top"), "id", min_rows=2
    )
    assert_rows_equal(result, [(0, i, 99) for i in range(100)])


def test_rows_are_repeated_across_chunks(spark):
    chunk_size = joins.COPIES_PER_CHUNK
    counts = [1, chunk_size - 1, chunk_size, chunk_size + 1, 3 * chunk_size]
    df = spark.createDataFrame([(count,) for count in counts], "n bigint")
    assert_rows_equal(
        joins.repeat_rows(df, col("n")).groupBy("n").count(), zip(counts, counts)
    )


PRIMARY_ROWS = [
    ("a", 1.0, 5.0),
    ("a", 1.0, 5.0),
    ("a", 2.0, 5.0),
    (None, math.nan, None),
]


@pytest.mark.parametrize(
    ("twin", "expected"),
    [
        (PRIMARY_ROWS, (0, 0, 0)),
        (
            [("a", 1 + 1e-12, 5 - 1e-12), ("a", 1 - 1e-12, 5.0), *PRIMARY_ROWS[2:]],
            (0, 0, 0),
        ),
        ([*PRIMARY_ROWS[:2], ("a", 2 + 1e-8, 5.0), PRIMARY_ROWS[3]], (1, 1, 1)),
        ([*PRIMARY_ROWS[:3], (None, math.inf, None)], (1, 1, 1)),
        (PRIMARY_ROWS[1:], (0, 1, 0)),
        (PRIMARY_ROWS[2:], (1, 2, 0)),
        (PRIMARY_ROWS + PRIMARY_ROWS[3:], (0, 0, 1)),
        ([], (3, 4, 0)),
    ],
    ids=[
        "same",
        "noise",
        "changed",
        "not-nan",
        "repeat-lost",
        "missing",
        "doubled",
        "empty",
    ],
)
def test_parity_measures_each_kind_of_difference(spark, twin, expected):
    schema = "key string, x double, y double"
    other_df = spark.createDataFrame(twin, schema).withColumn("ignored", rand())
    result = parity.summarise_parity(
        spark.createDataFrame(PRIMARY_ROWS, schema), other_df
    )
    assert_rows_equal(result, [(len(PRIMARY_ROWS), len(twin), *expected)])


def test_parity_lists_mismatched_rows(spark):
    assert_rows_equal(
        parity.find_mismatches(spark.range(3), spark.range(1, 4)),
        [(0, 1, 0), (3, 0, 1)],
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 700)),
        (1000, 1000),
    ]
    edges_df = session.createDataFrame(edges, "a int, b int")
    result = components.connected_components(edges_df, "a", "b")
    expected = [(node, 0) for node in chain] + [
        (node, 500) for node in [*range(500, 700), 900]
    ]
    assert_rows_equal(result, expected)
