"""Test the business rules of the gold-layer queries."""

import math

import pytest

from quartermill.plans import footnotes, silver
from tests.comparing import assert_rows_equal

OBSERVATIONS_SCHEMA = "series_id string, year int, period string, value double"
POPULATION_SCHEMA = "year int, nation string, population bigint"


def test_temp_view_does_not_shadow_published_table(spark, warehouse):
    schema = "series_id string, year int, footnote_codes string"
    observations_df = spark.createDataFrame([("S", 2000, "R, R,P")], schema)
    warehouse.publish(silver.OBSERVATIONS.name, observations_df, "values")
    observations_df.limit(0).createTempView(silver.OBSERVATIONS.name)
    try:
        assert_rows_equal(
            footnotes.count_footnote_usage(warehouse),
            [(2000, "P", 1, 1), (2000, "R", 1, 1)],
        )
    finally:
        spark.catalog.dropTempView(silver.OBSERVATIONS.name)
