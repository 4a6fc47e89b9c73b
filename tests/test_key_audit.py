"""Test that pivoting counts for common periods does not affect the duplicate key audit."""

import pytest

from quartermill.quality.keys import summarise_duplicate_keys
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize("usual", [(), ("Q01",), ("Q01", "Q02", "Q03")])
def test_uncommon_and_null_keys_are_counted_separately(spark, usual):
    periods = ["Q01"] * 3 + ["Q02", "M13", "M13", "", None, None, None, None]
    rows = [(series_id, period) for series_id in ("A", None) for period in periods]
    observations_df = spark.createDataFrame(rows, "series_id string, period string")
    assert_rows_equal(
        summarise_duplicate_keys(observations_df, ["series_id", "period"], usual),
        [(22, 10, 6, 4)],
    )
