"""Tests for repairing raw field values. The corrupted values are synthetic."""

from quartermill.quality import series
from quartermill.quality.repairs import repair
from tests.building import make_grid
from tests.comparing import assert_rows_equal

RAW_OBSERVATIONS_SCHEMA = "series_id string, year string, period string, value string"


def test_repair_fixes_only_unambiguous_values_and_is_idempotent(spark):
    cases = {
        (" S ", "2019", "Q01", "  1.5"): ("S", "2019", "Q01", "1.5", ""),
        ("s\u00a0", "\t2019", "Q01", "-3,5*"): (
            "S",
            "2019",
            "Q01",
            "-3.5",
            "series_id,year,value",
        ),
        ("S", "20l5", "q4\t", "1,234"): ("S", "20l5", "Q04", "1,234", "period"),
        ("S", "FY19", "Q6", "*"): ("S", "FY19", "Q6", "*", ""),
        (None, None, None, None): (None, None, None, None, ""),
    }
    repaired_df = repair(spark.createDataFrame(list(cases), RAW_OBSERVATIONS_SCHEMA))
    assert_rows_equal(repaired_df, cases.values())
    assert_rows_equal(repair(repaired_df), [(*row[:4], "") for row in cases.values()])


def test_flags_only_outliers_explained_by_decimal_shift(spark):
    baseline = [100.0 + i % 3 for i in range(16)]
    values_by_series = {
        "too large": [*baseline[:5], 1020.0, *baseline[6:]],
        "too small": [*baseline[:5], 1.02, *baseline[6:]],
        "just wrong": [*baseline[:5], 400.0, *baseline[6:]],
        "no neighbour": [*baseline[:15], 1000.0],
    }
    result = series.find_decimal_shift_errors(make_grid(spark, values_by_series))
    assert_rows_equal(
        result["series_id", "year", "quarter", "shift", "proposed_value"],
        [("too large", 2001, 2, 1, 102.0), ("too small", 2001, 2, -2, 102.0)],
    )
