"""Tests that file reconciliation counts lines exactly without grouping by individual line."""

import re

import pyarrow.parquet as pq

from quartermill.quality.jobs import file_reconciliation
from tests import awkward
from tests.comparing import assert_rows_equal, get_physical_plan


def test_lines_in_same_group_are_counted_separately(spark, tmp_path):
    timestamps = awkward.observations()[0][7:]
    lines = [("A", "1", n) for n in range(-70, 200) if n != 64] * 2
    lines += [("A", "-", 255), ("A", "-", 255), (None, "1", 256)]
    rows = [
        (series_id, "2020", "Q01", value, "", 1, n, *timestamps)
        for series_id, value, n in lines
    ]
    pq.write_table(
        awkward.make_arrow_table("observations", rows),
        tmp_path / "observations.parquet",
    )
    result = file_reconciliation(spark, str(tmp_path))
    assert not re.search(r"keys=\[file_id#\d+L, line_no", get_physical_plan(result))
    assert_rows_equal(result, [(1, 541, 270, 1, 1, 269, 56)])
