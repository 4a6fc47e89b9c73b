"""Tests comparing the monitoring summaries with exact counts."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from quartermill.reports import jobs, load
from tests.building import run_reference_query
from tests.comparing import assert_rows_equal


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    keys_by_year = defaultdict(list, {None: []})
    for row in run_reference_query("clean_observations", data_dir):
        keys_by_year[row[1]].append(row[:3])
        keys_by_year[None].append(row[:3])
    result = jobs.approx_series_counts(spark, data_dir).collect()

    assert Counter(row.year for row in result) == Counter(list(keys_by_year))
    for row in result:
        keys = keys_by_year[row.year]
        assert row.row_count == len(keys)
        assert row.series_estimate == pytest.approx(
            len({key[0] for key in keys}), rel=0.05, abs=2
        )
        assert row.figure_estimate == pytest.approx(len(set(keys)), rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    units = defaultdict(set)
    groups = defaultdict(list)
    for registry_row in run_reference_query("registry_lines", data_dir):
        units[registry_row[0]] |= {registry_row[4]} - {None, ""}
    for series_id, year, period, value, *_ in run_reference_query(
        "clean_observations", data_dir
    ):
        if (
            period in ("Q01", "Q02", "Q03", "Q04")
            and value is not None
            and math.isfinite(value)
        ):
            for unit in units[series_id]:
                groups[unit, year].append(value)
    result = jobs.approx_value_quantiles(spark, data_dir).collect()

    assert_rows_equal(
        [row[:3] for row in result],
        [(*key, len(group)) for key, group in groups.items()],
    )
    for row in result:
        values = sorted(groups[row.duration_code, row.year])
        for name, probability in load.QUANTILES.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(values)
                <= max_rank + tolerance
            )


def test_heavy_hitter_counts_are_exact(spark, data_dir):
    counts = Counter(
        row[0] for row in run_reference_query("clean_observations", data_dir)
    )
    total = counts.total()
    expected = [
        (series_id, count, total)
        for series_id, count in counts.items()
        if 100 * count >= total
    ]
    assert_rows_equal(jobs.heavy_hitter_series(spark, data_dir), expected)
