"""Tests comparing single-series models with dense solutions and simulated ground truth."""

import itertools

import numpy as np
import pytest

from quartermill.models import breaks, jobs, seasons, segments, trends
from quartermill.operators import quarters
from quartermill.plans import silver
from quartermill.sources.tables import read_table
from tests.building import (
    make_grid,
    load_reference_points,
    make_registry,
    run_reference_query,
)
from tests.comparing import assert_rows_equal

SEASONAL_PATTERN = np.array([3.0, -1.0, -4.0, 2.0])


def generate_ar1_series(rng, length, ar_coef=0.7):
    shocks = rng.normal(size=length)
    return np.array(
        list(itertools.accumulate(shocks, lambda prev, shock: ar_coef * prev + shock))
    )


def group_by_series(df):
    sorted_pdf = df.orderBy("year", "quarter").toPandas()
    return dict(list(sorted_pdf.groupby("series_id")))


def test_smooth_trend_matches_dense_hp_filter(spark, data_dir):
    expected = []
    for series_id, points in load_reference_points(data_dir).items():
        indexes = np.array(sorted(points))
        for run in np.split(indexes, np.flatnonzero(np.diff(indexes) > 1) + 1):
            second_diff = np.diff(np.eye(len(run)), 2, axis=0)
            values = [points[index] for index in run]
            trend = np.linalg.solve(
                np.eye(len(run)) + 1600 * second_diff.T @ second_diff, values
            )
            expected += zip(
                itertools.repeat(series_id), run // 4, run % 4 + 1, values, trend
            )
    assert_rows_equal(jobs.smooth_trend(spark, data_dir), expected)


def test_hp_filter_preserves_long_linear_series(spark):
    result = trends.apply_hp_filter(
        make_grid(spark, {"line": np.arange(20_000) / 7})
    ).toPandas()
    assert len(result) == 20_000 and np.allclose(
        result.trend, result.value, rtol=0, atol=1e-7
    )


def test_adjustment_tracks_drifting_seasonality_despite_gaps_and_outliers(spark):
    rng = np.random.default_rng(0)
    time = np.arange(100)
    seasonal = SEASONAL_PATTERN[time % 4] * np.linspace(0.5, 1.5, 100)
    values = 0.2 * time + 3 * np.sin(time / 6) + seasonal + rng.normal(0, 0.2, 100)
    values[[30, 61]] += [80, -15]
    values[[45, 46, 47, 80]] = np.nan
    grid = make_grid(spark, {"S": values})
    registry = make_registry(spark, {"S": "2U"})
    result = group_by_series(seasons.seasonally_adjust(grid, registry))["S"]

    is_observed = ~np.isnan(values)
    errors = np.abs(result.seasonal - seasonal[is_observed])
    assert errors.mean() < 0.15 and errors.max() < 0.7
    assert list(time[is_observed][result.is_outlier]) == [30, 61]
    assert set(result.method) == {"additive"}
    assert np.allclose(result.trend + result.seasonal + result.irregular, result.value)


def test_adjustment_selects_method_per_series(spark):
    time = np.arange(60)
    level = 50 * 1.02**time
    series = {
        "level": level * np.exp(SEASONAL_PATTERN[time % 4] / 50),
        "short": SEASONAL_PATTERN,
        "flat": [2.0] * 30,
    }
    series |= {"negative": SEASONAL_PATTERN[time % 4], "adjusted": level}
    codes = {
        "level": "3U",
        "short": "3U",
        "flat": "1U",
        "negative": "3U",
        "adjusted": "3S",
    }
    result = group_by_series(
        seasons.seasonally_adjust(make_grid(spark, series), make_registry(spark, codes))
    )

    assert {name: set(pdf.method) for name, pdf in result.items()} == {
        "level": {"multiplicative"},
        "short": {"none"},
        "flat": {"additive"},
        "negative": {"additive"},
    }
    for name, expected in {
        "level": level,
        "short": SEASONAL_PATTERN,
        "flat": 2,
        "negative": 0,
    }.items():
        assert np.allclose(result[name].adjusted_value, expected)
        assert not result[name].is_outlier.any()


def test_adjustment_keeps_every_point_and_removes_seasonality(spark, data_dir):
    unadjusted_ids = {
        row[0]
        for row in run_reference_query("registry_lines", data_dir)
        if row[5] == "U"
    }
    expected = [
        row[:4]
        for row in run_reference_query("points", data_dir)
        if row[0] in unadjusted_ids
    ]
    result = jobs.seasonal_adjustment(spark, data_dir)
    assert_rows_equal(result.select("series_id", "year", "quarter", "value"), expected)

    seasonal_variances = np.zeros(2)
    for pdf in group_by_series(result).values():
        assert np.isfinite(pdf.adjusted_value).all()
        if len(pdf) >= 40:
            median_diffs = (
                pdf[["value", "adjusted_value"]].diff().groupby(pdf.quarter).median()
            )
            seasonal_variances += median_diffs.var().to_numpy()
    assert seasonal_variances[1] <= 0.25 * seasonal_variances[0]


def test_detects_injected_breaks_at_expected_positions(spark):
    rng = np.random.default_rng(1)
    time = np.arange(100)
    signals = {
        "step": 12.0 * (time >= 41),
        "bend": 1.0 * (time - 60).clip(min=0),
        "two steps": 15.0 * (time >= 30) - 25.0 * (time >= 70),
        "spike": 60.0 * (time == 50),
        "none": 0.3 * time,
    }
    series = {
        name: signal + SEASONAL_PATTERN[time % 4] + generate_ar1_series(rng, 100, 0.3)
        for name, signal in signals.items()
    }
    series["step"][[10, 55]] = np.nan
    series |= {"flat": np.full(100, 0.1), "line": time / 3, "exact": 1.0 * (time >= 20)}
    detected = group_by_series(
        breaks.detect_structural_breaks(make_grid(spark, series, first_year=0))
    )

    break_indexes = {
        name: list(4 * pdf.year + pdf.quarter - 1) for name, pdf in detected.items()
    }
    assert break_indexes.pop("bend") == [pytest.approx(60, abs=3)]
    assert break_indexes == {"step": [41], "two steps": [30, 70], "exact": [20]}
    assert list(detected["step"].break_kind) == ["level"]
    assert list(detected["bend"].break_kind) == ["trend"]
    assert list(detected["two steps"].level_shift) == pytest.approx([15, -25], abs=2)
    assert list(detected["bend"].slope_after) == pytest.approx([4], abs=0.3)


@pytest.mark.parametrize("gap", [0, 8])
@pytest.mark.parametrize("memory", [0.0, 0.8, 1.0])
def test_break_false_positive_rate_is_low_for_ar1_and_random_walks(memory, gap):
    rng = np.random.default_rng(2)
    series = np.array([generate_ar1_series(rng, 100, memory) for _ in range(300)])
    series[:, 50 : 50 + gap] = np.nan
    detected = breaks.find_breaks(series)
    assert len({series_index for series_index, *_ in detected}) <= 9


def test_detects_break_at_gap_only_when_level_shifts(spark):
    rng = np.random.default_rng(4)
    time = np.arange(160)
    series = {}
    for gap, shift, trial in itertools.product([0, 1, 2, 3, 8, 61], [0, 50], range(10)):
        values = (
            shift * (time >= 45 + gap)
            + SEASONAL_PATTERN[time % 4]
            + generate_ar1_series(rng, 160, 0.5)
        )
        series[f"{45 + gap} {shift} {trial}"] = np.where(
            (time - 45) % 200 < gap, np.nan, values
        )
    detected = group_by_series(
        breaks.detect_structural_breaks(make_grid(spark, series, first_year=0))
    )

    assert set(detected) == {name for name in series if " 50 " in name}
    for name, pdf in detected.items():
        assert list(4 * pdf.year + pdf.quarter - 1) == [int(name.split()[0])]
        assert list(pdf.level_shift) == pytest.approx([50], abs=4)


def test_vectorised_break_gains_match_individual_fits():
    rng = np.random.default_rng(5)
    start = np.zeros((1, 1), int)
    times = np.sort(rng.choice(60, (1, 40), replace=False)).astype(float)
    values = rng.normal(size=(1, 40))
    segment = segments.Segments(
        start[0], values, times, np.array([40]), start, start + segments.BOTH_KIND_INDEX
    )
    whitening_filter = np.array([1, -0.6, 0.1])

    def compute_rss(*terms):
        columns = [segment.paths[0], times[0] ** 0, times[0], *terms]
        whitened = np.array(
            [
                np.convolve(c, whitening_filter)[:40] * segment.weights()[0]
                for c in columns
            ]
        )
        return np.linalg.lstsq(whitened[1:].T, whitened[0])[1][0]

    [gains] = segments.compute_break_gains(segment, whitening_filter[None])
    for position in range(8, 33):
        step, ramp = times[0] >= times[0, position], (
            times[0] - times[0, position]
        ).clip(min=0)
        expected = [
            compute_rss() - compute_rss(*terms)
            for terms in ([step], [ramp], [step, ramp])
        ]
        assert gains[:, position] == pytest.approx(expected, 1e-4)


def test_breaks_are_unchanged_when_batched_with_longer_series():
    rng = np.random.default_rng(3)
    series = [
        generate_ar1_series(rng, size, 0.3) + 12.0 * (np.arange(size) >= size // 3)
        for size in (30, 55, 90)
    ]
    unbatched = [
        (i, *row[1:])
        for i, values in enumerate(series)
        for row in breaks.find_breaks([values])
    ]
    assert [row[1] for row in unbatched] == [10, 18, 30]
    assert_rows_equal(breaks.find_breaks(series), unbatched)


def test_breaks_fall_within_series_date_range(spark, data_dir):
    points = load_reference_points(data_dir)
    detected = jobs.structural_breaks(spark, data_dir).collect()
    assert detected or len(points) < 100
    for row in detected:
        indexes = points[row.series_id]
        assert min(indexes) < 4 * row.year + row.quarter - 1 < max(indexes)
        assert row.evidence >= breaks.MIN_EVIDENCE


def test_detects_methodology_changes_in_most_series_and_across_gaps(spark, medium_dir):
    raw_df = read_table(spark, medium_dir, "survey_observations")
    grid = quarters.build_year_grid(silver.clean_observations(raw_df))
    detected = breaks.detect_structural_breaks(grid).toPandas()
    detected["at"] = 4 * detected.year + detected.quarter - 1
    most_common = detected.value_counts(["at", "break_kind"]).head(3).reset_index()
    assert sorted(most_common.break_kind) == ["level", "level", "trend"]

    break_keys = set(zip(detected.series_id, detected["at"]))
    hits = {False: [], True: []}
    for series_id, indexes, _ in quarters.collect_histories(grid).collect():
        for position in np.searchsorted(
            indexes, most_common["at"][most_common.break_kind == "level"]
        ):
            if 8 <= position <= len(indexes) - 8:
                follows_gap = indexes[position] - indexes[position - 1] > 3
                hits[follows_gap].append((series_id, indexes[position]) in break_keys)
    assert np.mean(hits[False]) > 0.75 and np.mean(hits[True]) > 0.25
