"""Tests for trained models: output rows, holdout accuracy and absence of data leakage."""

import numpy as np
from pyspark.sql.functions import expr

from quartermill.models import classification, forecasting, imputation, jobs, outlook
from quartermill.plans import inputs
from tests.building import (
    make_grid,
    load_reference_points,
    make_registry,
    run_reference_query,
)
from tests.comparing import assert_rows_equal

HOLDOUT_QUARTER_INDEX = 4 * 2019 + 1


def compute_clipped_mae(predicted, actual, cap=10):
    return (predicted - actual).abs().clip(upper=cap).mean()


def test_forecasts_every_point_with_eight_preceding_quarters(spark, data_dir):
    expected = [
        (series_id, index // 4, index % 4 + 1, value, points[index - 1])
        for series_id, points in load_reference_points(data_dir).items()
        for index, value in points.items()
        if index >= 4 * 2023 and all(index - lag in points for lag in range(1, 9))
    ]
    result = jobs.forecast_quarters(spark, data_dir)
    assert_rows_equal(result.drop("forecast"), expected)
    assert np.isfinite(result.toPandas().forecast.astype(float)).all()


def test_forecasts_beat_naive_baseline_without_leakage(spark, medium_dir):
    grid = inputs.load_year_grid(spark, medium_dir)
    registry = inputs.load_registry(spark, medium_dir)
    result = forecasting.backtest(grid, registry)
    pdf = result.toPandas()
    actual = pdf.actual
    assert compute_clipped_mae(pdf.forecast, actual) < 0.8 * compute_clipped_mae(
        pdf.previous_value, actual
    )

    perturbed_grid = grid.withColumns(
        {f"q{n}": expr(f"q{n} + int(year >= 2023)") for n in range(1, 5)}
    )
    original_df, perturbed_df = (
        df.where("year = 2023 AND quarter = 1").drop("actual")
        for df in (result, forecasting.backtest(perturbed_grid, registry))
    )
    assert_rows_equal(original_df, perturbed_df)


def test_imputes_every_single_quarter_gap(spark, data_dir):
    expected = []
    for series_id, points in load_reference_points(data_dir).items():
        holdout = {HOLDOUT_QUARTER_INDEX: points.pop(HOLDOUT_QUARTER_INDEX, None)}
        for gap in {index + 1 for index in points if index + 2 in points} - set(points):
            midpoint = (points[gap - 1] + points[gap + 1]) / 2
            expected.append(
                (series_id, gap // 4, gap % 4 + 1, midpoint, holdout.get(gap))
            )
    result = jobs.impute_missing_values(spark, data_dir)
    assert_rows_equal(result.drop("estimate"), expected)
    assert np.isfinite(result.toPandas().estimate.astype(float)).all()


def test_imputation_beats_midpoint_baseline_without_leakage(spark, medium_dir):
    grid = inputs.load_year_grid(spark, medium_dir)
    registry = inputs.load_registry(spark, medium_dir)
    result = imputation.fill_single_gaps(grid, registry, hide=(2019, 2))
    pdf = result.toPandas().dropna()
    actual = pdf.hidden_value
    assert compute_clipped_mae(pdf.estimate, actual) < 0.7 * compute_clipped_mae(
        pdf.midpoint, actual
    )

    masked_grid = grid.withColumn("q2", expr("if(year = 2019, NULL, q2)"))
    masked_result = imputation.fill_single_gaps(masked_grid, registry)
    assert_rows_equal(result.drop("hidden_value"), masked_result.drop("hidden_value"))


def test_imputation_skips_series_with_only_the_holdout_point(spark):
    grid = make_grid(spark, {"S": [np.nan, 1.0]}, 2019)
    assert not imputation.fill_single_gaps(
        grid, make_registry(spark, {}), hide=(2019, 2)
    ).collect()


def test_every_long_series_is_labelled_split_and_classified(spark, data_dir):
    registry = run_reference_query("registry_lines", data_dir)
    expected = []
    for series_id, points in load_reference_points(data_dir).items():
        codes = {row[5] for row in registry if row[0] == series_id} & {"S", "U"}
        label = codes.pop() if len(codes) == 1 else None
        split = (
            "unlabelled" if not label else "test" if series_id[-1] in "012" else "train"
        )
        if len(points) >= 24:
            expected.append((series_id, label, split))
    result = jobs.classify_seasonal(spark, data_dir)
    assert_rows_equal(
        result.where("predicted IN ('S', 'U')").drop("predicted"), expected
    )


def test_classification_is_accurate_without_label_leakage(spark, medium_dir):
    grid = inputs.load_year_grid(spark, medium_dir)
    registry = inputs.load_registry(spark, medium_dir)
    result = classification.classify_seasonality(grid, registry)
    test_pdf = result.where("split = 'test'").toPandas()
    assert len(test_pdf) > 100 and np.mean(test_pdf.label == test_pdf.predicted) > 0.76

    masked_result = classification.classify_seasonality(
        grid, registry.where("series_id NOT RLIKE '[012]$'")
    )
    assert_rows_equal(
        result["series_id", "predicted"], masked_result["series_id", "predicted"]
    )


def test_projects_total_for_every_partial_year(spark, data_dir):
    expected = []
    for series_id, points in load_reference_points(data_dir).items():
        years = {index // 4 for index in points}
        complete_years = [
            year for year in years if all(4 * year + n in points for n in range(4))
        ]
        sums = {
            year: round(sum(points[4 * year + n] for n in range(4)), 6)
            for year in complete_years
        }
        for index, value in points.items():
            year, quarter = index // 4, index % 4 + 1
            if year >= 2022 and quarter < 4:
                ytd_sum = sum(points.get(4 * year + n, value) for n in range(quarter))
                prior_best = max(
                    (total for other_year, total in sums.items() if other_year < year),
                    default=None,
                )
                baseline = round(ytd_sum + (4 - quarter) * value, 6)
                expected.append(
                    (series_id, year, quarter, baseline, sums.get(year), prior_best)
                )
    rows = jobs.year_outlook(spark, data_dir).collect()
    assert_rows_equal([(*row[:3], *row[4:7]) for row in rows], expected)
    for *_, projected, _, _, prior_best, would_be_best in rows:
        assert np.isfinite(projected) and would_be_best == (
            prior_best is None or projected > prior_best
        )


def test_projections_beat_latest_value_baseline_without_leakage(spark, medium_dir):
    grid = inputs.load_year_grid(spark, medium_dir)
    registry = inputs.load_registry(spark, medium_dir)
    result = outlook.project_year_totals(grid, registry)
    pdf = result.toPandas()
    max_mae = 0.85 * compute_clipped_mae(pdf.baseline_sum, pdf.actual_sum, 40)
    assert pdf.actual_sum.count() > 1000
    assert compute_clipped_mae(pdf.projected_sum, pdf.actual_sum, 40) <= max_mae

    perturbed_cols = {
        f"q{n}": expr(f"q{n} + int(4 * year + {n} > 4 * 2022 + 1)") for n in range(1, 5)
    }
    original_df, perturbed_df = (
        df.where("year = 2022 AND quarter = 1").drop("actual_sum")
        for df in (
            result,
            outlook.project_year_totals(grid.withColumns(perturbed_cols), registry),
        )
    )
    assert_rows_equal(original_df, perturbed_df)
