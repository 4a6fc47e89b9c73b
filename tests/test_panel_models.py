"""Tests comparing the panel models with brute-force NumPy implementations."""

import numpy as np
import pytest

from quartermill.models import (
    clustering,
    effects,
    jobs,
    neighbours,
    republished,
    shapes,
)
from quartermill.plans import inputs
from tests.building import make_grid, load_reference_points, run_reference_query
from tests.comparing import assert_rows_equal

WINDOW = range(4 * 2013, 4 * 2019)


def standardised(series):
    non_constant = {
        name: np.array(values)
        for name, values in series.items()
        if len(set(values)) > 1
    }
    return {
        name: (values - values.mean()) / values.std()
        for name, values in non_constant.items()
    }


def load_standardised_series(data_dir):
    complete = {
        name: points
        for name, points in load_reference_points(data_dir).items()
        if set(WINDOW) <= set(points)
    }
    return standardised(
        {name: [points[index] for index in WINDOW] for name, points in complete.items()}
    )


def compute_neighbour_recall(result, reference_series):
    """Validate the neighbour lists and return their recall against the exact nearest neighbours."""
    index_by_id = {name: i for i, name in enumerate(reference_series)}
    matrix = np.array(list(reference_series.values())).reshape(-1, 24)
    correlations = matrix @ matrix.T / 24
    np.fill_diagonal(correlations, -np.inf)
    k = min(5, len(index_by_id) - 1)
    rows = sorted(result.collect())
    assert [row[:2] for row in rows] == [
        (name, i + 1) for name in sorted(index_by_id) for i in range(k)
    ]
    assert len({(row.series_id, row.neighbour_id) for row in rows}) == len(rows)
    assert all(
        a.correlation >= b.correlation for a, b in zip(rows, rows[1:]) if b.place > 1
    )
    hits = []
    for row in rows:
        series_correlations = correlations[index_by_id[row.series_id]]
        assert row.correlation == pytest.approx(
            series_correlations[index_by_id[row.neighbour_id]], abs=1e-12
        )
        hits.append(row.correlation >= np.sort(series_correlations)[-k] - 1e-6)
    return np.mean(hits) if hits else 1


def test_similar_series_has_high_recall(spark, data_dir):
    result = jobs.similar_series(spark, data_dir)
    assert compute_neighbour_recall(result, load_standardised_series(data_dir)) > 0.92


def test_neighbour_recall_with_noise_duplicates_and_small_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 40)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 400)
    rng = np.random.default_rng(0)
    series = {f"noise {i}": rng.normal(size=24) for i in range(1000)}
    series |= {f"copy {i}": series["noise 0"] * i + 3 for i in range(1, 500)}
    result = neighbours.find_nearest_neighbours(
        shapes.standardise_series(make_grid(spark, series, 2013))
    )
    assert compute_neighbour_recall(result, standardised(series)) > 0.92


def test_scored_pairs_scale_near_linearly_with_series_count(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 256)
    pair_count = spark.sparkContext.accumulator(0)
    original_closest = neighbours._closest

    def spy_closest(ids, matrix, queries, candidates, k):
        pair_count.add(queries.size * candidates.shape[1])
        return original_closest(ids, matrix, queries, candidates, k)

    monkeypatch.setattr(neighbours, "_closest", spy_closest)
    pairs_per_series = []
    for n_series in (500, 4000):
        pair_count.value = 0
        walks = (
            np.random.default_rng(n_series).normal(size=(n_series, 24)).cumsum(axis=1)
        )
        series = {str(i): walk for i, walk in enumerate(walks)}
        result = neighbours.find_nearest_neighbours(
            shapes.standardise_series(make_grid(spark, series, 2013))
        )
        assert compute_neighbour_recall(result, standardised(series)) > 0.95
        pairs_per_series.append(pair_count.value / n_series)
    assert pairs_per_series[1] < 1.6 * pairs_per_series[0]


def test_neighbour_refinement_returns_only_unique_top_k_candidates(spark):
    walks = np.random.default_rng(0).normal(size=(200, 24)).cumsum(axis=1)
    series = standardised({str(i): walk for i, walk in enumerate(walks)})
    rows = [(name, values.tolist()) for name, values in series.items()]
    shapes_df = spark.createDataFrame(rows, "series_id string, shape array<double>")
    pairs_df = neighbours._find_pairs_in_leaves(shapes_df, len(rows), 9).selectExpr(
        "*", "true AS is_new"
    )
    top_pairs_df = neighbours._select_top_pairs(pairs_df, 9).localCheckpoint()
    areas_df = shapes_df.selectExpr("series_id AS centre", "0 AS area")
    candidates = neighbours._find_pairs_among_neighbours(
        shapes_df, areas_df, top_pairs_df, 9
    ).collect()
    assert len(candidates) == len(set(candidates)) > len(rows)
    assert set(candidates) <= set(
        top_pairs_df.select("series_id", "neighbour_id", "correlation").collect()
    )


@pytest.mark.parametrize("count", [1, 2, 4])
def test_all_series_are_neighbours_when_fewer_than_k(spark, count):
    series = {str(i): np.arange(24.0) * (-1) ** i for i in range(count)}
    result = neighbours.find_nearest_neighbours(
        shapes.standardise_series(make_grid(spark, series, 2013))
    )
    assert compute_neighbour_recall(result, standardised(series)) == 1


def test_clustering_converges_to_compact_clusters(spark, data_dir):
    reference_series = load_standardised_series(data_dir)
    result = jobs.cluster_series(spark, data_dir).toPandas()
    assert sorted(result.series_id) == sorted(reference_series)
    assert set(result.cluster_no) == set(range(min(8, len(reference_series))))
    if reference_series:
        matrix = np.array([reference_series[name] for name in result.series_id])
        centroids = np.array(
            [matrix[result.cluster_no == i].mean(axis=0) for i in range(8)]
        )
        distances = ((matrix[:, None] - centroids) ** 2).sum(axis=2)
        assert np.allclose(
            result.squared_distance, distances[result.index, result.cluster_no]
        )
        assert np.mean(distances.argmin(axis=1) == result.cluster_no) >= 0.97
        assert (
            result.squared_distance.sum()
            <= 0.7 * ((matrix - matrix.mean(axis=0)) ** 2).sum()
        )


@pytest.mark.parametrize("distinct", [1, 3, 8, 9])
def test_duplicate_shapes_produce_no_empty_clusters(spark, distinct):
    originals = np.random.default_rng(0).normal(size=(distinct, 24))
    series = {f"original {i}": values for i, values in enumerate(originals)}
    series |= {f"copy {i}": originals[0] * i for i in range(1, 200)}
    result = clustering.cluster_shapes(
        shapes.standardise_series(make_grid(spark, series, 2013))
    ).toPandas()
    assert len(result) == len(series) and set(result.cluster_no) == set(
        range(min(8, distinct))
    )


def test_principal_components_match_leading_singular_vectors(spark, data_dir):
    matrix = np.array(list(load_standardised_series(data_dir).values()))
    expected = []
    if len(matrix) >= 4:
        _, singular_values, singular_vectors = np.linalg.svd(matrix)
        for factor, loadings in enumerate(singular_vectors[:3]):
            sign = np.sign(max(loadings, key=abs))
            variance_ratio = singular_values[factor] ** 2 / matrix.size
            for index, loading in zip(WINDOW, sign * loadings):
                expected.append(
                    (factor + 1, index // 4, index % 4 + 1, loading, variance_ratio)
                )
    assert_rows_equal(jobs.common_factors(spark, data_dir), expected)


def fit_dense_year_effects(data_dir):
    selected_ids = {
        row[0]
        for row in run_reference_query("registry_lines", data_dir)
        if row[4] == "1"
    }
    points = [
        row for row in run_reference_query("points", data_dir) if row[0] in selected_ids
    ]
    if not points:
        return []
    ids, years, _, values, _ = map(np.array, zip(*points))
    year_dummies, series_dummies = (
        column[:, None] == np.unique(column) for column in (years, ids)
    )
    design = np.hstack([year_dummies, series_dummies]).astype(float)
    penalty = np.diag(np.arange(design.shape[1]) < year_dummies.shape[1])
    coefficients = np.linalg.solve(design.T @ design + penalty, design.T @ values)
    return list(zip(np.unique(years), year_dummies.sum(axis=0), coefficients))


def test_year_effects_match_penalised_least_squares(spark, data_dir):
    assert_rows_equal(
        jobs.year_effects(spark, data_dir), fit_dense_year_effects(data_dir)
    )


def test_matrix_free_year_effects_match_dense_solution(spark, awkward_dir):
    grid = inputs.load_year_grid(spark, awkward_dir)
    registry = inputs.load_registry(spark, awkward_dir)
    result = effects.estimate_year_effects(grid, registry, max_direct_years=1)
    assert_rows_equal(result, fit_dense_year_effects(awkward_dir))


def test_link_count_is_linear_for_duplicate_series(spark):
    history = [0.0, 1, 2, 3, 4, 5, 6, 7]
    series = {f"copy {i:03}": history for i in range(300)}
    series |= {"negative zero": [-0.0, *history[1:]], "other": history[::-1]}
    grid = make_grid(spark, series)
    assert republished.find_overlap_links(grid).count() == 300
    expected = [(name, "copy 000", 301) for name in series if name != "other"]
    assert_rows_equal(republished.group_linked_series(grid), expected)
