"""Helpers for building small test inputs and loading reference results from a data directory."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from quartermill.crosscheck import build_sql_statement
from tests.comparing import as_tuples, run_duckdb_query


def make_grid(
    spark: SparkSession,
    values_by_series: Mapping[str, Iterable[float]],
    first_year: int = 2000,
) -> DataFrame:
    """Build a year grid from each series' consecutive quarterly values; NaN marks missing ones."""
    rows = []
    for series_id, values in values_by_series.items():
        padded = [float(value) for value in values] + [math.nan] * 3
        for year in range(len(padded) // 4):
            rows.append(
                (series_id, first_year + year, *padded[4 * year : 4 * year + 4])
            )
    schema = "series_id string, year int, q1 double, q2 double, q3 double, q4 double"
    return spark.createDataFrame(rows, schema)


def make_registry(spark: SparkSession, codes_by_series: Mapping[str, str]) -> DataFrame:
    """Build a registry from each series' duration code and seasonal code, such as '3U'."""
    rows = [(series_id, *codes) for series_id, codes in codes_by_series.items()]
    return spark.createDataFrame(
        rows, "series_id string, duration_code string, seasonal string"
    )


def run_reference_query(query_name: str, data_dir: str) -> list[tuple]:
    """Run the named DuckDB reference query and return its rows."""
    return as_tuples(run_duckdb_query(build_sql_statement(query_name), data_dir))


def load_reference_points(data_dir: str) -> dict[str, dict[int, float]]:
    """Return each series' current finite values by quarter index, computed without Spark."""
    points: dict[str, dict[int, float]] = defaultdict(dict)
    for series_id, _, _, value, quarter_index in run_reference_query(
        "points", data_dir
    ):
        points[series_id][quarter_index] = value
    return dict(points)
