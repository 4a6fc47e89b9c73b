"""Helpers for order-insensitive row comparison and for running DuckDB reference queries."""

from __future__ import annotations

import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _sort_key(row: tuple) -> list:
    def value_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0, 0) if value is None else (1, value)

    return [value_key(value) for value in row]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, (float, int)):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-10)
    return one == other


def as_tuples(rows: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as a sorted list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows are equal as multisets. NaN equals NaN, and floats use a tolerance."""
    actual = as_tuples(actual)
    expected = as_tuples(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(table_path.stem)
        return pa.table(conn.sql(sql))


def assert_matches_duckdb(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb_query(sql, data_dir)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_rows_equal(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def assert_plan_scales(df: DataFrame) -> None:
    """Fail on Cartesian or nested loop joins, unpartitioned windows and row-at-a-time Python UDFs."""
    plan = get_physical_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    assert not re.search(
        r"windowspecdefinition\((specified|\S+ (ASC|DESC))", plan
    ), plan
