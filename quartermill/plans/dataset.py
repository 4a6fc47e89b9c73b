"""Definitions of published tables: name, description and data quality expectations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from quartermill.operators.expectations import (
    ROWS_CHECKED,
    Expectation,
    build_count_aggregates,
    enforce,
)
from quartermill.sources.warehouse import Warehouse

_REPORT_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "expectation": pa.string(),
        "on_violation": pa.string(),
        "passed": pa.int64(),
        "failed": pa.int64(),
    }
)


@dataclass(frozen=True)
class Dataset:
    """A table definition, independent of its data source."""

    name: str
    comment: str
    expectations: Sequence[Expectation] = ()

    def publish(
        self, warehouse: Warehouse, df: DataFrame, **metadata: Any
    ) -> DataFrame:
        """Enforce the expectations on `df`, overwrite the table and return the stored result.

        Violation counts and the output `row_count` are collected during the write, avoiding a
        second pass, and are committed with the data.
        """
        quality_metrics = Observation()
        write_metrics = Observation()
        if self.expectations:
            df = enforce(
                df.observe(quality_metrics, *build_count_aggregates(self.expectations)),
                self.expectations,
            )
        staged = warehouse.stage(
            self.name, df.observe(write_metrics, count("*").alias("row_count"))
        )
        counts = quality_metrics.get if self.expectations else {}
        results = [
            {
                "expectation": rule.name,
                "on_violation": rule.on_violation,
                "passed": counts[ROWS_CHECKED] - counts[rule.name],
                "failed": counts[rule.name],
            }
            for rule in self.expectations
        ]
        return warehouse.commit(
            staged, self.comment, expectations=results, **write_metrics.get, **metadata
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table from the warehouse."""
        return warehouse.read(self.name)


def read_expectation_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the expectation metrics recorded when each table was last published."""
    results = [
        {"dataset": table, **result}
        for table in warehouse.tables()
        for result in warehouse.current(table).notes.get("expectations", [])
    ]
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(results, _REPORT_SCHEMA)
    )
