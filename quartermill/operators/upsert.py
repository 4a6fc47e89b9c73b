"""Keyed merge-on-read tables whose upsert cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.text import quoted_name, quoted_text
from quartermill.operators.appends import GrowingTable
from quartermill.operators.skew import build_hot_key_filter
from quartermill.sources.warehouse import Warehouse

UPSERT_NO = "upsert_no"


@dataclass(frozen=True)
class UpsertTable:
    """A table that exposes the latest row per key across all upserts, ranked by `order`.

    Each upsert appends its latest row per key to `<name>_parts`, which is compacted as it grows.
    `name` is a view that deduplicates across the parts. The result is independent of row order,
    batching and duplicates, so upserts are idempotent and safe to retry after a failure.

    `merged` maps columns to custom SQL aggregates, in which `{newest}` refers to the latest row.
    These must also be independent of row order, batching and duplicates.

    Rows that share the key columns in `together` are co-located in the shuffle and in storage, so
    they compress well at any partition count. Each such group should contain only a few keys.
    """

    name: str
    comment: str
    keys: Sequence[str]
    order: Sequence[str]
    merged: Mapping[str, str] = field(default_factory=dict)
    together: Sequence[str] = ()

    @property
    def parts(self) -> GrowingTable:
        """The physical table backing the view."""
        comment = f"The upserts behind {self.name}; a key has a row in each part that changed it."
        return GrowingTable(f"{self.name}_parts", comment, UPSERT_NO, self.keys[0])

    def exists(self, warehouse: Warehouse) -> bool:
        """Return whether any upsert has been committed."""
        return self.upsert_count(warehouse) > 0

    def upsert_count(self, warehouse: Warehouse) -> int:
        """Return the number of committed upserts."""
        return self.parts.last_part(warehouse) or 0

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current rows, registering the view in the catalog if it is missing."""
        columns = self.parts.read(warehouse).drop(UPSERT_NO).columns
        view = warehouse.qualified(self.name)
        source = warehouse.qualified(self.parts.name)
        if distribute_by := ", ".join(map(quoted_name, self.together)):
            source = f"(SELECT * FROM {source} DISTRIBUTE BY {distribute_by})"
        warehouse.spark.sql(
            f"""CREATE VIEW IF NOT EXISTS {view} COMMENT {quoted_text(self.comment)} AS
            SELECT {", ".join(self._winning(columns))}
            FROM {source}
            GROUP BY {", ".join(map(quoted_name, self.keys))}"""
        )
        return warehouse.spark.table(view)

    def upsert(self, warehouse: Warehouse, df: DataFrame, **metadata: Any) -> None:
        """Insert new keys from `df` and update existing keys where the incoming row is newer."""
        self.parts.add(
            warehouse, self.upsert_count(warehouse) + 1, self._reduced(df), **metadata
        )
        self.parts.fold(warehouse, self._reduced)
        self.read(warehouse)

    def _reduced(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key. Unlike a window, aggregating shuffles one row per hot key per task."""
        if self.together and build_hot_key_filter(df, self.together) is None:
            df = df.repartition(*self.together)
        column_exprs = zip(df.columns, self._winning(df.columns))
        aggregates = [
            F.expr(expr) for name, expr in column_exprs if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*aggregates).select(*df.columns)

    def _winning(self, columns: Sequence[str]) -> list[str]:
        """Build SQL expressions for each key's merged row. Other columns break ties on `order`."""
        sort_cols = [
            *self.order,
            *(name for name in columns if name not in (*self.keys, *self.order)),
        ]
        latest_row = f"max(struct({', '.join(map(quoted_name, sort_cols))}))"
        exprs = {name: f"{latest_row}.{quoted_name(name)}" for name in sort_cols}
        exprs |= {
            name: template.format(newest=latest_row)
            for name, template in self.merged.items()
        }
        return [
            f"{exprs.get(name, quoted_name(name))} AS {quoted_name(name)}"
            for name in columns
        ]
