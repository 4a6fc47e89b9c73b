"""Versioned Parquet tables with atomic overwrites.

An in-place overwrite loses the table if the job fails midway, and cannot read the table it
replaces. Each write therefore goes to a new folder. Once it completes, a small commit record
marks it as the table's current version and the catalog entry is updated to point to it. Commit
records also persist the tables across sessions.

A `Warehouse` instance deletes only folders it wrote itself, once they leave the retention window.
Use `Warehouse.unused_folders` to list folders left behind by earlier runs.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict, deque
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quartermill.functions.text import quoted_name, quoted_text
from quartermill.sources.folders import Folder
from quartermill.workspace import new_scratch_path

# A superseded version stays readable for this many more commits, so running queries can finish.
RETAINED_VERSIONS = 3
# Table property marking the catalog entries that this library owns and may replace.
_OWNER_PROPERTY = ("published_by", "quartermill")


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table version. Folders are relative to the warehouse root.

    `notes` holds job metadata committed with the data, such as expectation counts or the last
    applied micro-batch.
    """

    table: str
    columns: str
    folder: str
    partition_column: str | None = None
    partitions: dict[str, str] = field(default_factory=dict)
    number: int = 0
    comment: str = ""
    notes: dict[str, Any] = field(default_factory=dict)

    def data_folders(self) -> set[str]:
        """Return the folders containing this version's data files."""
        return set(self.partitions.values()) if self.partition_column else {self.folder}


def build_column_ddl(df: DataFrame) -> str:
    """Format the schema of `df` as column definitions for a CREATE TABLE statement."""
    return ", ".join(
        f"{quoted_name(name)} {data_type}" for name, data_type in df.dtypes
    )


class Warehouse:
    """The tables of one catalog schema, stored under one folder. One writer per table at a time.

    `schema` is a SQL identifier and may be catalog-qualified, e.g. `spark_catalog.economy`.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.schema = (
            schema if "." in schema else f"{spark.catalog.currentCatalog()}.{schema}"
        )
        self._registered: dict[str, TableVersion] = {}
        self._catalog_lock = threading.Lock()
        self._written_here: set[str] = set()
        self._superseded: dict[str, deque[set[str]]] = defaultdict(deque)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {self._location('')}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder, for jobs without a target."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}",
        )

    def qualified(self, table: str) -> str:
        """Return the table's fully qualified, three-part name."""
        return f"{self.schema}.{quoted_name(table)}"

    def tables(self) -> list[str]:
        """List the names of all published tables."""
        return [name for name in self.root.names() if self.current(name)]

    def current(self, table: str) -> TableVersion | None:
        """Return the table's latest committed version, or None if it has no commits."""
        if table in self._registered:
            version_no = self._registered[table].number
            while self.root.exists(f"{table}/_versions/{version_no + 1}"):
                version_no += 1
        else:
            commit_files = self.root.names(f"{table}/_versions")
            version_no = max(
                (int(name) for name in commit_files if name.isdigit()), default=0
            )
        if not version_no:
            return None
        return TableVersion(
            **json.loads(self.root.read_text(f"{table}/_versions/{version_no}"))
        )

    def read(self, table: str) -> DataFrame:
        """Read a published table by name through the catalog."""
        version = self.current(table)
        if version is None:
            raise LookupError(f"{table} has not been published in {self.root.path}")
        return self._open(version)

    def sql(self, query: str) -> DataFrame:
        """Run a query, resolving unqualified table names against this warehouse."""
        for table in self.tables():
            self.read(table)
        catalog = self.spark.catalog
        previous_schema = (
            f"{quoted_name(catalog.currentCatalog())}.{catalog.currentDatabase()}"
        )
        self.spark.sql(f"USE {self.schema}")
        try:
            return self.spark.sql(query)
        finally:
            self.spark.sql(f"USE {previous_schema}")

    def publish(
        self, table: str, df: DataFrame, comment: str, **notes: Any
    ) -> DataFrame:
        """Atomically overwrite the table with `df` and return the stored table."""
        return self.commit(self.stage(table, df), comment, **notes)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_column: str,
        comment: str,
        **notes: Any,
    ) -> DataFrame:
        """Overwrite or add only the partitions in `df`. `partition_column` must hold integers."""
        previous = self.current(table)
        staged = self.stage(table, df, partition_column)
        partitions = {**(previous.partitions if previous else {}), **staged.partitions}
        return self.commit(replace(staged, partitions=partitions), comment, **notes)

    def stage(
        self, table: str, df: DataFrame, partition_column: str | None = None
    ) -> TableVersion:
        """Write `df` to a new folder that is invisible to readers until committed."""
        folder = f"{table}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root.path}/{folder}", partitionBy=partition_column)
        entries = self.root.names(folder) if partition_column else []
        partitions = {name: f"{folder}/{name}" for name in entries if "=" in name}
        staged = TableVersion(
            table, build_column_ddl(df), folder, partition_column, partitions
        )
        self._written_here.update(staged.data_folders())
        return staged

    def commit(self, staged: TableVersion, comment: str, **notes: Any) -> DataFrame:
        """Commit a staged version as the current version and return the table."""
        previous = self.current(staged.table)
        version_no = previous.number + 1 if previous else 1
        version = replace(staged, number=version_no, comment=comment, notes=notes)
        self.root.add_text(
            f"{version.table}/_versions/{version_no}", json.dumps(asdict(version))
        )
        table_df = self._open(version)
        if previous:
            self._retire(
                version.table, previous.data_folders() - version.data_folders()
            )
        return table_df

    def unused_folders(self, table: str) -> list[str]:
        """List the table's superseded or orphaned folders for a retention job to delete.

        Call this only while the table is not being written, as an in-progress write looks orphaned.
        """
        version = self.current(table)
        folders = [version.folder, *version.partitions.values()] if version else []
        in_use = {"_versions", *(folder.split("/")[1] for folder in folders)}
        unused = [name for name in self.root.names(table) if name not in in_use]
        return [f"{self.root.path}/{table}/{name}" for name in unused]

    def _retire(self, table: str, folders: set[str]) -> None:
        """Queue superseded folders for deletion, so a stream does not leave a copy per batch."""
        deletion_queue = self._superseded[table]
        deletion_queue.append(folders & self._written_here)
        if len(deletion_queue) > RETAINED_VERSIONS:
            for folder in deletion_queue.popleft():
                self._written_here.remove(folder)
                self.root.remove(folder)

    def _location(self, folder: str) -> str:
        return quoted_text(f"{self.root.path}/{folder}")

    def _open(self, version: TableVersion) -> DataFrame:
        with self._catalog_lock:
            self._register(version)
            return self.spark.table(self.qualified(version.table))

    def _register(self, version: TableVersion) -> None:
        """Sync the catalog entry with `version`."""
        table_name = self.qualified(version.table)
        registered = self._registered.get(version.table)
        if registered == version:
            self.spark.catalog.refreshTable(table_name)
            return
        if registered is None or _build_table_ddl(registered) != _build_table_ddl(
            version
        ):
            self._declare(version)
            registered = replace(version, partitions={})
        if registered.folder != version.folder:
            self.spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {self._location(version.folder)}"
            )
        self._register_partitions(table_name, registered.partitions, version.partitions)
        self._registered[version.table] = version

    def _register_partitions(
        self, table_name: str, old: dict[str, str], new: dict[str, str]
    ) -> None:
        to_add = []
        for partition, folder in new.items():
            location_clause = f"LOCATION {self._location(folder)}"
            if partition not in old:
                to_add.append(f"PARTITION ({partition}) {location_clause}")
            elif old[partition] != folder:
                self.spark.sql(
                    f"ALTER TABLE {table_name} PARTITION ({partition}) SET {location_clause}"
                )
        if to_add:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(to_add)}"
            )
        if to_drop := [
            f"PARTITION ({partition})" for partition in old if partition not in new
        ]:
            self.spark.sql(
                f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(to_drop)}"
            )

    def _declare(self, version: TableVersion) -> None:
        """Create or recreate the catalog entry. Dropping an external table keeps its data files."""
        table_name = self.qualified(version.table)
        if self.spark.catalog.tableExists(table_name):
            if (
                _OWNER_PROPERTY
                not in self.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()
            ):
                raise ValueError(
                    f"{table_name} exists and was not published by this library"
                )
            self.spark.sql(f"DROP TABLE {table_name}")
        location = self._location(version.folder)
        self.spark.sql(
            f"CREATE TABLE {table_name} {_build_table_ddl(version)} LOCATION {location}"
        )


def _build_table_ddl(version: TableVersion) -> str:
    partition_clause = (
        f"PARTITIONED BY ({version.partition_column})"
        if version.partition_column
        else ""
    )
    comment = quoted_text(version.comment)
    owner = " = ".join(map(quoted_text, _OWNER_PROPERTY))
    return f"({version.columns}) USING parquet {partition_clause} COMMENT {comment} TBLPROPERTIES ({owner})"
