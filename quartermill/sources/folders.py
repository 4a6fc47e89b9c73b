"""Utilities for small metadata files on any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(path)
        self._store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._store.makeQualified(hadoop_path).toString()

    def _at(self, relative_path: str):
        return self._path_type(f"{self.path}/{relative_path}")

    def resolved(self) -> str:
        """Return the folder's path with any mount points resolved. The folder must exist."""
        return self._store.resolvePath(self._at("")).toString()

    def names(self, relative_path: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        subfolder = self._at(relative_path)
        if not self._store.exists(subfolder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._store.listStatus(subfolder)
        )

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._store.exists(self._at(relative_path))

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._store.getContentSummary(self._at(relative_path)).getLength()

    def matching_size(self, pattern: str = "") -> int:
        """Return the total size in bytes of paths matching a Hadoop glob, or 0 if none match."""
        matches = self._store.globStatus(self._at(pattern)) or []
        return sum(
            self._store.getContentSummary(entry.getPath()).getLength()
            for entry in matches
        )

    def create(self, relative_path: str) -> None:
        """Create a subfolder if it does not exist."""
        self._store.mkdirs(self._at(relative_path))

    def remove(self, relative_path: str) -> None:
        """Delete a subfolder recursively."""
        self._store.delete(self._at(relative_path), True)

    def replace(self, target: str, by: str) -> None:
        """Atomically rename the file `by` to `target`, overwriting any existing file."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        gateway = self._spark.sparkContext._gateway
        options = gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._store.getUri(), self._store.getConf()
        )
        context.rename(self._at(by), self._at(target), options)

    def read_text(self, relative_path: str) -> str:
        """Read a small file into a string."""
        stream = self._store.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, relative_path: str, text: str) -> None:
        """Atomically create a text file, raising FileExistsError if it already exists."""
        target = self._at(relative_path)
        temp_path = self._path_type(target.getParent(), f".{uuid.uuid4().hex}")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._store.exists(target) or not self._store.rename(temp_path, target):
            raise FileExistsError(
                f"Another writer has added {self.path}/{relative_path}"
            )
