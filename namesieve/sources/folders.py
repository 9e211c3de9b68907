"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import SparkSession

# Entries created by this run, keyed by directory. Only these may be deleted.
_CLAIMED: dict[str, set[str]] = defaultdict(set)


class Folder:
    """A directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def claim(self, name: str) -> str:
        """Register an entry that this run is about to create, so it can be deleted later."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name} exists already")
        _CLAIMED[self.path].add(name)
        return name

    def claimed(self) -> set[str]:
        return set(_CLAIMED[self.path])

    def release(self, name: str) -> None:
        """Delete an entry claimed by this run; raise ``KeyError`` for any other name."""
        _CLAIMED[self.path].remove(name)
        self._files.delete(self._at(name), True)

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of the entries matching a glob pattern."""
        entries = self._files.globStatus(self._at(pattern)) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, target: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target already exists."""
        if self.has(target) or not self._files.rename(self._at(name), self._at(target)):
            raise FileExistsError(
                f"cannot create {self.path}/{target}; is another job writing?"
            )
