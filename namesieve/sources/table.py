"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, and its append mode duplicates rows when a job is
retried. Each write therefore goes to a new Parquet directory, and a small commit file then lists
the directories that make up the table. An interrupted job leaves the previous version readable.

A run deletes the directories it wrote once no retained version references them, which bounds
storage for streams and repeated refreshes. Data written by earlier runs is never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, spark_partition_id
from pyspark.sql.types import StructType

from namesieve.runtime import RETAINED_VERSIONS, get_parallelism
from namesieve.sources.folders import Folder
from namesieve.sources.schemas import enforce_schema, create_empty_df

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Commit:
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    rows_by_write: dict[str, int] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)


class Table:
    """A versioned table that supports a single writer and concurrent readers.

    Args:
        path: The table's root directory, created by the first write.
        schema: The schema enforced on writes. If set, a missing table reads as empty.
        partition_by: A date or integer partition column, with one directory per value.
        cluster_by: Columns used to range-partition and sort the rows within each partition.

    Writes return the number of rows written. Their keyword arguments are stored as ``properties``
    in the same commit as the data, so a stream can commit its batch ID atomically with its output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.cluster_by = tuple(cluster_by)
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    @property
    def version(self) -> int:
        """The number of commits, found by binary search to avoid listing a long commit log."""
        low, high = 0, 1
        while self._folder.has(_get_commit_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.has(_get_commit_path(mid)):
                low = mid
            else:
                high = mid
        return low

    @property
    def properties(self) -> dict:
        return self._commit().properties

    @property
    def is_empty(self) -> bool:
        return not self._commit().folders

    @property
    def row_count(self) -> int:
        """The row count from commit metadata, or from a scan if a write has dropped partitions."""
        commit = self._commit()
        active_dirs = set(commit.folders)
        partitioned_writes = commit.rows_by_write.keys() - active_dirs
        if all(
            active_dirs.issuperset(self._partitions_in(write))
            for write in partitioned_writes
        ):
            return sum(commit.rows_by_write.values())
        return self._scan(commit, commit.folders).count()

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version, which is stable while it is retained."""
        commit = self._commit(version)
        return self._scan(commit, commit.folders)

    def read_since(self, version: int) -> DataFrame:
        """Read the current rows that were written after ``version``."""
        commit = self._commit()
        previous_dirs = set(self._commit(version).folders)
        return self._scan(
            commit, [name for name in commit.folders if name not in previous_dirs]
        )

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions without listing the files of other partitions."""
        commit = self._commit()
        requested = _format_partition_values(values)
        return self._scan(
            commit,
            [
                name
                for name in commit.folders
                if _parse_partition_value(name) in requested
            ],
        )

    def partitions(self) -> list[str]:
        """Return the non-null partition values as sorted strings."""
        return sorted(
            {_parse_partition_value(name) for name in self._commit().folders}
            - {NULL_PARTITION}
        )

    def replace(self, rows: DataFrame, **properties) -> int:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._write(rows, lambda name: False, properties)

    def append(self, rows: DataFrame, **properties) -> int:
        """Append ``rows`` without rewriting existing data."""
        return self._write(rows, lambda name: True, properties)

    def replace_partitions(
        self, values: Iterable, rows: DataFrame, **properties
    ) -> int:
        """Drop the partitions in ``values`` and append ``rows``, leaving other files unchanged."""
        dropped = _format_partition_values(values)
        return self._write(
            rows, lambda name: _parse_partition_value(name) not in dropped, properties
        )

    def locations(self) -> list[str]:
        """Return the current version's Parquet directories, for external readers."""
        return [f"{self.path}/{name}" for name in self._commit().folders]

    def unused_locations(self) -> list[str]:
        """Return superseded and uncommitted directories, for a retention job to delete."""
        commit, unused_paths = self._commit(), []
        active_dirs = set(commit.folders)
        for write in self._folder.names("write=*"):
            names = (
                self._partitions_in(write) if write in commit.rows_by_write else [write]
            )
            unused_paths += [
                f"{self.path}/{name}" for name in names if name not in active_dirs
            ]
        return unused_paths

    def _commit(self, version: int | None = None) -> _Commit:
        version = self.version if version is None else version
        if not version:
            return _Commit()
        return _Commit(**json.loads(self._folder.read_text(_get_commit_path(version))))

    def _scan(self, commit: _Commit, data_dirs: list[str]) -> DataFrame:
        if commit.schema is None and self.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = self.schema or StructType.fromJson(commit.schema)
        if not data_dirs:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in data_dirs)).select(
            *schema.names
        )

    def _write(
        self, rows: DataFrame, should_keep: Callable[[str], bool], properties: dict
    ) -> int:
        version = self.version
        previous = self._commit(version)
        data_dirs = [name for name in previous.folders if should_keep(name)]
        schema = self.schema or (
            StructType.fromJson(previous.schema) if data_dirs else rows.schema
        )
        write_dir = self._folder.claim(f"write=v{version + 1}_{uuid.uuid4().hex[:12]}")
        row_count = self._write_files(
            enforce_schema(rows, schema, self.path), f"{self.path}/{write_dir}"
        )
        if row_count:
            data_dirs += (
                self._partitions_in(write_dir) if self.partition_by else [write_dir]
            )
        counts = {**previous.rows_by_write, write_dir: row_count}
        active_counts = {
            name: counts[name] for name in (path.split("/")[0] for path in data_dirs)
        }
        commit = _Commit(
            schema.jsonValue(),
            data_dirs,
            active_counts,
            {**previous.properties, **properties},
        )
        if commit != previous:
            version += 1
            self._folder.publish_text(
                _get_commit_path(version), json.dumps(asdict(commit))
            )
        self._release_superseded_writes(version)
        return row_count

    def _release_superseded_writes(self, version: int) -> None:
        retained_versions = range(version, 0, -1)[
            : max(RETAINED_VERSIONS.of(self.spark), 2)
        ]
        referenced = {
            write for v in retained_versions for write in self._commit(v).rows_by_write
        }
        for name in self._folder.claimed() - referenced:
            if name.startswith("write="):
                self._folder.release(name)

    def _write_files(self, rows: DataFrame, path: str) -> int:
        partition_cols = [self.partition_by] if self.partition_by else []
        sort_cols = [*partition_cols, *self.cluster_by]
        if self.cluster_by:
            # Use the input partition ID as the last range key to spread skewed keys across tasks.
            rows = (
                rows.withColumn("_origin", spark_partition_id())
                .repartitionByRange(get_parallelism(self.spark), *sort_cols, "_origin")
                .drop("_origin")
            )
        elif partition_cols:
            rows = rows.hint("rebalance", *partition_cols)
        observation = Observation()
        rows = rows.observe(observation, count("*").alias("rows"))
        if sort_cols:
            rows = rows.sortWithinPartitions(*sort_cols)
        rows.write.partitionBy(*partition_cols).parquet(path)
        return observation.get["rows"]

    def _partitions_in(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}" for name in self._folder.names(f"{write_dir}/*=*")
        ]


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _parse_partition_value(path: str) -> str:
    return path.rpartition("=")[2]


def _format_partition_values(values: Iterable) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for value in values}
