"""Shared components for streaming jobs: file source, checkpointing and exactly-once writes.

Screening must count an article however late it arrives, so no watermark could ever evict the state
of a built-in stateful operator. The jobs keep their state in tables instead. Each write commits its
batch ID atomically with its rows, so a replayed batch skips the writes it has already committed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from namesieve.runtime import checkpoint
from namesieve.sources.schemas import INT, columns
from namesieve.sources.table import Table

_BUCKET_COLUMN = "bucket"


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, **options
) -> DataFrame:
    """Stream the Parquet files under a folder. Use ``maxBytesPerTrigger`` to limit batch size."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the stateless transformations that run inside the streaming plan."""
        return streams[0]

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and write one prepared micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume from the checkpoint. Keyword arguments go to ``writeStream.trigger``."""
        writer = self.prepare(*streams).writeStream.foreachBatch(self.apply)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    return table.properties.get("batch", -1) >= batch_id


def append_idempotent(table: Table, df: DataFrame, batch_id: int, **properties) -> None:
    if not is_batch_committed(table, batch_id):
        table.append(df, batch=batch_id, **properties)


def hash_bucket(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))


class UpsertTable:
    """A copy-on-write table, partitioned by bucket, that holds only current rows.

    ``bucket`` computes a row's bucket from its key. A batch rewrites only the buckets it affects,
    so keys that are updated together should share a bucket.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, bucket: Column
    ):
        self.table = Table(
            spark, path, columns(schema, bucket=INT), partition_by=_BUCKET_COLUMN
        )
        self._bucket = bucket.cast("int").alias(_BUCKET_COLUMN)

    def fill(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as an initial load, before the first batch."""
        self.table.replace(df.select("*", self._bucket))

    def upsert(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> None:
        """Upsert a batch, using ``merge_fn`` to combine the existing and new rows for each key."""
        self.update(
            df, lambda existing, new: merge_fn(existing.unionByName(new)), batch_id
        )

    def update(
        self,
        changes: DataFrame,
        update_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Overwrite the buckets affected by ``changes`` with ``update_fn(existing, changes)``."""
        if is_batch_committed(self.table, batch_id):
            return
        changes = checkpoint(changes)
        buckets = [
            bucket for (bucket,) in changes.select(self._bucket).distinct().collect()
        ]
        updated = update_fn(
            self.table.read_partitions(buckets).drop(_BUCKET_COLUMN), changes
        )
        self.table.replace_partitions(
            buckets, updated.select("*", self._bucket), batch=batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(_BUCKET_COLUMN)
