"""SparkSession setup and runtime utilities shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Limit:
    """A configurable threshold that affects execution strategy but never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = Limit("spark.namesieve.broadcastBytes", 64 * 1024 * 1024)
ROWS_PER_TASK = Limit("spark.namesieve.rowsPerTask", 2_000_000)
VECTORS_PER_BLOCK = Limit("spark.namesieve.vectorsPerBlock", 20_000)
RETAINED_VERSIONS = Limit("spark.namesieve.keptVersions", 3)

# Building a broadcast needs several times its size in heap, and a plan may build several at once.
_HEAP_PER_BROADCAST_BYTE = 32

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints so they do not accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    # A refresh or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with externally created sessions."""
    builder = SparkSession.builder.appName("namesieve")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks can access the driver's disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which must survive executor loss.

    Clusters must set ``spark.checkpoint.dir``. Local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="namesieve-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/namesieve/{prefix}-{uuid.uuid4().hex}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count needed to use all cores, including those not yet allocated."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold: ``BROADCAST_BYTES``, or less if the driver heap is small."""
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(BROADCAST_BYTES.of(spark), max_heap_bytes // _HEAP_PER_BROADCAST_BYTE)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, for jobs that materialise every step.

    Otherwise the shuffle files of all steps stay on disk until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame across the whole cluster.

    AQE sizes partitions by bytes and would coalesce such data into a few tasks. The keys are hashed
    first, or Spark would optimise away this repartition after any shuffle on the same keys.
    """
    return partition_by(rows, xxhash64(*keys))


def partition_by(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` for an expensive join or aggregation, preventing AQE coalescing."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the checkpoint directory and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` like ``checkpoint``, but as Parquet to allow column pruning."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialised DataFrame with its measured row count and size in bytes.

    A loop rebroadcasts the data on each of its ``passes``, which share one broadcast limit.
    """

    frame: DataFrame
    rows: int
    bytes: int
    passes: int = 1

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes * self.passes <= get_broadcast_limit(self.frame.sparkSession)

    def in_loop(self, passes: int) -> SizedDataFrame:
        """Return a copy for a loop that broadcasts this much data about ``passes`` times."""
        return replace(self, passes=passes)

    def select(self, *columns: str | Column) -> SizedDataFrame:
        """Rename or drop columns; the measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))


def measure(rows: DataFrame, *, as_table: bool = False) -> SizedDataFrame:
    """Checkpoint ``rows`` and collect size metrics in the same pass.

    ``as_table`` writes Parquet instead. Iterative self-joins need this because a checkpoint
    inherits the planner's size estimate, which would be squared on every iteration.
    """
    observation = Observation()
    observed_df = rows.observe(observation, *_build_size_aggregates(rows))
    materialised_df = (
        scratch_table(observed_df) if as_table else checkpoint(observed_df)
    )
    return SizedDataFrame(materialised_df, **observation.get)


def measure_stored(rows: DataFrame) -> SizedDataFrame:
    """Measure a DataFrame read directly from a table, without materialising it again."""
    return SizedDataFrame(rows, *rows.agg(*_build_size_aggregates(rows)).first())


def _build_size_aggregates(rows: DataFrame) -> list[Column]:
    row_bytes_sql = " + ".join(map(_estimate_bytes_sql, rows.schema))
    return [
        expr("count(*) AS rows"),
        expr(f"coalesce(sum({row_bytes_sql}), 0) AS bytes"),
    ]


def _estimate_bytes_sql(field: StructField) -> str:
    """Return SQL for a conservative size estimate: an 8-byte slot plus variable-length data."""
    name = f"`{field.name}`"
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes_sql = f"octet_length({name})"
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes_sql = f"8L * array_size({name})"
    elif isinstance(data_type, (ArrayType, MapType, StructType)):
        payload_bytes_sql = f"2L * octet_length(string({name}))"
    else:
        return "8L"
    return f"8L + coalesce({payload_bytes_sql}, 0)"


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to improve cluster utilisation."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
