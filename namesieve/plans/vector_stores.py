"""Vector store maintenance: validation, compaction and indexing."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namesieve.functions.vectors import vector_status
from namesieve.operators.embedding import compact_vectors, filter_valid_vectors
from namesieve.operators.index import VectorIndex, build_ivf
from namesieve.plans.ingest import IngestResult
from namesieve.runtime import run_concurrently
from namesieve.sources.schemas import INT, VECTOR, columns
from namesieve.sources.table import Table

log = logging.getLogger(__name__)

CENTROIDS = columns(list_id=INT, centre=VECTOR)


def validate_vectors(vectors: DataFrame, dimension: int, folder: str) -> IngestResult:
    """Store the rows with a valid ``embedding``, and quarantine the rest with their ``status``."""
    spark = vectors.sparkSession
    with_status = vectors.withColumn(
        "status", vector_status(col("embedding"), dimension)
    )
    valid = Table(spark, f"{folder}/valid")
    quarantine = Table(spark, f"{folder}/quarantine")
    run_concurrently(
        spark,
        lambda: valid.replace(filter_valid_vectors(vectors, dimension)),
        lambda: quarantine.replace(with_status.filter(col("status") != "valid")),
    )
    return IngestResult(valid, quarantine)


def compact_vector_table(table: Table, dimension: int) -> int:
    """Deduplicate an imported vector table in place, keeping one valid vector per name."""
    compacted = compact_vectors(table.read(), dimension)
    return table.replace(compacted.select(col("entity_norm").alias("doc_id"), "*"))


@dataclass(frozen=True)
class IndexUpdate:
    """Counts of input vectors ``added`` to an index and skipped as ``invalid``."""

    added: int
    invalid: int


class StoredIndex:
    """An IVF index stored as two tables. The members table records its centroid table version."""

    def __init__(self, spark: SparkSession, folder: str, folder_per_list: bool = False):
        self.centres = Table(spark, f"{folder}/centres", CENTROIDS)
        self.members = Table(
            spark,
            f"{folder}/members",
            partition_by="list_id" if folder_per_list else None,
        )

    def rebuild(
        self, vectors: DataFrame, dimension: int, lists: int, **properties
    ) -> IndexUpdate:
        """Rebuild the index, skipping and counting invalid vectors."""
        spark = vectors.sparkSession
        input_count, index = run_concurrently(
            spark,
            vectors.count,
            lambda: build_ivf(filter_valid_vectors(vectors, dimension), lists),
        )
        centroids = {
            "list_id": np.arange(len(index.centres)),
            "centre": index.centres.tolist(),
        }
        self.centres.replace(
            spark.createDataFrame(pa.table(centroids), CENTROIDS).coalesce(1)
        )
        added_count = self.members.replace(
            index.members, centres=self.centres.version, **properties
        )
        update = IndexUpdate(added_count, input_count - added_count)
        log.info(
            "indexed %d vectors and left out %d invalid ones",
            update.added,
            update.invalid,
        )
        return update

    def load(self) -> VectorIndex:
        return VectorIndex(self.load_centres(), self.members.read())

    def load_centres(self) -> np.ndarray:
        centroid_rows = sorted(
            self.centres.read(self.members.properties["centres"]).collect()
        )
        return np.array([centroid for _, centroid in centroid_rows])
