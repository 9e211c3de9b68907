"""A vector index over all news names, for screening a watchlist entry without a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from namesieve.functions.vectors import is_valid_vector
from namesieve.operators.embedding import compact_vectors, filter_valid_vectors
from namesieve.operators.index import DEFAULT_PROBE_FRACTION, assign_lists, probe_count
from namesieve.operators.neighbours import QuerySteps, range_search
from namesieve.plans.vector_stores import IndexUpdate, StoredIndex
from namesieve.runtime import measure
from namesieve.vectors.block_search import CELL, CELLS


class NameIndex:
    """An inverted file (IVF) index of name vectors, partitioned by inverted list."""

    def __init__(
        self, spark: SparkSession, folder: str, dimension: int, lists: int = 100
    ):
        self.stored = StoredIndex(spark, folder, folder_per_list=True)
        self._dimension, self._lists = dimension, lists

    def add(self, name_vectors: DataFrame) -> IndexUpdate:
        """Index one valid vector per new name. The first batch determines the centroids."""
        is_valid = is_valid_vector(col("embedding"), self._dimension)
        invalid_count = name_vectors.filter(~is_valid).count()
        names = compact_vectors(name_vectors, self._dimension).select(
            "entity_norm", "embedding"
        )
        members = self.stored.members
        if members.is_empty:
            return IndexUpdate(
                self.stored.rebuild(names, self._dimension, self._lists).added,
                invalid_count,
            )
        new_names = names.join(
            members.read().select("entity_norm"), "entity_norm", "left_anti"
        )
        return IndexUpdate(
            members.append(assign_lists(new_names, self.stored.load_centres())),
            invalid_count,
        )

    def search(
        self,
        texts: DataFrame,
        max_distance: float,
        fraction: float = DEFAULT_PROBE_FRACTION,
    ) -> DataFrame:
        """Find names within ``max_distance`` of each text in its nearest ``fraction`` of lists.

        ``texts`` must have an ``embedding`` column; invalid vectors match nothing. Only lists
        probed by at least one text are read.
        """
        centroids = self.stored.load_centres()
        valid_texts = filter_valid_vectors(texts, self._dimension).filter(
            lit(len(centroids) > 0)
        )
        steps = QuerySteps(
            centres=centroids, probes=probe_count(len(centroids), fraction)
        )
        queries = measure(steps.apply(valid_texts))
        probed_ids = [
            list_id
            for (list_id,) in queries.frame.select(explode(CELLS)).distinct().collect()
        ]
        names = self.stored.members.read_partitions(probed_ids).withColumnRenamed(
            "list_id", CELL
        )
        return range_search(queries, names, max_distance)
