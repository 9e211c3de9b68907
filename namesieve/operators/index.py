"""Inverted file (IVF) index: vectors are clustered into lists, and a query probes the nearest few.

See Jégou, Douze and Schmid, TPAMI 2011. The lists come from spherical k-means.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    size,
    struct,
    try_divide,
    zip_with,
)

from namesieve.operators.neighbours import ANY_DISTANCE, NeighbourSearch, QuerySteps
from namesieve.runtime import measure, measure_stored, repartition_for_compute
from namesieve.vectors.block_search import CELL, CELLS, Ranking

DEFAULT_PROBE_FRACTION = 0.1

_KMEANS_PASSES = 10


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. ``centres[i]`` is list ``i``'s centroid; ``members`` have a ``list_id``."""

    centres: np.ndarray
    members: DataFrame

    def probes(self, fraction: float) -> int:
        return probe_count(len(self.centres), fraction)


def probe_count(lists: int, fraction: float) -> int:
    """Return the number of lists to probe for a given fraction of the index, rounded up."""
    return max(1, math.ceil(round(fraction * lists, 9)))


def build_ivf(vectors: DataFrame, lists: int = 100, seed: int = 0) -> VectorIndex:
    """Cluster rows with a valid ``embedding`` into at most ``lists`` lists by cosine distance."""
    # A deterministic row order makes the seeded clustering reproducible.
    ordered = measure(
        repartition_for_compute(vectors, *vectors.columns).sortWithinPartitions(
            "embedding"
        )
    )
    centroids = (
        _fit_centroids(ordered.frame, lists, seed) if ordered.rows else np.empty((0, 0))
    )
    return VectorIndex(centroids, assign_lists(ordered.frame, centroids))


def assign_lists(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the ``list_id`` of the centroid nearest to each ``embedding``."""
    assigned = QuerySteps(centres=centroids).apply(vectors)
    return assigned.withColumn("list_id", col(CELLS)[0]).drop(CELLS)


def _fit_centroids(vectors: DataFrame, lists: int, seed: int) -> np.ndarray:
    # Scale to avoid overflow or underflow when squaring extreme values. Keep max_abs outside the
    # lambda, where it would be recomputed for every element.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    divisors = array_repeat(max_abs, size("embedding"))
    scaled = zip_with("embedding", divisors, lambda value, divisor: value / divisor)
    features = vectors.select(array_to_vector(scaled).alias("features"))
    # KMeans requires k >= 2. A single list holds every vector regardless of its centroid.
    kmeans = KMeans(
        k=max(lists, 2), distanceMeasure="cosine", maxIter=_KMEANS_PASSES, seed=seed
    )
    return np.array(kmeans.fit(features).clusterCenters())[:lists]


def knn_ivf(
    queries: DataFrame,
    index: VectorIndex,
    ranking: Ranking,
    fraction: float = DEFAULT_PROBE_FRACTION,
    max_distance: float = ANY_DISTANCE,
) -> DataFrame:
    """Find each query's nearest neighbours by probing the nearest ``fraction`` of the lists.

    Distances are exact; only neighbours in unprobed lists are missed.
    """
    members = measure_stored(index.members.withColumnRenamed("list_id", CELL))
    search = NeighbourSearch(members, ranking)
    steps = QuerySteps(centres=index.centres, probes=index.probes(fraction))
    return search.nearest(queries, max_distance, steps)


def evaluate_index_recall(
    queries: DataFrame,
    index: VectorIndex,
    ranking: Ranking,
    max_distance: float,
    percentages: Sequence[int] = (1, 5, 10, 25, 100),
) -> DataFrame:
    """Compute the index's recall at each percentage of lists probed.

    A true neighbour is found if and only if its list is probed. A single exact search that records
    each match's position in the query's probe order therefore covers all percentages.
    """
    ordered = QuerySteps(centres=index.centres, probes=index.probes(1.0)).apply(queries)
    search = NeighbourSearch(index.members, ranking)
    ground_truth = search.nearest(
        ordered.withColumnRenamed(CELLS, "list_order"), max_distance
    )
    depths = ground_truth.select(
        array_position("list_order", col("list_id")).alias("depth")
    )
    metrics = [
        struct(
            lit(pct).alias("probe_pct"),
            count("*").alias("true_matches"),
            count_if(col("depth") <= index.probes(pct / 100)).alias("found_matches"),
        )
        for pct in percentages
    ]
    counts = depths.agg(array(*metrics).alias("outcomes")).select(inline("outcomes"))
    return counts.withColumn("recall", try_divide("found_matches", "true_matches"))
