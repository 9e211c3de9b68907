"""Cluster spelling variants of news entities with a similarity self-join on name vectors.

Locality-sensitive hashing assigns each vector to the buckets of its few nearest random directions
(Eshghi and Rajaram, KDD 2008), and vectors are compared by matrix multiplication within each
bucket. The number of directions grows with the number of names, but each vector is always shuffled
the same number of times. A task emits one edge per vector, however many pairs are similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    max_by,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from namesieve.graph.components import connected_components, union_components
from namesieve.operators.joins import lookup_join
from namesieve.operators.neighbours import blocks_per_cell, explode_block_ids
from namesieve.runtime import (
    VECTORS_PER_BLOCK,
    SizedDataFrame,
    checkpoint,
    measure,
    partition_by,
)
from namesieve.vectors.block_search import CELL, CELLS
from namesieve.vectors.cosine import Vectors, to_matrix

# Number of vector-direction dot products a task holds in memory at a time.
_PRODUCTS_PER_BATCH = 4_000_000

# Number of rows of a tile compared first, to detect any large cluster of near duplicates.
_SCOUTS = 64

# Rows per chunk in a block's self-comparison. Each chunk is compared with itself and later rows.
_STRIP = 1024


def cluster_name_variants(
    name_vectors: DataFrame, max_distance: float = 0.10, probes: int = 8
) -> DataFrame:
    """Cluster names by single linkage, connecting vectors within ``max_distance`` of each other.

    ``name_vectors`` must have one valid ``embedding`` per ``entity_norm``. Every edge is verified,
    so there are no false positives. Each vector is assigned to ``probes`` buckets. With the
    defaults, recall for pairs right at the threshold is 98% among 100 million names, and higher
    for closer pairs or fewer names.
    """
    vectors = measure(
        name_vectors.select(col("entity_norm").alias("node"), "embedding")
    )
    nodes = vectors.frame.select("node")
    bucketed = _hash_into_buckets(vectors, probes)

    # Buckets too large for one task are split into blocks and first compared only within those.
    oversized = measure(blocks_per_cell(bucketed, "blocks").filter(col("blocks") > 1))
    block_id = zeroifnull(pmod(xxhash64("node", CELL), "blocks"))
    blocked = lookup_join(bucketed, oversized, CELL, "left")
    intra_block_links = _link_tiles(
        blocked.withColumns({"own": block_id, "other": block_id}), max_distance
    )
    clusters = connected_components(nodes, intra_block_links)
    if oversized.rows:
        assignments = clusters.select("group", "node")
        members = checkpoint(
            lookup_join(bucketed, oversized, CELL, "left_semi").join(
                assignments, "node"
            )
        )
        inter_block_links = _link_tiles(_build_candidate_tiles(members), max_distance)
        clusters = connected_components(nodes, inter_block_links.union(assignments))
    return clusters.toDF("entity_norm", "canonical_name", "cluster_size")


def _hash_into_buckets(vectors: SizedDataFrame, probes: int) -> DataFrame:
    """Return one row per ``node`` and bucket, with vectors ``packed`` as bytes to shuffle fast."""
    # This bucket count balances the cost of hashing a vector against that of comparing it.
    num_buckets = math.ceil(probes * max(math.sqrt(vectors.rows) / 2, 1))

    def add_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["embedding"])
            samples = np.random.default_rng(0).standard_normal(
                (num_buckets, matrix.shape[1])
            )
            directions, num_chunks = (
                Vectors(samples).unit,
                len(matrix) * num_buckets // _PRODUCTS_PER_BATCH + 1,
            )
            buckets = [
                closest
                for chunk in np.array_split(Vectors(matrix).unit, num_chunks)
                for closest in np.argpartition(chunk @ directions.T, -probes)[
                    :, -probes:
                ].copy()
            ]
            packed = pa.array([row.tobytes() for row in matrix], pa.binary())
            yield pa.record_batch(
                {"node": batch["node"], "packed": packed, CELLS: buckets}
            )

    schema = f"node string, packed binary, {CELLS} array<long>"
    hashed = checkpoint(vectors.frame.mapInArrow(add_hashes, schema))
    return hashed.select("node", "packed", explode(CELLS).alias(CELL))


def _build_candidate_tiles(members: DataFrame) -> DataFrame:
    """Split oversized buckets into blocks and pair the blocks that could produce a new edge.

    Vectors already in the same ``group`` need no comparison, so blocks of a bucket's largest group
    are paired only with blocks outside it. This keeps the cost linear for large clusters of near
    duplicates.
    """
    block_size = VECTORS_PER_BLOCK.of(members.sparkSession)
    group_sizes = members.groupBy(CELL, "group").count()
    layout = group_sizes.groupBy(CELL).agg(
        max_by("group", "count").alias("largest"),
        ceil(F.max("count") / block_size).alias("inside"),
        ceil((F.sum("count") - F.max("count")) / block_size).alias("outside"),
    )
    in_largest = col("group") == col("largest")
    num_outside_blocks = col("outside")
    block_id = when(
        in_largest, num_outside_blocks + pmod(xxhash64("node"), "inside")
    ).otherwise(pmod(xxhash64("node"), num_outside_blocks))
    num_paired_blocks = when(in_largest, num_outside_blocks).otherwise(
        num_outside_blocks + col("inside")
    )
    blocked = lookup_join(members, layout.filter(num_outside_blocks > 0), CELL)
    blocked = blocked.withColumns({"own": block_id, "partners": num_paired_blocks})
    return blocked.withColumn("other", explode_block_ids("partners"))


def _link_tiles(rows: DataFrame, max_distance: float) -> DataFrame:
    """Compare each row's ``own`` block with its ``other`` block, which may be the same."""
    block_pair = (
        least("own", "other").alias("low"),
        greatest("own", "other").alias("high"),
    )
    tile_keys = (CELL, "low", "high")
    return (
        partition_by(
            rows.select("node", "packed", "own", CELL, *block_pair), *tile_keys
        )
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda rows: _link_tile(rows, max_distance), "left string, right string"
        )
    )


def _link_tile(tile: pa.Table, max_distance: float) -> pa.Table:
    """Link each vector to the root of its connected component within the tile."""
    matrix = np.frombuffer(b"".join(tile["packed"].to_pylist())).reshape(len(tile), -1)
    vectors = Vectors(matrix)
    roots = np.arange(len(tile))
    block_ids = tile["own"].to_numpy()

    def union_similar(query_ids: np.ndarray, target_ids: np.ndarray) -> None:
        if not len(target_ids):
            return
        targets = Vectors(matrix[target_ids])
        for rows, columns in vectors.shortlist(query_ids, targets, None, max_distance):
            is_disjoint = roots[rows] != roots[target_ids[columns]]
            rows = rows[is_disjoint]
            columns = columns[is_disjoint]
            is_match = vectors.distances(rows, targets, columns) <= max_distance
            union_components(roots, rows[is_match], target_ids[columns[is_match]])

    low, high = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    union_similar(low[:_SCOUTS], high)
    in_largest = roots == np.bincount(roots).argmax()
    low_rest = low[~in_largest[low]]
    high_rest = high[~in_largest[high]]
    union_similar(low[in_largest[low]], high_rest)
    if np.array_equal(low, high):
        for start in range(0, len(low_rest), _STRIP):
            union_similar(low_rest[start : start + _STRIP], low_rest[start:])
    else:
        union_similar(low_rest, high)
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        {
            "left": tile["node"].take(roots[non_roots]),
            "right": tile["node"].take(non_roots),
        }
    )
