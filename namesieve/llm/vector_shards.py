"""Vector indexes that are built shard by shard, searched block by block, and merged.

Vectors are dealt by hash into shards of bounded size, and each shard's index is one row of flat
arrays, which can be stored as Parquet and searched again later. Each block of queries meets each
shard in a group of its own, and only the best ``k`` rows per query leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from namesieve.operators.joins import lookup_join
from namesieve.operators.ranking import top_per_group
from namesieve.runtime import checkpoint, measure, partition_by

# A shard's arrays by column name. Its ``ids`` ascend, and ``vectors`` is the matrix beside them.
Shard = Mapping[str, np.ndarray]
# From a shard, query ids and query vectors to a row of shard positions (-1: none) and one of scores
# per query.
Search = Callable[[Shard, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_QUERIES_PER_BLOCK = 20_000
_QUERIES_AT_ONCE = 512
# Shards and blocks of long vectors get fewer rows, so that they hold about this many numbers.
_VALUES_PER_PIECE = 4_000_000


def finite_vectors(rows: DataFrame) -> DataFrame:
    """The ``vec_id`` as ``id`` and the ``embedding`` as a ``vector`` of doubles.

    Rows go that have no id, or whose vector is null, empty or holds a null or non-finite value.
    """

    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    vectors = rows.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    return vectors.filter(
        col("id").isNotNull() & (array_size("vector") > 0) & forall("vector", is_finite)
    )


def build_shards(
    vectors: DataFrame,
    shard_rows: int,
    build: Callable[[np.ndarray], Shard],
    columns: str,
) -> DataFrame:
    """A stored row per shard, with the flat arrays (typed in ``columns``) that ``build`` makes."""
    if shard_rows < 1:
        raise ValueError("a shard holds at least one row")

    def index(rows: pa.Table) -> pa.Table:
        ids, matrix = _matrix(rows.sort_by([("id", "ascending"), ("lot", "ascending")]))
        arrays = {"ids": ids, "vectors": matrix, **build(matrix)}
        flat = {name: [values.ravel()] for name, values in arrays.items()}
        return pa.table(
            {"dimension": rows["dimension"][:1], "shard": rows["shard"][:1], **flat}
        )

    kind = vectors.schema["vector"].dataType.simpleString()
    schema = f"dimension int, shard long, ids array<long>, vectors {kind}, {columns}"
    dealt = partition_by(_deal(vectors, shard_rows, "shard"), "dimension", "shard")
    return checkpoint(dealt.groupBy("dimension", "shard").applyInArrow(index, schema))


def search_shards(
    index: DataFrame, queries: DataFrame, search: Search, k: int
) -> DataFrame:
    """Each ``query_id``'s ``k`` best ``vec_id``s over all shards, with ``rank`` and ``score``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    score_type = queries.schema["vector"].dataType.elementType.simpleString()

    def meet(shards: pa.Table, block: pa.Table) -> pa.Table:
        ids, matrix = _matrix(block)
        found = [(ids[:0], ids[:0], matrix.ravel()[:0])]
        if len(shards):
            names = set(shards.column_names) - {"dimension", "shard", "block"}
            shard = {name: shards[name][0].values.to_numpy() for name in names}
            shard["vectors"] = shard["vectors"].reshape(len(shard["ids"]), -1)
            for start in range(0, len(ids), _QUERIES_AT_ONCE):
                some = slice(start, start + _QUERIES_AT_ONCE)
                places, scores = search(shard, ids[some], matrix[some])
                filled = np.nonzero(places >= 0)
                found.append(
                    (ids[some][filled[0]], shard["ids"][places[filled]], scores[filled])
                )
        return pa.table(
            [*map(np.concatenate, zip(*found))], ["query_id", "vec_id", "score"]
        )

    blocks = _deal(queries, _QUERIES_PER_BLOCK, "block")
    keys = ("dimension", "shard", "block")
    shards_side = partition_by(_once_per(index, blocks, "block"), *keys).groupBy(*keys)
    blocks_side = partition_by(_once_per(blocks, index, "shard"), *keys).groupBy(*keys)
    candidates = shards_side.cogroup(blocks_side).applyInArrow(
        meet, f"query_id long, vec_id long, score {score_type}"
    )
    best = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return best.select("query_id", "rank", "vec_id", "score")


def best_first(
    places: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row; ties go to the earlier place, and -1 comes last."""
    order = np.lexsort((places, -scores, places < 0), axis=1)[:, :k]
    return np.take_along_axis(places, order, 1), np.take_along_axis(scores, order, 1)


def _deal(vectors: DataFrame, rows: int, piece: str) -> DataFrame:
    """The distinct rows with their ``dimension``, and a ``piece`` of about ``rows`` rows in it."""
    described = {"dimension": size("vector"), "lot": xxhash64("id", "vector")}
    distinct = checkpoint(vectors.distinct().withColumns(described))
    room = least(lit(rows), ceil(_VALUES_PER_PIECE / col("dimension")))
    counts = distinct.groupBy("dimension").agg(ceil(count("*") / room).alias("pieces"))
    dealt = lookup_join(distinct, counts, "dimension")
    return dealt.withColumn(piece, pmod("lot", "pieces")).drop("pieces")


def _once_per(rows: DataFrame, other: DataFrame, piece: str) -> DataFrame:
    """Repeat each row for every ``piece`` that ``other`` has of the same dimension."""
    last = measure(other.groupBy("dimension").agg(F.max(piece).alias(piece)))
    numbers = sequence(lit(0).cast("long"), piece)
    return lookup_join(rows, last, "dimension").withColumn(piece, explode(numbers))


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return rows["id"].to_numpy(), values.reshape(
        len(rows), len(values) // max(len(rows), 1)
    )
