"""Nearest-neighbour joins by cosine distance.

Tasks compare vectors block by block and emit only the top ``k`` rows per query. The join strategy
depends on the size of the candidate set. A small set is broadcast and searched within the existing
query partitions. A large set stays on the executors: both sides are packed into bounded blocks and
cross joined. A very large index is instead shuffled by cell and cogrouped with the queries in
tiles, where a tile is one query block and one candidate block of the same cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from namesieve.operators.joins import lookup_join, union_all
from namesieve.operators.ranking import top_per_group
from namesieve.runtime import (
    BROADCAST_BYTES,
    VECTORS_PER_BLOCK,
    SizedDataFrame,
    checkpoint,
    measure,
    partition_by,
)
from namesieve.sources.schemas import DOUBLE, INT, VECTOR, columns, create_empty_df
from namesieve.vectors.block_search import (
    CELL,
    CELLS,
    SEARCH_COLUMNS,
    CandidateBlock,
    Ranking,
    find_pairs_within,
    sort_rows,
    with_nearest_cells,
)
from namesieve.vectors.cosine import places
from namesieve.vectors.models import TextModel, embed_batches, split_batches
from namesieve.vectors.packing import downcast_vectors, pack_blocks, search_blocks

# The maximum possible cosine distance.
ANY_DISTANCE = 2.0

# Maximum number of blocks to broadcast or to split an index into. Each is compared with all queries.
_MAX_PASSES = 32

# Target bytes of packed candidates per cross join task.
_PACKED_BYTES_PER_TASK = 16 * 1024 * 1024


@dataclass(frozen=True)
class QuerySteps:
    """Query preprocessing that runs inside the search tasks, so that vectors stay in Python.

    If ``model`` is set, the ``text`` column is embedded and rows that fail to embed are dropped. If
    ``centres`` is set, each query is assigned the cells of its ``probes`` nearest centroids.
    """

    model: TextModel | None = None
    text: str = "entity_norm"
    centres: np.ndarray | None = None
    probes: int = 1

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches)
        for batch in (
            embed_batches(batches, self.model, self.text) if self.model else batches
        ):
            if self.model:
                has_embedding = pc.greater(pc.list_value_length(batch["embedding"]), 0)
                batch = (
                    batch.filter(has_embedding) if has_embedding.false_count else batch
                )
            if not batch.num_rows:
                continue
            if self.centres is not None:
                batch = with_nearest_cells(batch, self.centres, self.probes)
            yield batch

    def apply(self, queries: DataFrame) -> DataFrame:
        """Apply the preprocessing steps as a standalone transformation."""
        added_cols = {"embedding": VECTOR} if self.model else {}
        if self.centres is not None:
            added_cols[CELLS] = ArrayType(INT)
        return (
            queries.mapInArrow(self.run, columns(queries.schema, **added_cols))
            if added_cols
            else queries
        )


class NeighbourSearch:
    """A nearest-neighbour search that prepares its candidates once for reuse across query sets.

    Every candidate needs a valid ``embedding``. The search is exact unless the candidates have a
    ``cell`` column, in which case each query searches only the cells in its ``cells`` array.
    """

    def __init__(self, candidates: DataFrame | SizedDataFrame, ranking: Ranking):
        if isinstance(candidates, DataFrame):
            candidates = measure(candidates)
        self._candidates = candidates
        self._ranking = ranking
        self._blocks = _broadcast_blocks(candidates) if candidates.rows else []
        is_large = candidates.rows and not self._blocks
        self._packed = _pack_candidates(candidates) if is_large else None

    def nearest(
        self,
        queries: DataFrame,
        max_distance: float = ANY_DISTANCE,
        steps: QuerySteps = QuerySteps(),
    ) -> DataFrame:
        """Find the nearest candidates for each query.

        Returns the query columns, ``neighbour_rank``, the candidate columns and ``distance``. The
        non-vector columns form the query key, so together they must be unique.
        """
        candidates = self._candidates.frame
        ranking = self._ranking
        schema = _result_schema(queries, candidates)
        if not self._candidates.rows:
            return create_empty_df(queries.sparkSession, schema)
        if self._packed is not None:
            query_blocks = _pack_vectors(queries, steps)
            candidate_blocks = self._packed.toDF("offered").hint("shuffle_replicate_nl")
            block_pairs = query_blocks.frame.repartition(
                max(query_blocks.rows, 1)
            ).crossJoin(candidate_blocks)
            results = block_pairs.mapInArrow(
                lambda batches: search_blocks(batches, ranking, max_distance), schema
            )
            return _merge_partial_results(results, queries, ranking)
        if not self._blocks:
            prepared_queries = checkpoint(steps.apply(queries))
            return _search_in_tiles(prepared_queries, candidates, ranking, max_distance)
        if len(self._blocks) > 1 and steps.model:
            queries, steps = checkpoint(steps.apply(queries)), QuerySteps()

        def search_broadcast_block(broadcast: Broadcast) -> DataFrame:
            def search_partition(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                block = None
                for batch in steps.run(batches):
                    block = block or CandidateBlock(broadcast.value, ranking)
                    yield from block.nearest(batch, max_distance).to_batches()

            return queries.mapInArrow(search_partition, schema)

        results = union_all(map(search_broadcast_block, self._blocks))
        return (
            results
            if len(self._blocks) == 1
            else _merge_partial_results(results, queries, ranking)
        )


def _broadcast_blocks(candidates: SizedDataFrame) -> list[Broadcast]:
    """Collect and broadcast candidates one block at a time, or return ``[]`` if too large."""
    df, num_blocks = candidates.frame, 1
    if not candidates.fits_broadcast:
        num_blocks = _block_count(candidates)
        if num_blocks > _MAX_PASSES or candidates.bytes > BROADCAST_BYTES.default:
            return []
    block_id = pmod(xxhash64(*df.columns), lit(num_blocks))
    blocks = (df.filter(block_id == i).toArrow() for i in range(num_blocks))
    # Every Python worker holds a block in memory, and each of its tasks makes working copies of it.
    sc = df.sparkSession.sparkContext
    return [sc.broadcast(downcast_vectors(block)) for block in blocks if block.num_rows]


def _block_count(vectors: SizedDataFrame) -> int:
    return math.ceil(vectors.rows / VECTORS_PER_BLOCK.of(vectors.frame.sparkSession))


def _pack_candidates(candidates: SizedDataFrame) -> DataFrame | None:
    """Pack candidates into blocks, or return ``None`` for an index better searched by cell."""
    num_blocks = _block_count(candidates)
    if num_blocks > _MAX_PASSES and CELL in candidates.frame.columns:
        return None
    packed = _pack_vectors(candidates.frame.repartition(num_blocks), QuerySteps())
    return packed.frame.repartition(math.ceil(packed.bytes / _PACKED_BYTES_PER_TASK))


def _pack_vectors(vectors: DataFrame, steps: QuerySteps) -> SizedDataFrame:
    block_size = VECTORS_PER_BLOCK.of(vectors.sparkSession)
    packed = vectors.mapInArrow(
        lambda batches: pack_blocks(steps.run(batches), block_size), "block binary"
    )
    return measure(packed)


def range_search(
    queries: SizedDataFrame, candidates: DataFrame, max_distance: float
) -> DataFrame:
    """Join each query to all candidates in its ``cells`` that are within ``max_distance``.

    A small query set is broadcast to avoid shuffling the candidates.
    """
    schema = columns(_payload(queries.frame), _payload(candidates), distance=DOUBLE)
    if not queries.rows:
        return create_empty_df(candidates.sparkSession, schema)
    if not queries.fits_broadcast:
        return _cogroup_tiles(
            queries.frame,
            candidates,
            lambda a, b: find_pairs_within(a, b, max_distance),
            schema,
        )
    broadcast = candidates.sparkSession.sparkContext.broadcast(queries.frame.toArrow())

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_pairs_within(
                broadcast.value, batch, max_distance
            ).to_batches()

    return candidates.mapInArrow(search_partition, schema)


def nearest_among_many(
    queries: DataFrame, candidates: DataFrame, k: int, key_col: str
) -> DataFrame:
    """Find neighbours like :meth:`NeighbourSearch.nearest`, for few queries and many candidates.

    Candidates must be unique by ``key_col``. If the queries fit in a broadcast, the candidates are
    not shuffled and each task keeps a local top ``k`` per query.
    """
    spark = queries.sparkSession
    schema = _result_schema(queries, candidates)
    sized_queries = measure(queries)
    ranking = Ranking(k, (key_col,))
    if not sized_queries.rows:
        return create_empty_df(spark, schema)
    if not sized_queries.fits_broadcast:
        return _search_in_tiles(
            sized_queries.frame, checkpoint(candidates), ranking, ANY_DISTANCE
        )
    query_table = sized_queries.frame.toArrow()
    broadcast = spark.sparkContext.broadcast(
        query_table.append_column("_query", [np.arange(len(query_table))])
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = []
        for batch in batches:
            top_k.append(
                CandidateBlock(batch, ranking).nearest(broadcast.value, ANY_DISTANCE)
            )
            ranked = sort_rows(pa.concat_tables(top_k), ("_query", "distance", key_col))
            top_k = [ranked.filter(places(ranked["_query"].to_numpy()) < k)]
        for result in top_k:
            yield from result.drop_columns("_query").to_batches()

    return _merge_partial_results(
        candidates.mapInArrow(search_partition, schema), queries, ranking
    )


def _search_in_tiles(
    queries: DataFrame, candidates: DataFrame, ranking: Ranking, max_distance: float
) -> DataFrame:
    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return CandidateBlock(candidate_block, ranking).nearest(
            query_block, max_distance
        )

    partial_results = _cogroup_tiles(
        queries, candidates, search_tile, _result_schema(queries, candidates)
    )
    return _merge_partial_results(partial_results, queries, ranking)


def _cogroup_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``search_fn`` to every pair of query and candidate blocks within each cell."""
    if CELL in candidates.columns:
        cell_queries = queries.withColumn(CELL, explode(CELLS)).drop(CELLS)
    else:
        cell_queries, candidates = (
            df.withColumn(CELL, lit(0)) for df in (queries, candidates)
        )
    block_counts = measure(
        blocks_per_cell(cell_queries, "_query_blocks").join(
            blocks_per_cell(candidates, "_candidate_blocks"), CELL
        )
    )
    tile_keys = [CELL, "_query_block", "_candidate_block"]

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tiled = lookup_join(df, block_counts, CELL).select(
            *df.columns,
            pmod(xxhash64(*_payload(df).names), f"_{side}_blocks").alias(
                f"_{side}_block"
            ),
            explode_block_ids(f"_{other_side}_blocks").alias(f"_{other_side}_block"),
        )
        return partition_by(tiled, *tile_keys)

    def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not query_block.num_rows or not candidate_block.num_rows:
            return pa.table({})
        return search_fn(
            query_block.drop_columns(tile_keys), candidate_block.drop_columns(tile_keys)
        )

    query_tiles = partition_by_tile(cell_queries, "query", "candidate").groupBy(
        *tile_keys
    )
    candidate_tiles = partition_by_tile(candidates, "candidate", "query").groupBy(
        *tile_keys
    )
    return query_tiles.cogroup(candidate_tiles).applyInArrow(process_tile, schema)


def blocks_per_cell(df: DataFrame, output_col: str) -> DataFrame:
    """Count the blocks needed per cell so that each block fits in a task's memory."""
    block_size = VECTORS_PER_BLOCK.of(df.sparkSession)
    return df.groupBy(CELL).agg(ceil(count("*") / block_size).alias(output_col))


def explode_block_ids(count_col: str) -> Column:
    """Generate one row per block ID, from 0 up to but excluding the value of ``count_col``."""
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


def _merge_partial_results(
    partial_results: DataFrame, queries: DataFrame, ranking: Ranking
) -> DataFrame:
    query_keys = _payload(queries).names
    order_by = ["distance", *ranking.ties]
    if ranking.one_per:
        partial_results = top_per_group(
            partial_results, [*query_keys, ranking.one_per], order_by
        )
    return top_per_group(
        partial_results, query_keys, order_by, ranking.k, "neighbour_rank"
    )


def _payload(df: DataFrame) -> StructType:
    return columns(
        **{f.name: f.dataType for f in df.schema if f.name not in SEARCH_COLUMNS}
    )


def _result_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    ranked_query_schema = columns(_payload(queries), neighbour_rank=INT)
    return columns(ranked_query_schema, _payload(candidates), distance=DOUBLE)
