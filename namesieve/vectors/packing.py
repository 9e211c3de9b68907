"""Serialise vector blocks as single compressed values that Spark can join cheaply."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

from namesieve.vectors.block_search import CandidateBlock, Ranking, ArrowRows
from namesieve.vectors.cosine import to_matrix
from namesieve.vectors.counts import as_counts

# Flush a block of high-dimensional vectors once it exceeds this size, regardless of row count.
_BLOCK_BYTES = 8 * 1024 * 1024


def pack_blocks(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Losslessly pack batches into binary ``block`` values of at most ``max_rows`` rows each."""
    buffer, num_rows, num_bytes = [], 0, 0
    for remaining in (downcast_vectors(batch) for batch in batches if batch.num_rows):
        while remaining.num_rows:
            if buffer and (
                num_rows == max_rows
                or num_bytes > _BLOCK_BYTES
                or remaining.schema != buffer[0].schema
            ):
                yield _packed(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
            chunk = remaining[: max_rows - num_rows]
            remaining = remaining[max_rows - num_rows :]
            buffer = [*buffer, chunk]
            num_rows = num_rows + chunk.num_rows
            num_bytes = num_bytes + chunk.nbytes
    if buffer:
        yield _packed(buffer)


def search_blocks(
    batches: Iterable[pa.RecordBatch], ranking: Ranking, max_distance: float
) -> Iterator[pa.RecordBatch]:
    """Search (query block, candidate block) pairs. The caller must merge the partial results."""
    pairs = (pair for batch in batches for pair in zip(*batch.columns))
    for query_block, group in groupby(pairs, lambda pair: pair[0].as_py()):
        blocks = (
            CandidateBlock(_unpack_block(candidate_block.as_py()), ranking)
            for _, candidate_block in group
        )
        yield from _find_nearest_across_blocks(
            _unpack_block(query_block), blocks, ranking, max_distance
        ).to_batches()


def _find_nearest_across_blocks(
    queries: pa.Table,
    blocks: Iterable[CandidateBlock],
    ranking: Ranking,
    max_distance: float,
) -> pa.Table:
    """Return each block's neighbours, pruned by a running top-``k`` distance bound per query."""
    queries = queries.append_column("_query", [np.arange(len(queries))])
    best_distances = np.full((len(queries), ranking.k), max_distance, np.float64)
    results = []
    for block in blocks:
        neighbours = block.nearest(queries, best_distances[:, -1])
        distances = np.full_like(best_distances, np.inf)
        indices = (
            neighbours["_query"].to_numpy(),
            neighbours["neighbour_rank"].to_numpy() - 1,
        )
        distances[indices] = neighbours["distance"].to_numpy()
        if ranking.one_per:
            # Neighbours from different blocks may share a deduplication key, so they cannot be
            # counted together towards k.
            best_distances = np.minimum(best_distances, distances)
        else:
            best_distances = np.sort(np.hstack([best_distances, distances]))[
                :, : ranking.k
            ]
        neighbours = pa.concat_tables([*results, neighbours])
        results = [
            neighbours.filter(
                neighbours["distance"].to_numpy()
                <= best_distances[neighbours["_query"].to_numpy(), -1]
            )
        ]
    return results[0].drop_columns("_query")


def downcast_vectors(rows: ArrowRows) -> ArrowRows:
    """Downcast embeddings to one byte per value if they contain only small counts."""
    counts = as_counts(to_matrix(rows["embedding"]))
    if counts is None:
        return rows
    vectors = pa.FixedSizeListArray.from_arrays(counts.ravel(), counts.shape[1])
    return rows.drop_columns("embedding").append_column("embedding", vectors)


def _packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as writer:
        writer.write_table(pa.Table.from_batches(batches).combine_chunks())
    return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _unpack_block(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(block).read_all()
