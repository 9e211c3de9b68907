"""Per-task nearest-neighbour search over a bounded block of candidates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namesieve.vectors.cosine import Vectors, places, to_matrix

# Each candidate belongs to one cell, and each query probes only the cells it lists.
CELL = "cell"
CELLS = "cells"
SEARCH_COLUMNS = ("embedding", CELL, CELLS)

ArrowRows = pa.Table | pa.RecordBatch


@dataclass(frozen=True)
class Ranking:
    """Rules for selecting each query's top-k candidates.

    Attributes:
        k: Maximum number of neighbours per query.
        ties: Candidate columns that break ties in distance, ascending with nulls first.
        one_per: Candidate column to deduplicate on, keeping the best-ranked row per value.
    """

    k: int
    ties: tuple[str, ...]
    one_per: str | None = None


class CandidateBlock:
    """Candidate rows in tie-break order, with the distinct vectors of each cell."""

    def __init__(self, candidates: ArrowRows, ranking: Ranking):
        candidates = sort_rows(pa.table(candidates), ranking.ties)
        self._ranking = ranking
        self._payload = _payload(candidates)
        self._matrix = to_matrix(candidates["embedding"])
        self._positions = dict(_group_rows_by_cell(candidates))
        self._cells: dict[object, tuple[Vectors, np.ndarray]] = {}
        self._rivals = np.arange(len(candidates))
        if ranking.one_per:
            self._rivals = encode(candidates[ranking.one_per])[1]

    def nearest(self, queries: ArrowRows, max_distance: float | np.ndarray) -> pa.Table:
        """Return the top k as query columns, ``neighbour_rank``, candidate columns, ``distance``."""
        empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        results = [empty, *self._search_cells(queries, max_distance)]
        rows, positions, distances = self._best(*map(np.concatenate, zip(*results)))
        left = _payload(queries).take(rows)
        right = self._payload.take(positions)
        return pa.table(
            [
                *left.columns,
                pa.array(places(rows) + 1, pa.int32()),
                *right.columns,
                distances,
            ],
            [*left.column_names, "neighbour_rank", *right.column_names, "distance"],
        )

    def _search_cells(
        self, queries: ArrowRows, max_distance: float | np.ndarray
    ) -> Iterator[tuple]:
        """Yield each cell's top k as arrays of query rows, candidate positions and distances."""
        vectors = Vectors(to_matrix(queries["embedding"]))
        k = self._ranking.k
        # The k nearest vectors may share one deduplication key, so ``one_per`` prunes by cutoff only.
        search_k = None if self._ranking.one_per else k
        cutoffs = np.full(len(vectors), max_distance, np.float64)
        for cell, query_rows in _group_rows_by_cell(queries):
            if cell not in self._positions:
                continue
            distinct, postings = self._cell(cell)
            for rows, columns in vectors.shortlist(
                query_rows, distinct, search_k, cutoffs[query_rows]
            ):
                distances = vectors.distances(rows, distinct, columns)
                positions = postings[columns]
                pair, slot = np.nonzero(
                    (positions >= 0) & (distances <= cutoffs[rows])[:, None]
                )
                rows, positions, distances = self._best(
                    rows[pair], positions[pair, slot], distances[pair]
                )
                yield rows, positions, distances
                # Once a query has k results, its k-th distance is the cutoff for remaining cells.
                is_kth = places(rows) == k - 1
                cutoffs[rows[is_kth]] = distances[is_kth]

    def _best(
        self, rows: np.ndarray, positions: np.ndarray, distances: np.ndarray
    ) -> tuple:
        order = np.lexsort((positions, distances, rows))
        if self._ranking.one_per:
            dedup_keys = (
                rows[order] * len(self._rivals) + self._rivals[positions[order]]
            )
            order = order[np.sort(np.unique(dedup_keys, return_index=True)[1])]
        top_k = order[places(rows[order]) < self._ranking.k]
        return rows[top_k], positions[top_k], distances[top_k]

    def _cell(self, cell: object) -> tuple[Vectors, np.ndarray]:
        """Return a cell's distinct vectors and the first ``k`` positions of each, padded with -1."""
        if cell not in self._cells:
            k = self._ranking.k
            positions = self._positions[cell]
            distinct, vector_ids = encode(_rows_to_binary(self._matrix).take(positions))
            dedup_keys = (
                vector_ids.astype(np.int64) * len(self._rivals)
                + self._rivals[positions]
            )
            first_idx = np.unique(dedup_keys, return_index=True)[1]
            first_idx = first_idx[np.lexsort((first_idx, vector_ids[first_idx]))]
            first_idx = first_idx[places(vector_ids[first_idx]) < k]
            postings = np.full((len(distinct), k), -1)
            postings[vector_ids[first_idx], places(vector_ids[first_idx])] = positions[
                first_idx
            ]
            self._cells[cell] = Vectors(self._matrix[postings[:, 0]]), postings
        return self._cells[cell]


def find_pairs_within(
    queries: ArrowRows, candidates: ArrowRows, max_distance: float
) -> pa.Table:
    """Return same-cell pairs within the cutoff as query columns, candidate columns, ``distance``."""
    vectors = Vectors(to_matrix(queries["embedding"]))
    candidate_matrix = to_matrix(candidates["embedding"])
    queries_by_cell = dict(_group_rows_by_cell(queries))
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for cell, positions in _group_rows_by_cell(candidates):
        members = Vectors(candidate_matrix[positions])
        for rows, columns in vectors.shortlist(
            queries_by_cell.get(cell, []), members, None, max_distance
        ):
            distances = vectors.distances(rows, members, columns)
            in_range = distances <= max_distance
            results.append(
                (rows[in_range], positions[columns[in_range]], distances[in_range])
            )
    rows, positions, distances = map(np.concatenate, zip(*results))
    left = pa.table(_payload(queries).take(rows))
    right = _payload(candidates).take(positions)
    return pa.table(
        [*left.columns, *right.columns, distances],
        [*left.column_names, *right.column_names, "distance"],
    )


def with_nearest_cells(
    batch: pa.RecordBatch, centroids: np.ndarray, num_cells: int
) -> pa.RecordBatch:
    """Append ``cells``: indices of each row's ``num_cells`` nearest centroids, nearest first."""
    vectors = Vectors(to_matrix(batch["embedding"]))
    unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    # Round off floating-point noise that could assign equal vectors to different cells.
    similarities = np.round(vectors.exact @ unit_centroids.T, 12)
    nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :num_cells].astype(
        np.int32
    )
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * nearest.shape[1]
    return batch.append_column(
        CELLS, pa.ListArray.from_arrays(offsets, nearest.ravel())
    )


def sort_rows(table: pa.Table, sort_columns: tuple[str, ...]) -> pa.Table:
    """Sort in Spark's default order: ascending, strings by code point and nulls first."""
    return table.sort_by(
        [(name, "ascending") for name in sort_columns], null_placement="at_start"
    )


def encode(values: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array, returning its distinct values and each element's index."""
    distinct = pc.unique(values)
    return distinct, pc.index_in(values, distinct).to_numpy()


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix row to a fixed-size binary value."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, buffer]
    )


def _payload(rows: ArrowRows) -> ArrowRows:
    return rows.select(
        [name for name in rows.column_names if name not in SEARCH_COLUMNS]
    )


def _group_rows_by_cell(rows: ArrowRows) -> Iterator[tuple[object, np.ndarray]]:
    """Group row indices by cell, ascending. Without a cell column, all rows share one cell."""
    indices = np.arange(rows.num_rows)
    if CELLS in rows.column_names:
        cells = pc.list_flatten(rows[CELLS])
        indices = np.repeat(indices, pc.list_value_length(rows[CELLS]).to_numpy())
    elif CELL in rows.column_names:
        cells = rows[CELL]
    else:
        cells = pa.nulls(rows.num_rows, pa.int32())
    keys, codes = encode(cells)
    grouped = indices[np.argsort(codes, kind="stable")]
    return zip(keys.to_pylist(), np.split(grouped, np.cumsum(np.bincount(codes))[:-1]))
