"""Exact top-k search by integer inner product in M-trees (Ciaccia, Patella and Zezula, 1997).

An inner product is no metric. But if every vector gets one more coordinate that brings it to the
length of the longest, and a query gets 0 there, then a higher product means a smaller Euclidean
distance (Bachrach et al., 2014). The trees prune by that distance, with a margin for rounding, and
rank by the exact integer product.
"""

from __future__ import annotations

from collections import deque
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, floor, lit, transform

from namesieve.llm.vector_shards import (
    Shard,
    best_first,
    build_shards,
    finite_vectors,
    search_shards,
)

# A page is a row of entries: a shard position (-1: unused), its distance to the page's routing
# object, and for a routing entry its covering radius and its child page (-1: a data entry).
_PAGES = (
    "page_shape array<long>, objects array<long>, parent_distances array<double>,"
    " radii array<double>, children array<long>"
)
# Distances come from roots of rounded squares, and are trusted to this share of the lengths.
_MARGIN = 1e-6


def build_mtrees(
    rows: DataFrame, scale: int = 256, shard_rows: int = 10_000, page_size: int = 64
) -> DataFrame:
    """Index each ``embedding`` under its ``vec_id``, with every component x as floor(scale * x).

    Returns a row per shard. Rows take no part that lack an id, whose vector is null, empty or holds
    a null or non-finite value, or is so long that its products might not fit 64 bits. Rows with
    equal id and quantised vector count once. Other columns are ignored; no rows give an empty
    index.
    """
    if page_size < 2:
        raise ValueError("a page holds at least two entries")
    load = partial(bulk_load, page_size=page_size)
    return build_shards(_quantised(rows, scale), shard_rows, load, _PAGES)


def exact_top_k(
    index: DataFrame, queries: DataFrame, k: int, scale: int = 256
) -> DataFrame:
    """The ``k`` highest products of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries are read like the indexed rows. Candidates are all rows of the same dimension with
    another id, and ties go to the smaller ``vec_id``. Queries that share an id share one ranking.
    """
    return search_shards(index, _quantised(queries, scale), partial(_search, k=k), k)


def _quantised(rows: DataFrame, scale: int) -> DataFrame:
    square = aggregate(
        "vector", lit(0.0), lambda sum_, x: sum_ + F.pow(F.abs(x) * scale + 1, 2)
    )
    fitting = finite_vectors(rows).filter(square < 2.0**63)
    return fitting.withColumn("vector", transform("vector", lambda x: floor(x * scale)))


def bulk_load(vectors: np.ndarray, page_size: int) -> Shard:
    """Build the pages from the top: draw routing objects, and hand each row to the nearest."""
    squares = _squares(vectors)
    points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
    draw, pages = np.random.default_rng(0), []
    waiting = deque([(np.arange(len(points)), 0)])
    while waiting:
        members, router = waiting.popleft()
        entries = [(member, 0.0, -1) for member in members[:page_size]]
        if len(members) > page_size:
            entries = []
            for pivot, covered in _split(points, members, page_size, draw):
                radius = np.linalg.norm(points[covered] - points[pivot], axis=1).max()
                entries.append((pivot, radius, len(pages) + 1 + len(waiting)))
                waiting.append((covered, pivot))
        objects, radii, children = zip(
            *entries, *[(-1, 0.0, -1)] * (page_size - len(entries))
        )
        to_router = np.linalg.norm(points[[*objects]] - points[router], axis=1)
        pages.append((objects, to_router, radii, children))
    names = ("objects", "parent_distances", "radii", "children")
    arrays = dict(zip(names, map(np.array, zip(*pages))))
    return {"page_shape": np.array([len(pages), page_size]), **arrays}


def _split(
    points: np.ndarray, members: np.ndarray, page_size: int, draw: np.random.Generator
) -> list[tuple[int, np.ndarray]]:
    """Routing objects for too many ``members``, each with those that it covers."""
    count = min(page_size, -(-3 * len(members) // (2 * page_size)))
    pivots = draw.choice(members, count, replace=False)
    nearest = np.argmax(points[members] @ points[pivots].T, axis=1)
    if np.bincount(nearest).max() > 0.9 * len(members):
        # Copies of one vector are equally near to everything, and are simply dealt out.
        return [(part[0], part) for part in np.array_split(members, count)]
    return [
        (pivots[number], members[nearest == number]) for number in np.unique(nearest)
    ]


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors).astype(np.float64)


def _search(shard: Shard, ids: np.ndarray, queries: np.ndarray, k: int):
    search = BestFirstSearch(shard, ids, queries, k)
    search.run()
    return search.places, search.scores


class BestFirstSearch:
    """Many searches of one tree in step: in each step, every query opens its most promising page.

    ``computed`` counts the products that were needed.
    """

    def __init__(self, shard: Shard, ids: np.ndarray, queries: np.ndarray, k: int):
        self._shard = shard
        self._ids = ids
        self._queries = queries
        longest = _squares(shard["vectors"]).max()
        own = _squares(queries)
        self._both_squares = own + longest
        self._margin = _MARGIN * (np.sqrt(own) + np.sqrt(longest))
        self.places = np.full((len(queries), k), -1)
        self.scores = np.zeros((len(queries), k), np.int64)
        self.computed = len(queries)

        # The priority queues: per query and waiting page, the least distance of anything below it.
        self._queue = np.full((len(queries), shard["page_shape"][0]), np.inf)
        self._queue[:, 0] = 0
        self._to_router = np.zeros_like(self._queue)
        self._to_router[:, 0] = self._distance(
            slice(None), queries @ shard["vectors"][0]
        )
        # How far off a row may be to still get into the result.
        self._reach = np.full(len(queries), np.finfo(float).max)

    def run(self) -> None:
        active = np.arange(len(self._queries))
        while len(active):
            pages = self._queue[active].argmin(axis=1)
            promising = self._queue[active, pages] <= self._reach[active]
            active = active[promising]
            pages = pages[promising]
            self._queue[active, pages] = np.inf
            self._open(active, pages)

    def _open(self, active: np.ndarray, pages: np.ndarray) -> None:
        objects, stored, radii, children = (
            self._shard[name].reshape(self._shard["page_shape"])[pages]
            for name in ("objects", "parent_distances", "radii", "children")
        )
        # The triangle inequality rules entries out before their product is computed.
        least = np.abs(self._to_router[active, pages][:, None] - stored) - radii
        row, slot = np.nonzero((objects >= 0) & (least <= self._reach[active][:, None]))
        query = active[row]
        place = objects[row, slot]
        child = children[row, slot]
        scores = np.einsum(
            "ij,ij->i", self._queries[query], self._shard["vectors"][place]
        )
        distances = self._distance(query, scores)
        self.computed += len(scores)

        routing = child >= 0
        self._to_router[query[routing], child[routing]] = distances[routing]
        self._queue[query[routing], child[routing]] = (distances - radii[row, slot])[
            routing
        ]

        foreign = self._shard["ids"][place] != self._ids[query]
        good = ~routing & foreign & (distances <= self._reach[query])
        self._admit(query[good], slot[good], place[good], scores[good])

    def _admit(
        self, query: np.ndarray, slot: np.ndarray, place: np.ndarray, score: np.ndarray
    ):
        changed, row = np.unique(query, return_inverse=True)
        k = self.places.shape[1]
        room = ((0, 0), (0, slot.max(initial=0) + 1))
        places = np.pad(self.places[changed], room, constant_values=-1)
        scores = np.pad(self.scores[changed], room)
        places[row, k + slot], scores[row, k + slot] = place, score
        self.places[changed], self.scores[changed] = best_first(places, scores, k)
        full = changed[self.places[changed, -1] >= 0]
        self._reach[full] = (
            self._distance(full, self.scores[full, -1]) + self._margin[full]
        )

    def _distance(self, query: np.ndarray | slice, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._both_squares[query] - 2.0 * scores, 0))
