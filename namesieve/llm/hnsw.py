"""Approximate nearest neighbours by inner product, in one HNSW graph per shard.

A hierarchical navigable small-world graph (Malkov and Yashunin, 2018) has layers of ever fewer
nodes. A search walks greedily down through the upper ones and widens to a beam in the lowest. Nodes
are numbered in a random order and each layer holds the first so many, so a layer is just a flat
array with a fixed number of neighbours per node. Many walks advance together, as array operations.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from namesieve.llm.expressions import offsets_of
from namesieve.llm.vector_shards import (
    Shard,
    best_first,
    build_shards,
    finite_vectors,
    search_shards,
)

# Rows with equal vectors share a node. The layers' neighbours lie end to end, lowest first, with -1
# in unused places.
_GRAPH = "nodes array<int>, layer_sizes array<int>, layer_widths array<int>, neighbours array<int>"
_NODES_AT_ONCE = 512


def build_graphs(
    rows: DataFrame, shard_rows: int = 10_000, links: int = 16, beam: int = 48
) -> DataFrame:
    """Index each ``embedding`` under its ``vec_id``; returns a row per shard.

    Args:
        links: The neighbours that a new node picks per layer. The lowest keeps twice as many.
        beam: How many candidates the search for them keeps.

    Rows take no part that lack an id, or whose vector is null, empty, zero or holds a null or
    non-finite value. Repeated rows count once. Other columns are ignored; no rows give no shards.
    """
    if links < 2 or beam < links:
        raise ValueError("links must be at least 2, and the beam at least as wide")
    return build_shards(
        _usable(rows), shard_rows, partial(_build, links=links, beam=beam), _GRAPH
    )


def approximate_top_k(
    index: DataFrame, queries: DataFrame, k: int, beam: int = 160
) -> DataFrame:
    """The ``k`` nearest rows found per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A wider ``beam`` finds more of the true neighbours. The score is the inner product of the
    original vectors in double precision. Queries are read like the indexed rows. Candidates are the
    rows of the same dimension with another id, and ties go to the smaller ``vec_id``. Queries that
    share an id share one ranking.
    """
    return search_shards(
        index, _usable(queries), partial(_search, k=k, beam=max(beam, 2 * k)), k
    )


def _usable(rows: DataFrame) -> DataFrame:
    return finite_vectors(rows).filter(exists("vector", lambda value: value != 0))


def _build(vectors: np.ndarray, links: int, beam: int) -> Shard:
    """Insert nodes in batches that are small beside the graph, as they cannot see each other."""
    distinct, nodes = np.unique(vectors, axis=0, return_inverse=True)
    order = np.random.default_rng(0).permutation(len(distinct))
    points = _single_precision(distinct[order])
    sizes = [len(distinct)]
    while sizes[-1] >= 2 * links:
        sizes.append(sizes[-1] // links)
    widths = [2 * links] + [links] * (len(sizes) - 1)
    layers = [np.full(shape, -1, np.int32) for shape in zip(sizes, widths)]

    built = 1
    while built < len(points):
        new = np.arange(
            built, min(built + min(built // 4 + 1, _NODES_AT_ONCE), len(points))
        )
        entries = np.zeros(len(new), np.int32)
        for layer in reversed(layers):
            joins = new < len(layer)
            found, scores = _walk(
                points, layer, points[new], entries, beam if joins[0] else 1
            )
            if joins[0]:
                layer[new[joins], :links] = _choose(
                    points, found[joins], scores[joins], links
                )
                _link_back(points, layer, new[joins])
            entries = found[:, 0]
        built += len(new)
    return {
        "nodes": np.argsort(order)[nodes].astype(np.int32),
        "layer_sizes": np.array(sizes, np.int32),
        "layer_widths": np.array(widths, np.int32),
        "neighbours": np.concatenate(layers, axis=None),
    }


def _search(shard: Shard, ids: np.ndarray, queries: np.ndarray, k: int, beam: int):
    by_node = np.argsort(shard["nodes"], kind="stable")
    bounds = offsets_of(np.bincount(shard["nodes"]))
    points = _single_precision(shard["vectors"][by_node[bounds[:-1]]])
    sizes = shard["layer_sizes"]
    widths = shard["layer_widths"]
    layers = np.split(shard["neighbours"], np.cumsum(sizes * widths)[:-1])

    probes = _single_precision(queries, axis=1)
    found = np.zeros((len(queries), 1), np.int32)
    for level in reversed(range(len(layers))):
        layer = layers[level].reshape(sizes[level], -1)
        found, _ = _walk(points, layer, probes, found[:, 0], 1 if level else beam)

    places = np.full((len(queries), k), -1)
    scores = np.zeros((len(queries), k))
    for at, nodes in enumerate(found):
        nodes = nodes[nodes >= 0]
        # Of a node's rows, only those with the least ids can be among the best.
        counts = np.minimum(bounds[nodes + 1] - bounds[nodes], k + 1)
        starts = np.repeat(bounds[nodes] - offsets_of(counts)[:-1], counts)
        rows = by_node[starts + np.arange(len(starts))]
        rows = rows[shard["ids"][rows] != ids[at]]
        # Summed from left to right, so that equal vectors tie exactly in every shard.
        exact = np.cumsum(shard["vectors"][rows] * queries[at], axis=1)[:, -1]
        places[at, : len(rows)], scores[at, : len(rows)] = best_first(
            rows[None], exact[None], k
        )
    return places, scores


def _single_precision(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Vectors to navigate by, scaled so that no product overflows."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _products(points: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Each query's products with its row of ``nodes``; minus infinity for -1."""
    products = np.matmul(points.take(nodes, axis=0), queries[:, :, None])[:, :, 0]
    return np.where(nodes >= 0, products, -np.inf)


def _walk(
    points: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entries: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best nodes that each query reaches in a layer, best first, and their scores."""
    active = np.arange(len(queries))
    nodes = np.full((len(queries), beam), -1, np.int32)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    nodes[:, 0], scores[:, :1] = entries, _products(points, entries[:, None], queries)
    unexplored = scores.copy()
    seen = np.zeros((len(queries), len(layer) + 1), bool)
    seen[active, entries] = True

    while len(active):
        best = unexplored[active].argmax(axis=1)
        going = unexplored[active, best] > -np.inf
        active, best = active[going], best[going]
        unexplored[active, best] = -np.inf
        around = layer[nodes[active, best]]
        fresh = np.where(seen[active[:, None], around], -1, around)
        seen[active[:, None], around] = True
        gains = _products(points, fresh, queries[active])

        # The newcomers that beat the beam's new worst score take the places of those below it.
        held = scores[active]
        ranked = np.partition(np.hstack([held, gains]), gains.shape[1] - 1, axis=1)
        cutoff = ranked[:, gains.shape[1] - 1, None]
        enters = gains > cutoff
        leaves = held <= cutoff
        leaves &= np.cumsum(leaves, axis=1, dtype=np.int32) <= enters.sum(
            axis=1, keepdims=True
        )
        row, place = np.nonzero(leaves)
        nodes[active[row], place] = fresh[enters]
        scores[active[row], place] = unexplored[active[row], place] = gains[enters]
    return best_first(nodes, scores, beam)


def _choose(
    points: np.ndarray, nodes: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Pick neighbours from rows of candidates that are sorted best first.

    A candidate that is nearer to a picked one than to the node only fills up places that stay free.
    This keeps links that lead out of a dense cluster.
    """
    vectors = points.take(nodes, axis=0)
    shadows = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
    picked = nodes >= 0
    for at in range(nodes.shape[1] - 1):
        picked[:, at + 1 :] &= ~(shadows[:, at, at + 1 :] & picked[:, at, None])
    return np.take_along_axis(
        nodes, np.argsort(~picked, axis=1, kind="stable")[:, :count], axis=1
    )


def _link_back(points: np.ndarray, layer: np.ndarray, new: np.ndarray) -> None:
    """Link the neighbours of ``new`` nodes to them; one that runs out of places chooses afresh."""
    row, place = np.nonzero(layer[new] >= 0)
    sources = new[row]
    targets = layer[new[row], place]
    width = layer.shape[1]
    order = np.lexsort(
        (-np.einsum("ij,ij->i", points[sources], points[targets]), targets)
    )
    nodes, firsts, row = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    offers = np.pad(layer[nodes], ((0, 0), (0, width // 2)), constant_values=-1)
    place = (offers >= 0).sum(axis=1)[row] + np.arange(len(row)) - firsts[row]
    fits = place < offers.shape[1]
    offers[row[fits], place[fits]] = sources[order][fits]
    layer[nodes] = offers[:, :width]

    crowded = np.flatnonzero(offers[:, width] >= 0)
    for start in range(0, len(crowded), _NODES_AT_ONCE):
        some = crowded[start : start + _NODES_AT_ONCE]
        offered = offers[some, : (offers[some] >= 0).sum(axis=1).max()]
        ranked = best_first(
            offered, _products(points, offered, points[nodes[some]]), offered.shape[1]
        )
        layer[nodes[some]] = _choose(points, *ranked, width)
