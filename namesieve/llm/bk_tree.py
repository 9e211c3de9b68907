"""A Burkhard-Keller tree over 64-bit fingerprints, stored in two flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from namesieve.llm.expressions import lengths_to_offsets

# Entry d is the bitmask of the edges at distances 1 to d.
_DISTANCE_MASKS = np.array([2**distance - 1 for distance in range(65)], np.uint64)


@dataclass(frozen=True)
class BkTree:
    """A BK-tree stored in breadth-first order, with children sorted by distance to their parent.

    Attributes:
        values: Each node's fingerprint.
        edges: Bit ``d - 1`` is set if the node has a child at Hamming distance ``d``.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BkTree:
        """Build a tree from one or more distinct fingerprints, one level at a time."""
        values = np.sort(fingerprints)
        edges = np.zeros(len(fingerprints), np.uint64)
        pending = values[1:].copy()
        parents = np.zeros(len(values) - 1, np.int64)
        size = 1
        while len(pending):
            edge_bits = np.bitwise_count(pending ^ values[parents]) - 1
            _, first_idx, child_idx = np.unique(
                parents * 64 + edge_bits, return_index=True, return_inverse=True
            )
            values[size : size + len(first_idx)] = pending[first_idx]
            np.bitwise_or.at(
                edges, parents[first_idx], np.uint64(1) << edge_bits[first_idx]
            )
            pending = np.delete(pending, first_idx)
            parents = np.delete(size + child_idx, first_idx)
            size += len(first_idx)
        return cls(values, edges)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs within Hamming distance ``radius``.

        By the triangle inequality, a query at distance ``d`` from a node need only follow the edges
        from ``d - radius`` to ``d + radius``.
        """
        first_child = lengths_to_offsets(np.bitwise_count(self.edges)) + 1
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        matches = [np.empty((2, 0), np.int64)]
        while len(query_idx):
            distance = np.bitwise_count(
                queries[query_idx] ^ self.values[node_idx]
            ).astype(np.int64)
            is_match = distance <= radius
            matches.append(np.stack([query_idx[is_match], node_idx[is_match]]))
            edges = self.edges[node_idx]
            child_start = np.bitwise_count(
                edges & _DISTANCE_MASKS.take(distance - radius - 1, mode="clip")
            )
            child_end = np.bitwise_count(
                edges & _DISTANCE_MASKS.take(distance + radius, mode="clip")
            )
            child_counts = child_end - child_start
            starts = (
                first_child[node_idx]
                + child_start
                - lengths_to_offsets(child_counts)[:-1]
            )
            query_idx = np.repeat(query_idx, child_counts)
            node_idx = np.repeat(starts, child_counts) + np.arange(len(query_idx))
        return tuple(np.concatenate(matches, axis=1))
