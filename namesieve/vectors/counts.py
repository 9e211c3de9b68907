"""Exact dot products of sparse count vectors, such as character trigram counts.

A dense matrix product spends nearly all its time on zeros. Here each query accumulates only its
non-zero dimensions, using one or two bytes per candidate.
"""

from __future__ import annotations

import numpy as np

# Candidates with similar norms are pruned in groups of this size, by their maximum dot product.
_GROUP_SIZE = 32

# Above this squared norm, a vector's dot products rarely fit in uint8.
_SMALL_SQUARED_NORM = 1000


def as_counts(values: np.ndarray) -> np.ndarray | None:
    """Cast to uint8 if all values are integers from 0 to 255, otherwise return None."""
    with np.errstate(invalid="ignore"):
        counts = values.astype(np.uint8, copy=False)
    return counts if counts is values or (counts == values).all() else None


class CountIndex:
    """An index of count vectors, stored by dimension and grouped by similar norm."""

    def __init__(self, counts: np.ndarray, sq_norms: np.ndarray):
        norm_order = np.pad(
            np.argsort(sq_norms), (0, -len(counts) % _GROUP_SIZE), constant_values=-1
        )
        self._members = norm_order.reshape(-1, _GROUP_SIZE)
        self._scales = np.where(
            self._members >= 0, sq_norms[self._members] ** -0.5, np.nan
        )
        self._least = np.nanmin(self._scales, axis=1).astype(np.float32)
        self._greatest = np.nanmax(self._scales, axis=1).astype(np.float32)

        self._kind = np.uint8 if sq_norms.max() <= _SMALL_SQUARED_NORM else np.uint16
        self._most_squares = np.iinfo(self._kind).max ** 2 / sq_norms.max()
        table = np.empty((counts.shape[1], _GROUP_SIZE, len(self._members)), self._kind)
        for slot, members in enumerate(self._members.T):
            table[:, slot] = (counts[members] * (members >= 0)[:, None]).T
        self._dimensions = list(table.reshape(len(table), -1))

    def suits(self, counts: np.ndarray, sq_norms: np.ndarray) -> np.ndarray:
        """Return a mask of sparse queries whose norms are too small to overflow a dot product."""
        return (3 * counts.sum(axis=1) <= counts.shape[1]) & (
            sq_norms <= self._most_squares
        )

    def shortlist(
        self,
        counts: np.ndarray,
        k: int | None,
        thresholds: np.ndarray,
        tolerance: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, candidate) pairs covering each query's top ``k`` (or all) scores.

        A score is the cosine similarity times the query's norm. Scores below the query's threshold
        are dropped, and scores within its ``tolerance`` are treated as ties.
        """
        dots = self._dots(counts)
        max_dots = dots.max(axis=1)
        if k and k <= max_dots.shape[1]:
            kth_lower_bound = np.partition(max_dots * self._least, -k, axis=1)[:, -k]
            thresholds = np.maximum(thresholds, kth_lower_bound - tolerance)
        unpruned = np.flatnonzero(max_dots * self._greatest >= thresholds[:, None])
        rows, groups = np.divmod(unpruned, max_dots.shape[1])
        pair, slot = np.nonzero(
            dots[rows, :, groups] * self._scales[groups] >= thresholds[rows, None]
        )
        return rows[pair], self._members[groups[pair], slot]

    def _dots(self, counts: np.ndarray) -> np.ndarray:
        """Compute dot products, indexed by (query, slot within group, group)."""
        dots = np.zeros((len(counts), self._members.size), self._kind)
        # Iterate by dimension so each stays in the CPU cache for all the queries that use it.
        by_dimension = counts.T.ravel()
        nonzero = np.flatnonzero(by_dimension > 0)
        dim_indices, rows = np.divmod(
            np.repeat(nonzero, by_dimension[nonzero]), len(counts)
        )
        totals = list(dots)
        dimensions = self._dimensions
        add = np.add
        for row, dim in zip(rows.tolist(), dim_indices.tolist()):
            add(totals[row], dimensions[dim], totals[row])
        return dots.reshape(len(counts), _GROUP_SIZE, -1)
