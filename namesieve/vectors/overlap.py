"""Prune dissimilar pairs of sparse count vectors using their number of shared dimensions.

A vector's surplus is its squared norm minus its number of nonzero dimensions. By Cauchy-Schwarz,
two vectors that share ``n`` dimensions have a squared dot product of at most
``(n + surplus) * (n + other surplus)``. Overlap is counted with vectorised bitwise operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Candidates per pool. Members have similar norms, share a bit per dimension and are pruned together.
_POOL_SIZE = 3

# Chunk size limits, in 64-bit words and in query-candidate pairs.
_WORDS_PER_CHUNK = 250_000
_PAIRS_PER_CHUNK = 2_000_000


class OverlapIndex:
    """Bitmap index of nonzero dimensions, stored per vector and, for pools, per dimension."""

    def __init__(self, counts: np.ndarray, squared_norms: np.ndarray):
        nonzero = counts > 0
        self._squares = squared_norms
        self._surplus = squared_norms - nonzero.sum(axis=1)
        self._by_vector = _words(nonzero).T.copy()
        order = np.lexsort((self._surplus, squared_norms))
        self._pools = np.pad(order, (0, -len(order) % _POOL_SIZE), "edge").reshape(
            -1, _POOL_SIZE
        )
        self._is_member = (np.arange(self._pools.size) < len(order)).reshape(
            -1, _POOL_SIZE
        )
        self._by_dimension = _words(nonzero[self._pools].any(axis=1).T)
        # Group vectors by squared norm and surplus, which determine the minimum required overlap.
        self._kinds, group_ids = np.unique(
            squared_norms + 1j * self._surplus, return_inverse=True
        )
        self._pool_kinds = group_ids[self._pools.T]

    def shortlist(
        self, counts: np.ndarray, squared_norms: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a superset of the (query, candidate) pairs that meet the query's cosine threshold.

        Thresholds must be positive. Each batch is sorted by query, and no query spans batches.
        """
        nonzero = counts > 0
        sizes = nonzero.sum(axis=1)
        bitmaps = _words(nonzero).T.copy()
        surplus = squared_norms - sizes
        scaled_thresholds = squared_norms * thresholds * thresholds
        for rows, pools in self._hopeful_pools(
            nonzero, sizes, squared_norms, float(thresholds.min())
        ):
            members = self._pools[pools]
            query_ids = rows[:, None]
            overlap = np.zeros(members.shape, np.int32)
            for query_bits, candidate_bits in zip(bitmaps, self._by_vector):
                overlap += np.bitwise_count(
                    query_bits[query_ids] & candidate_bits[members]
                )
            upper_bound = (overlap + surplus[query_ids]) * (
                overlap + self._surplus[members]
            )
            is_candidate = (
                upper_bound >= scaled_thresholds[query_ids] * self._squares[members]
            ) & self._is_member[pools]
            pair_idx, member_idx = np.divmod(np.flatnonzero(is_candidate), _POOL_SIZE)
            yield rows[pair_idx], members[pair_idx, member_idx]

    def _hopeful_pools(
        self,
        nonzero: np.ndarray,
        sizes: np.ndarray,
        squared_norms: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        num_words = self._by_dimension.shape[1]
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            dimensions = (
                (np.flatnonzero(nonzero[rows]) % nonzero.shape[1]).reshape(-1, size).T
            )
            unique_squared_norms, group_ids = np.unique(
                squared_norms[rows], return_inverse=True
            )
            counters = self._head_starts(size, unique_squared_norms[:, None], threshold)
            step = (
                min(
                    _WORDS_PER_CHUNK // (size * num_words),
                    _PAIRS_PER_CHUNK // self._pools.size,
                )
                + 1
            )
            for start in range(0, len(rows), step):
                overlap_bits = self._by_dimension.take(
                    dimensions[:, start : start + step], axis=0
                )
                overflow_mask = _compute_overflow_mask(
                    counters.take(group_ids[start : start + step], axis=1), overlap_bits
                )
                row_offsets, pools = np.divmod(
                    _find_set_bits(overflow_mask.ravel()), 64 * num_words
                )
                yield rows[start + row_offsets], pools

    def _head_starts(
        self, size: int, squared_norms: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Initialise counters to overflow at the minimum overlap, by bit, query group and pool."""
        query_surplus = squared_norms - size
        candidate_surplus = self._kinds.imag
        num_bits = size.bit_length()
        min_dot = np.ceil(threshold * np.sqrt(squared_norms * self._kinds.real))
        min_overlap = np.ceil(
            (
                np.sqrt((query_surplus - candidate_surplus) ** 2 + 4 * min_dot**2)
                - query_surplus
                - candidate_surplus
            )
            / 2
        )
        counters = (2**num_bits - min_overlap.clip(1, 2**num_bits)).astype(
            np.min_scalar_type(size)
        )
        counters = counters.take(self._pool_kinds, axis=1).max(axis=1)
        return np.stack([_words(counters & 1 << bit > 0) for bit in range(num_bits)])


def _compute_overflow_mask(counters: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Add ``bits`` to bit-sliced ``counters`` (lowest bit first) and return the overflow mask.

    Each bit position in a word is an independent counter. Both arguments are modified in place.
    """
    for bit_plane in counters:
        num_pairs = len(bits) // 2
        bits, addends = bits[: len(bits) - num_pairs], bits[len(bits) - num_pairs :]
        for carry, addend in zip(bits, addends):
            partial_sum = carry ^ addend
            carry &= addend
            carry |= np.bitwise_and(partial_sum, bit_plane, out=addend)
            bit_plane ^= partial_sum
        if len(bits) > num_pairs:
            bits[-1] &= bit_plane
    return bits[0]


def _words(flags: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags into 64-bit words."""
    packed = np.zeros((len(flags), (flags.shape[1] + 63) // 64 * 8), np.uint8)
    packed[:, : (flags.shape[1] + 7) // 8] = np.packbits(flags, axis=1)
    return packed.view(np.uint64)


def _find_set_bits(words: np.ndarray) -> np.ndarray:
    """Return the positions of the set bits in a row packed by ``_words``."""
    word_indices = np.flatnonzero(words != 0)
    bit_indices = np.flatnonzero(
        np.unpackbits(words[word_indices].view(np.uint8)).view(bool)
    )
    return word_indices[bit_indices >> 6] * 64 + (bit_indices & 63)
