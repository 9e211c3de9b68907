"""Cosine distance computation on bounded blocks of vectors within a Spark task."""

from __future__ import annotations

from collections.abc import Generator, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namesieve.vectors.counts import CountIndex, as_counts
from namesieve.vectors.overlap import OverlapIndex

# Distances are rounded before any comparison, so that ties do not depend on summation order.
DISTANCE_DECIMALS = 9

# Limits the array elements a task processes at once, as Python memory cannot spill to disk.
_ELEMENTS_PER_CHUNK = 2_000_000

# Rescoring one shortlisted pair costs as much as this many elements of a matrix product.
_ELEMENTS_PER_RESCORED_PAIR = 300

# Below this many candidates, a matrix product is faster than the count index.
_COUNT_INDEX_THRESHOLD = 4096

# At or above this cosine, few count vectors share enough dimensions, so prefiltering pays off.
_SELECTIVE_COSINE = 0.65


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty vector column to a matrix: float64, unless the values are uint8."""
    lengths = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(lengths) != 1 or not lengths[0]:
        raise ValueError(f"expected vectors of one length, found lengths {lengths}")
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    dtype = np.uint8 if values.dtype == np.uint8 else np.float64
    return values.astype(dtype, copy=False).reshape(len(vectors), lengths[0])


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a vector column. Zero and non-finite rows become empty vectors."""
    is_valid = _has_valid_norm(_rescale_to_safe_range(matrix)[1])
    offsets = np.concatenate([[0], np.cumsum(is_valid) * matrix.shape[1]])
    values = matrix if is_valid.all() else matrix[is_valid]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.ravel())


def _rescale_to_safe_range(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and their squared norms, rescaled if float64 could overflow or underflow."""
    sq_norms = _row_dot_products(matrix, matrix)
    if ((sq_norms > 1e-100) & (sq_norms < 1e100)).all():
        return matrix, sq_norms
    # Scaling by a power of two is exact.
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
    return scaled, _row_dot_products(scaled, scaled)


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right, dtype=np.float64)


def _has_valid_norm(sq_norms: np.ndarray) -> np.ndarray:
    return np.isfinite(sq_norms) & (sq_norms > 0)


def places(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``groups`` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


class Vectors:
    """Vectors that use float32 for fast shortlisting and float64 for rescoring."""

    def __init__(self, matrix: np.ndarray):
        self.exact, self._squares = _rescale_to_safe_range(matrix)
        if not _has_valid_norm(self._squares).all():
            raise ValueError("zero and non-finite vectors have no cosine distance")
        # Upper bound on the rounding error when comparing two float32 cosines.
        self._slack = 2 * (matrix.shape[1] + 2) * float(np.finfo(np.float32).eps)

    def __len__(self) -> int:
        return len(self.exact)

    @cached_property
    def unit(self) -> np.ndarray:
        """The L2-normalised vectors as float32."""
        unit = np.empty(self.exact.shape, np.float32)
        return np.multiply(self.exact, self._squares[:, None] ** -0.5, out=unit)

    @cached_property
    def _folded(self) -> np.ndarray:
        """The norm of each group of four dimensions. Their dot products upper-bound the cosine."""
        dimension = self.exact.shape[1]
        groups = np.eye((dimension + 3) // 4, dtype=np.float32)[
            np.arange(dimension) // 4
        ]
        return np.sqrt(np.square(self.unit) @ groups)

    @cached_property
    def _counts(self) -> np.ndarray | None:
        return as_counts(self.exact)

    @cached_property
    def _count_index(self) -> CountIndex | None:
        if len(self) < _COUNT_INDEX_THRESHOLD or self._counts is None:
            return None
        return CountIndex(self._counts, self._squares)

    @cached_property
    def _overlap_index(self) -> OverlapIndex | None:
        if len(self) < _COUNT_INDEX_THRESHOLD or self._counts is None:
            return None
        return (
            OverlapIndex(self._counts, self._squares)
            if _is_sparse(self._counts)
            else None
        )

    def distances(
        self, rows: np.ndarray, other: Vectors, columns: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine distance for each index pair ``(rows[i], columns[i])``."""
        dots = np.empty(len(rows))
        for chunk in _iter_chunk_slices(len(rows), width=self.exact.shape[1]):
            dots[chunk] = _row_dot_products(
                self.exact[rows[chunk]], other.exact[columns[chunk]]
            )
        distances = 1 - dots / np.sqrt(self._squares[rows] * other._squares[columns])
        scale = 10.0**DISTANCE_DECIMALS
        return np.floor(np.clip(distances, 0, 2) * scale + 0.5) / scale

    def shortlist(
        self,
        rows: np.ndarray,
        other: Vectors,
        k: int | None,
        max_distance: float | np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a superset of each row's ``k`` nearest (or all) pairs within ``max_distance``."""
        if self.exact.shape[1] != other.exact.shape[1]:
            raise ValueError(
                "the two sides of a search have vectors of different lengths"
            )
        thresholds = (
            1 - self._slack - np.broadcast_to(max_distance, len(rows))
        ).astype(np.float32)
        selective = thresholds >= _SELECTIVE_COSINE
        if selective.any() and other._overlap_index and self._counts is not None:
            skipped = yield from self._by_overlap(
                rows[selective], other, thresholds[selective]
            )
            remaining = ~selective
            remaining[selective] = skipped
            rows = rows[remaining]
            thresholds = thresholds[remaining]
        if len(rows) and other._count_index and self._counts is not None:
            eligible = other._count_index.suits(self._counts[rows], self._squares[rows])
            yield from self._by_counts(rows[eligible], other, k, thresholds[eligible])
            rows = rows[~eligible]
            thresholds = thresholds[~eligible]
        yield from self._by_products(rows, other, k, thresholds)

    def _by_overlap(
        self, rows: np.ndarray, other: Vectors, thresholds: np.ndarray
    ) -> Generator[tuple[np.ndarray, np.ndarray], None, np.ndarray]:
        """Shortlist by overlap. Return a mask of rows skipped for having too many pairs to rescore."""
        index = other._overlap_index
        skipped = np.zeros(len(rows), bool)
        for query_idx, columns in index.shortlist(
            self._counts[rows], self._squares[rows], thresholds
        ):
            skipped[
                query_idx[places(query_idx) * _ELEMENTS_PER_RESCORED_PAIR > len(other)]
            ] = True
            keep = ~skipped[query_idx]
            if keep.any():
                yield rows[query_idx[keep]], columns[keep]
        return skipped

    def _by_counts(
        self, rows: np.ndarray, other: Vectors, k: int | None, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in _iter_chunk_slices(len(rows), width=len(other)):
            chunk_rows = rows[chunk]
            norms = np.sqrt(self._squares[rows[chunk]])
            query_idx, columns = other._count_index.shortlist(
                self._counts[chunk_rows],
                k,
                thresholds[chunk] * norms,
                self._slack * norms,
            )
            yield chunk_rows[query_idx], columns

    def _by_products(
        self, rows: np.ndarray, other: Vectors, k: int | None, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Shortlist by matrix multiplication, which works for any vectors.

        For sparse vectors and a tight cutoff, the Cauchy-Schwarz bound from ``_folded`` prunes
        nearly all pairs at a quarter of the cost. It is used until it stops pruning enough pairs.
        """
        looks_sparse = not other.exact[0].all()
        use_bound = (
            looks_sparse
            and (thresholds > 0).all()
            and len(other) > _ELEMENTS_PER_RESCORED_PAIR
        )
        for chunk in _iter_chunk_slices(len(rows), width=len(other)):
            chunk_rows = rows[chunk]
            threshold = thresholds[chunk, None]
            if use_bound:
                flat_idx = np.flatnonzero(
                    self._folded[chunk_rows] @ other._folded.T >= threshold
                )
                use_bound = len(flat_idx) * _ELEMENTS_PER_RESCORED_PAIR < len(
                    chunk_rows
                ) * len(other)
            if not use_bound:
                cosines = self.unit[chunk_rows] @ other.unit.T
                cutoff = (
                    np.maximum(_kth_largest(cosines, k) - self._slack, threshold)
                    if k
                    else threshold
                )
                flat_idx = np.flatnonzero(cosines >= cutoff)
            yield chunk_rows[flat_idx // len(other)], flat_idx % len(other)


def _is_sparse(matrix: np.ndarray) -> bool:
    return 6 * np.count_nonzero(matrix) <= matrix.size


def _iter_chunk_slices(num_rows: int, width: int) -> Iterator[slice]:
    step = max(1, _ELEMENTS_PER_CHUNK // width)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th largest value as a column. Faster than ``np.partition`` for small k."""
    rows, masked = np.arange(len(values)), []
    for _ in range(min(k, values.shape[1]) - 1):
        max_idx = values.argmax(axis=1)
        masked.append((max_idx, values[rows, max_idx]))
        values[rows, max_idx] = -np.inf
    kth = values.max(axis=1, keepdims=True)
    for max_idx, value in masked:
        values[rows, max_idx] = value
    return kth
