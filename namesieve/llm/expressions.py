"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, arrow_udf, split, transform, when

_MAX_SLICE_BYTES = 1 << 20
_MAX_SLICE_ROWS = 512


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, preserving order and dropping empty strings."""
    # Splitting on one literal character bypasses the regex engine and is several times faster.
    regex_split = when(text.rlike(r"[\x09-\x0D]"), split(text, r"\s"))
    return array_remove(regex_split.otherwise(split(text, " ")), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` references it repeatedly or inside a lambda."""
    return transform(array(value), body)[0]


def sliced_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on slices of up to about 1 MB, or one value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, _iter_slices(batch))

    apply.__name__ = function.__name__
    return arrow_udf(apply, result_type)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    if len(values) > 1 and (
        values.nbytes > _MAX_SLICE_BYTES or len(values) > _MAX_SLICE_ROWS
    ):
        yield from _iter_slices(values[: len(values) // 2])
        yield from _iter_slices(values[len(values) // 2 :])
    elif len(values):
        yield values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
