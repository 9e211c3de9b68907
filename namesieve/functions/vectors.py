"""Column expressions that validate and summarise embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_max,
    array_min,
    coalesce,
    concat_ws,
    lit,
    size,
    transform,
    when,
)


def vector_status(vector: Column, dimension: int) -> Column:
    """Return ``missing``, ``empty``, ``wrong_length``, ``not_finite``, ``zero`` or ``valid``."""
    min_value = array_min(vector)
    max_value = array_max(vector)
    # array_contains returns null if the value is absent and the array contains a null.
    has_nan_or_null = coalesce(array_contains(vector, math.nan), lit(True))
    return (
        when(vector.isNull(), "missing")
        .when(size(vector) == 0, "empty")
        .when(size(vector) != dimension, "wrong_length")
        .when(
            has_nan_or_null | (min_value == -math.inf) | (max_value == math.inf),
            "not_finite",
        )
        .when((min_value == 0) & (max_value == 0), "zero")
        .otherwise("valid")
    )


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Return true if cosine distance can be computed for the vector; never null."""
    return vector_status(vector, dimension) == "valid"


def vector_checksum(vector: Column) -> Column:
    """Return the position-weighted sum of absolute values, used to compare vectors in audits."""
    terms = transform(vector, lambda value, index: (index + 1) * F.abs(value))
    return aggregate(terms, lit(0.0), lambda total, term: total + term)


def format_sparse_counts(vector: Column) -> Column:
    """Format the non-zero entries of a count vector as ``position:count,...``."""
    entries = transform(
        vector,
        lambda value, index: when(
            value != 0, concat_ws(":", index, value.cast("long"))
        ),
    )
    return array_join(entries, ",")
