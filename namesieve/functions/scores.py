"""Column expressions over the ``match_type`` and ``distance`` of a match or hit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, when

EXACT = "exact"
VECTOR = "vector"


def is_exact() -> Column:
    return col("match_type") == EXACT


def risk_score() -> Column:
    """Return 1 for an exact match, otherwise ``1 - distance`` clamped to a minimum of 0."""
    return when(is_exact(), 1.0).otherwise(greatest(1 - col("distance"), lit(0.0)))
