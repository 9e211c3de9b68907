"""Shard documents by Hilbert curve clustering on their metadata.

Neighbours on the curve are close in every dimension, so each shard has a compact bounding box and
a filter on any dimension can skip most files using their min/max statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    floor,
    get,
    getbit,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    when,
)

from namesieve.llm.ordering import sort_with_running_totals
from namesieve.llm.rows import (
    ROW_COLUMN,
    text_or_empty,
    column,
    pack_rows,
    row_digest,
    unpack_rows,
)
from namesieve.runtime import run_concurrently


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one for the record terminator."""
    return octet_length(text_or_empty("text")).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    balance: Literal["bytes", "rows"] = "bytes",
    size: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a consecutive ``slot`` within each shard.

    Args:
        dimensions: String, numeric or temporal columns that readers filter on.
        balance: With ``bytes``, each shard's size differs from the mean by at most the size of the
            largest row. With ``rows``, row counts differ by at most one.
        size: Row size in bytes, which must be positive. Defaults to ``stored_size``.
        bits: Each dimension is quantised into ``2 ** bits`` bins with roughly equal row counts.

    All rows are preserved, including duplicates. The lowest bin of each dimension is reserved for
    nulls. Rows with the same curve index are ordered by content hash and may span several shards.
    Some shards are empty if there are too few rows. Output columns replace input columns with the
    same name.
    """
    if num_shards < 1 or balance not in ("bytes", "rows"):
        raise ValueError(
            "there must be at least one shard, balanced by 'bytes' or 'rows'"
        )
    if not 1 <= bits <= 12 or not 1 <= bits * len(dimensions) <= 62:
        raise ValueError(
            "the curve takes 1 to 12 bits per dimension, and 1 to 62 in all"
        )
    if balance == "rows":
        size = lit(1)
    bin_cols = run_concurrently(
        docs.sparkSession, *(partial(quantise, docs, d, bits) for d in dimensions)
    )
    axes = {f"axis{i}": bin_col for i, bin_col in enumerate(bin_cols)}
    size = (stored_size() if size is None else size).cast("long")
    points = with_hilbert_index(
        pack_rows(docs, size=size, digest=row_digest(docs), **axes), [*axes], bits
    )
    ordered = sort_with_running_totals(points, ["curve_index", "digest"], ["size"])

    # Assign each row to the shard containing its midpoint. Decimal arithmetic avoids overflow.
    doubled_midpoint = "2BD * size_before + size"
    shard = expr(
        f"({doubled_midpoint}) * {num_shards} DIV {2 * max(ordered.totals['size'], 1)}"
    )
    shard_starts = sorted(
        ordered.frame.groupBy(shard).agg(F.min("position")).collect()
    ) or [(0, 0)]
    shard_ids, offsets = ([*values] for values in zip(*shard_starts))
    offset_array = lit(offsets).cast("array<long>")
    assigned_df = ordered.frame.select(
        ROW_COLUMN,
        "curve_index",
        "position",
        (_bisect_right(col("position"), offset_array, len(shard_starts)) - 1).alias(
            "run"
        ),
    )
    return unpack_rows(
        assigned_df,
        curve_index=col("curve_index"),
        shard=lit(shard_ids)[col("run")],
        slot=col("position") - offset_array[col("run")],
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with a contiguous curve range per file."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return statistics for shard pruning: ``rows``, plus ``min_`` and ``max_`` per dimension."""
    bound_exprs = [
        agg_func(column(name)).alias(f"{agg_func.__name__}_{name}")
        for name in dimensions
        for agg_func in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *bound_exprs)


def quantise(docs: DataFrame, dimension: str, bits: int) -> Column:
    """Return each row's quantile bin for ``dimension``, with bin 0 reserved for nulls."""
    value = column(dimension)
    counts_df = docs.filter(value.isNotNull()).groupBy(value.alias("value")).count()
    ranked = sort_with_running_totals(counts_df, ["value"], ["count"])
    if not ranked.rows:
        return lit(0)
    quantile = (col("count_before") + col("count") / 2) / ranked.totals["count"]
    bins = ranked.frame.groupBy(floor(quantile * (2**bits - 1)) + 1)
    bin_ids, min_values = zip(
        *sorted(bins.agg(F.min("value").cast("string")).collect())
    )
    bounds = lit([*min_values]).cast(
        f"array<{counts_df.schema['value'].dataType.simpleString()}>"
    )
    return lit([0, *bin_ids])[_bisect_right(value, bounds, len(min_values))]


def with_hilbert_index(points: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the coordinate columns ``axes`` with their ``curve_index`` (Skilling, AIP 707, 2004).

    Each step is a separate projection, because a single expression would double in size per step.
    """
    first_axis = col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = lit(2**level - 1)
        for name in axes:
            axis = col(name)
            reflect = getbit(axis, lit(level)) == 1
            swap_mask = first_axis.bitwiseXOR(axis).bitwiseAND(low_mask)
            updates = {name: when(reflect, axis).otherwise(axis.bitwiseXOR(swap_mask))}
            updates[axes[0]] = first_axis.bitwiseXOR(
                when(reflect, low_mask).otherwise(swap_mask)
            )
            points = points.withColumns(updates)

    # Interleaving the bits of the transformed axes gives the Gray code of the index.
    gray_bits = [
        getbit(name, lit(level)) for level in range(bits) for name in reversed(axes)
    ]
    shifted_bits = [shiftleft(bit.cast("long"), i) for i, bit in enumerate(gray_bits)]
    points = points.withColumn(
        "curve_index", reduce(lambda a, b: a.bitwiseOR(b), shifted_bits)
    )
    index = col("curve_index")
    for step in range(len(gray_bits).bit_length()):
        points = points.withColumn(
            "curve_index", index.bitwiseXOR(shiftright(index, 2**step))
        )
    return points.drop(*axes)


def _bisect_right(value: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the elements of ascending ``bounds`` that are at most ``value``, by binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(get(bounds, count + step - 1) <= value, count + step).otherwise(
            count
        )

    steps = [2**power for power in reversed(range(num_bounds.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
