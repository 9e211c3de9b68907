"""Ranking and ordering within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from namesieve.runtime import checkpoint

SortOrder = Sequence[str | Column]

_PARTITION_ID_COLUMN = "_slice"


def top_rows(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows overall, ranked from 1. Only those rows go to a single task."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1 in ``rank_col`` if provided.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    row_number_col = rank_col or "_position"
    ranked = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(row_number_col) <= n).drop("_position")


def distributed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_number_col: str,
    size_col: str,
) -> DataFrame:
    """Add per-group row numbers (from 1) and group sizes, without sending a group to one task.

    Rows are numbered within balanced range partitions, then offset by the group's row count in
    earlier partitions. ``keys`` must not be null.
    """
    partitioned = _range_partition(df, keys, order_by)
    local_keys = [_PARTITION_ID_COLUMN, *keys]
    group_window = Window.partitionBy(*keys)
    offsets = partitioned.groupBy(*local_keys).count()
    offsets = offsets.select(
        *local_keys,
        (
            F.sum("count").over(group_window.orderBy(_PARTITION_ID_COLUMN))
            - col("count")
        ).alias("_offset"),
        F.sum("count").over(group_window).alias(size_col),
    )
    local_row_number = row_number().over(
        Window.partitionBy(*local_keys).orderBy(*order_by)
    )
    return partitioned.join(offsets, local_keys).select(
        *df.columns, size_col, (col("_offset") + local_row_number).alias(row_number_col)
    )


def distributed_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the next row's ``value_col`` within each group, without sending a group to one task.

    A group's last row in a range partition takes the first value from the group's next partition.
    Neither ``keys`` nor ``value_col`` may be null.
    """
    partitioned = _range_partition(df, keys, order_by)
    local_keys = [_PARTITION_ID_COLUMN, *keys]
    first_values = partitioned.groupBy(*local_keys).agg(
        min_by(value_col, struct(*order_by)).alias("_head")
    )
    next_first_values = first_values.select(
        *local_keys,
        lead("_head")
        .over(Window.partitionBy(*keys).orderBy(_PARTITION_ID_COLUMN))
        .alias("_next_head"),
    )
    local_lead = lead(value_col).over(
        Window.partitionBy(*local_keys).orderBy(*order_by)
    )
    return partitioned.join(next_first_values, local_keys).select(
        *df.columns, coalesce(local_lead, "_next_head").alias(output_col)
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give every consumer the same partition IDs.
    partitioned = df.repartitionByRange(*keys, *order_by)
    return checkpoint(
        partitioned.withColumn(_PARTITION_ID_COLUMN, spark_partition_id())
    )
