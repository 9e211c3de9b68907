"""Global row numbers and running totals, computed without moving all rows to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    zeroifnull,
)

from namesieve.runtime import checkpoint

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_INDEX_BITS = 33


@dataclass(frozen=True)
class OrderedRows:
    """A sorted DataFrame with its row count and the grand total of each summed column."""

    frame: DataFrame
    rows: int
    totals: dict[str, float]


def sort_with_running_totals(
    df: DataFrame, sort_cols: Sequence[str | Column], sum_cols: Sequence[str] = ()
) -> OrderedRows:
    """Sort ``df`` globally and add a zero-based ``position`` and running totals.

    Each column in ``sum_cols`` gets an exclusive running total named ``<column>_before``. Only one
    row of totals per range partition is collected to the driver. The running totals need a second
    shuffle, which moves only the columns selected with them and is skipped if no total is used.
    """
    # Use the input partition id as the last range key to spread skewed keys across partitions.
    partitioned_df = df.withColumn("range", spark_partition_id()).repartitionByRange(
        *sort_cols, "range"
    )
    local_index = monotonically_increasing_id() % 2**_INDEX_BITS
    position_cols = {"range": spark_partition_id(), "position": local_index}
    # Range boundaries are sampled, so checkpoint to give every consumer the same partitions.
    sorted_df = checkpoint(
        partitioned_df.sortWithinPartitions(*sort_cols).withColumns(position_cols)
    )

    agg_exprs = [
        count("*").alias("position"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    subtotals = {
        row["range"]: row
        for row in sorted_df.groupBy("range").agg(*agg_exprs).collect()
    }
    partition_ids = range(max(subtotals, default=0) + 1)
    offsets = {
        name: [
            0,
            *accumulate(
                subtotals[i][name] if i in subtotals else 0 for i in partition_ids
            ),
        ]
        for name in ("position", *sum_cols)
    }

    def get_offset(name: str) -> Column:
        data_type = "double" if isinstance(offsets[name][-1], float) else "long"
        offset_array = split(lit(",".join(map(repr, offsets[name]))), ",")
        return offset_array.cast(f"array<{data_type}>")[col("range")]

    window = Window.partitionBy("range").orderBy("position")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = {
        f"{name}_before": get_offset(name) + zeroifnull(F.sum(name).over(window))
        for name in sum_cols
    }
    indexed_df = sorted_df.withColumn(
        "position", get_offset("position") + col("position")
    )
    totals = {name: values[-1] for name, values in offsets.items()}
    return OrderedRows(
        indexed_df.withColumns(running_totals).drop("range"),
        totals.pop("position"),
        totals,
    )
