"""Join helpers that minimize shuffles and handle key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from namesieve.runtime import ROWS_PER_TASK, SizedDataFrame, measure

SALT_COLUMN = "_salt"

# A key outside the top 100,000 holds less than 1/100,000 of the rows and needs no salting.
_MAX_HOT_KEYS = 100_000
_SAMPLED_ROWS_PER_TASK = 200


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table that has few rows per key.

    The lookup is materialized and measured first. If it is small it is broadcast, and ``rows`` is
    not shuffled at all. Otherwise a scan of only the join keys finds the hot keys, which are
    salted; ``rows`` is never persisted. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if isinstance(lookup, DataFrame):
        lookup = measure(lookup)
    # Equal values of different types hash differently, and would get different salts.
    if any(dict(rows.dtypes)[key] != dict(lookup.frame.dtypes)[key] for key in keys):
        raise TypeError(f"the keys {keys} must have the same types on both sides")
    if lookup.fits_broadcast:
        return rows.join(broadcast(lookup.frame), keys, how)

    # Without the merge hint Spark might still broadcast. It sees one loop iteration at a time, and
    # underestimates checkpointed vectors as the size of their source texts.
    hot_keys = HotKeys(rows, keys)
    if not hot_keys:
        return rows.join(lookup.frame.hint("merge"), keys, how)
    salted_lookup = hot_keys.replicate(lookup.frame).hint("merge")
    return (
        hot_keys.scatter(rows)
        .join(salted_lookup, [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


class HotKeys:
    """Skewed keys with too many rows for one task, and the number of salt buckets each needs.

    Row counts are estimated from a sample. They affect only partitioning, never which rows match.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
    ):
        rows_per_task = rows_per_task or ROWS_PER_TASK.of(rows.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
        self._key_hash = xxhash64(*keys)
        self._salts = measure(
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(self._key_hash.alias("_hot_key"))
            .agg(
                ceil(count("*") / (fraction * rows_per_task))
                .cast("int")
                .alias("_salts")
            )
            .filter(col("_salts") > 1)
            .orderBy(desc("_salts"))
            .limit(_MAX_HOT_KEYS)
        )

    def __len__(self) -> int:
        return self._salts.rows

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt is derived from the input partition id: unlike a hash it separates duplicate rows,
        and unlike a random number it is stable across task retries.
        """
        return self._salted(rows, spark_partition_id() % self._salt_count())

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._salted(lookup, explode(sequence(lit(0), self._salt_count() - 1)))

    def only_hot(self, rows: DataFrame) -> DataFrame:
        return self._joined(rows, "left_semi").select(*rows.columns)

    def without_hot(self, rows: DataFrame) -> DataFrame:
        return self._joined(rows, "left_anti").select(*rows.columns)

    @staticmethod
    def _salt_count() -> Column:
        return coalesce("_salts", lit(1))

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        return self._joined(rows, "left").select(*rows.columns, salt.alias(SALT_COLUMN))

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        hashed = rows.withColumn("_hot_key", self._key_hash)
        return hashed.join(broadcast(self._salts.frame), "_hot_key", how)
