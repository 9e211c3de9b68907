"""An undirected graph for iterative message passing."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
)

from namesieve.operators.joins import SALT_COLUMN, HotKeys, lookup_join
from namesieve.runtime import SizedDataFrame, checkpoint, measure, partition_by

# The endpoint columns of an undirected edge.
ENDPOINT_COLUMNS = ("left", "right")


class Graph:
    """Stores links (``left``, ``right``, ``weight``) as ``edges`` from ``node`` to ``neighbour``.

    Use it as a context manager, and checkpoint results before leaving the block.
    """

    def __init__(self, links: DataFrame):
        endpoints = stack(lit(2), "left", "right", "right", "left").alias(
            "node", "neighbour"
        )
        self.edges = measure(links.select(endpoints, "weight"), as_table=True)
        self._partitioned: DataFrame | None = None

    def __enter__(self) -> Graph:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._partitioned is not None:
            self._partitioned.unpersist()

    def strengths(self) -> DataFrame:
        """Return each linked ``node`` with its ``strength`` (weighted degree)."""
        return self.edges.frame.groupBy("node").agg(F.sum("weight").alias("strength"))

    def send(self, values: SizedDataFrame) -> DataFrame:
        """Join each ``node``'s row in ``values`` to all of its outgoing edges.

        ``values`` is broadcast if small enough. Otherwise the edges are shuffled once, with hub
        nodes salted across several tasks, and cached for later iterations.
        """
        if values.fits_broadcast:
            return self.edges.frame.join(broadcast(values.frame), "node")
        if self._partitioned is None:
            partitioned = partition_by(self._scatter(self.edges.frame), *self._keys)
            self._partitioned = partitioned.sortWithinPartitions(*self._keys).persist()
        return self._merge(self._partitioned, values)

    def attach(self, df: DataFrame, values: SizedDataFrame) -> DataFrame:
        """Like :meth:`send`, but join to ``df``, whose ``node`` skew should match the edges'."""
        if values.fits_broadcast:
            return df.join(broadcast(values.frame), "node")
        return self._merge(self._scatter(df), values)

    @cached_property
    def _hubs(self) -> HotKeys:
        return HotKeys(self.edges.frame, ["node"])

    @property
    def _keys(self) -> list[str]:
        return ["node", SALT_COLUMN] if self._hubs else ["node"]

    def _scatter(self, df: DataFrame) -> DataFrame:
        return self._hubs.scatter(df) if self._hubs else df

    def _merge(self, salted: DataFrame, values: SizedDataFrame) -> DataFrame:
        replicated = self._hubs.replicate(values.frame) if self._hubs else values.frame
        # Force a sort-merge join: Spark plans iterations separately and might broadcast in each.
        return salted.join(replicated.hint("merge"), self._keys).drop(SALT_COLUMN)


def contract_edges(links: DataFrame, labels: SizedDataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label``, and drop resulting self-loops."""
    for end in ENDPOINT_COLUMNS:
        lookup = labels.select(col("node").alias(end), "label")
        links = (
            lookup_join(links, lookup, end).withColumn(end, col("label")).drop("label")
        )
    sorted_endpoints = {
        "left": least(*ENDPOINT_COLUMNS),
        "right": greatest(*ENDPOINT_COLUMNS),
    }
    return links.filter(col("left") != col("right")).withColumns(sorted_endpoints)


def resolve_final_labels(levels: list[SizedDataFrame]) -> DataFrame:
    """Map each first-level ``node`` to its final ``label``; each level relabels the one before."""
    result = levels[-1]
    for level in reversed(levels[:-1]):
        label_mapping = result.select(
            col("node").alias("label"), col("label").alias("later")
        )
        result = lookup_join(level.frame, label_mapping, "label", "left").select(
            "node", coalesce("later", "label").alias("label")
        )
    return result.frame if isinstance(result, SizedDataFrame) else result


def assign_group_ids(labelled: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Replace each ``label`` with its minimum node (``group``); add ``size`` and ``extra_aggs``."""
    labelled = checkpoint(labelled)
    groups = labelled.groupBy("label").agg(
        F.min("node").alias("group"), count("*").alias("size"), *extra_aggs
    )
    return lookup_join(labelled, groups, "label").drop("label")
