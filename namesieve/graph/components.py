"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every task labels the components of its local edges, nodes sharing a label are
merged, and edges within a label are dropped. Labels use a new random order each time, so even a
long chain shrinks by a constant factor per iteration, and a hub's edges are never collected into a
single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from namesieve.graph.edges import (
    ENDPOINT_COLUMNS,
    resolve_final_labels,
    assign_group_ids,
    contract_edges,
)
from namesieve.runtime import ROWS_PER_TASK, measure
from namesieve.vectors.block_search import encode


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with its component's minimum node (``group``) and ``size``."""
    remaining = measure(links.select(*ENDPOINT_COLUMNS))
    levels = []
    while remaining.rows or not levels:
        levels.append(
            measure(_choose_labels(remaining.frame, seed=len(levels)), as_table=True)
        )
        remaining = measure(contract_edges(remaining.frame, levels[-1]).distinct())
    labelled = nodes.join(resolve_final_labels(levels), "node", "left")
    return assign_group_ids(labelled.withColumn("label", coalesce("label", "node")))


def _choose_labels(links: DataFrame, seed: int) -> DataFrame:
    """Label each linked ``node`` with the lowest-ranked node in its task-local components."""
    chunk_rows = ROWS_PER_TASK.of(links.sparkSession)
    ranked = links.withColumns(
        {f"{end}_rank": xxhash64(end, lit(seed)) for end in ENDPOINT_COLUMNS}
    )
    candidate_labels = ranked.mapInArrow(
        lambda batches: map(_propose_labels, _chunk_batches(batches, chunk_rows)),
        "node string, rank long, label string",
    )
    return candidate_labels.groupBy("node").agg(min_by("label", "rank").alias("label"))


def _propose_labels(links: pa.Table) -> pa.RecordBatch:
    nodes, endpoint_ids = encode(
        pa.chunked_array(
            [chunk for end in ENDPOINT_COLUMNS for chunk in links[end].chunks]
        )
    )
    ranks = np.empty(len(nodes), np.int64)
    ranks[endpoint_ids] = np.concatenate(
        [links[f"{end}_rank"].to_numpy() for end in ENDPOINT_COLUMNS]
    )
    rank_order = np.argsort(ranks)
    sorted_positions = np.argsort(rank_order)
    roots = np.arange(len(nodes))
    union_components(roots, *np.split(sorted_positions[endpoint_ids], 2))
    labels = rank_order[roots[sorted_positions]]
    return pa.record_batch(
        {"node": nodes, "rank": ranks[labels], "label": nodes.take(labels)}
    )


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Update ``roots`` in place so each index points to the smallest index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
