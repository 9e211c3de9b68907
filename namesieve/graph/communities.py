"""Community detection on names, using a parallel Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain until convergence. Each
community is then contracted into a single node, and the process repeats on the smaller graph.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when, xxhash64, zeroifnull

from namesieve.graph.edges import (
    Graph,
    resolve_final_labels,
    assign_group_ids,
    contract_edges,
)
from namesieve.graph.exposure import CoMentionNetwork
from namesieve.operators.joins import lookup_join
from namesieve.runtime import SizedDataFrame, measure, scratch_table

# Approximate number of times state is distributed in one run, across all levels, at three times
# per sweep.
_MAX_SWEEPS = 32


def co_mention_communities(network: CoMentionNetwork) -> DataFrame:
    """Return each linked name's ``community``, with its size and number of listed names."""
    labelled = lookup_join(
        network.names, find_communities(network.discounted_links()), "node"
    )
    labelled = labelled.select(col("entity_norm").alias("node"), "is_listed", "label")
    return assign_group_ids(
        labelled, count_if("is_listed").alias("listed_names")
    ).select(
        col("node").alias("entity_norm"),
        "is_listed",
        col("group").alias("community"),
        col("size").alias("community_size"),
        "listed_names",
    )


def find_communities(links: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return each linked ``node`` with its community ``label``.

    Sweeps and levels repeat until the modularity gain falls below ``tolerance``. A sweep or level
    that lowers modularity is discarded.
    """
    graph = Graph(links)
    nodes = measure(graph.strengths()).frame
    total_strength = nodes.agg(F.sum("strength")).first()[0] or 1.0
    levels = []
    while True:
        with graph:
            state, gain = _optimize_modularity(graph, nodes, total_strength, tolerance)
        levels.append(state.select("node", "label"))
        if gain < tolerance:
            return resolve_final_labels(levels)
        undirected_edges = graph.edges.frame.filter(col("node") < col("neighbour"))
        contracted = contract_edges(
            undirected_edges.toDF("left", "right", "weight"), levels[-1]
        )
        graph = Graph(
            contracted.groupBy("left", "right").agg(F.sum("weight").alias("weight"))
        )
        nodes = state.frame.select("label", "mass").distinct().toDF("node", "strength")


def _optimize_modularity(
    graph: Graph, nodes: DataFrame, total: float, tolerance: float
) -> tuple[SizedDataFrame, float]:
    """Run sweeps from singleton communities and return the best state and its modularity gain.

    The state holds each ``node``'s ``strength`` and ``label``, and its community's total strength
    (``mass``).
    """
    singletons = nodes.withColumns({"label": col("node"), "mass": col("strength")})
    state = measure(singletons).in_loop(_MAX_SWEEPS)
    best_state = state
    modularity_history = [-math.inf]
    for sweep in count():
        moves = scratch_table(_run_sweep(graph, state, total, sweep))
        sum_exprs = (zeroifnull(F.sum(name)) for name in ("quality", "promise"))
        modularity, estimated_gain = moves.agg(*sum_exprs).first()
        actual_gain = modularity - modularity_history[-1]
        if actual_gain > 0:
            best_state = state
            modularity_history.append(modularity)
        if actual_gain < tolerance or estimated_gain < tolerance:
            return best_state, modularity_history[-1] - modularity_history[1]
        relabelled = moves.select("node", "strength", "label")
        masses = relabelled.groupBy("label").agg(
            F.round(F.sum("strength"), 9).alias("mass")
        )
        next_state = lookup_join(
            relabelled, measure(masses).in_loop(_MAX_SWEEPS), "label"
        )
        state = measure(next_state).in_loop(_MAX_SWEEPS)


def _run_sweep(
    graph: Graph, state: SizedDataFrame, total: float, sweep: int
) -> DataFrame:
    """Compute each node's next community ``label``.

    The result also includes ``quality``, the node's modularity contribution before the move, and
    ``promise``, the gain from its best move assuming no other node moves.
    """
    messages = graph.send(state).filter(col("node") != col("neighbour"))
    community_weights = (
        messages.select(col("neighbour").alias("node"), "label", "mass", "weight")
        .union(state.frame.select("node", "label", "mass", lit(0.0)))
        .groupBy("node", "label", "mass")
        .agg(F.sum("weight").alias("pull"))
    )
    assignments = state.select(
        "node", "strength", struct("mass", "label").alias("home")
    )
    candidate = struct("mass", "label")
    strength = col("strength")
    is_current = candidate == col("home")
    mass_without_node = col("mass") - when(is_current, strength).otherwise(0.0)
    gain = F.round(col("pull") - strength * mass_without_node / total, 9)
    best_moves = (
        graph.attach(community_weights, assignments)
        .groupBy("node", "strength", "home")
        .agg(
            F.max(struct(gain.alias("gain"), candidate.alias("option"))).alias("best"),
            F.max(when(is_current, gain)).alias("at_home"),
        )
    )
    # Moving all nodes at once would just make neighbours swap communities. Moves to a higher-mass
    # community cannot swap; after the first sweep, a different random half of the rest is allowed
    # each time.
    can_move = col("best.option") > col("home")
    if sweep:
        can_move |= xxhash64("node", lit(sweep)) > 0
    return best_moves.select(
        "node",
        "strength",
        when(can_move, col("best.option.label"))
        .otherwise(col("home.label"))
        .alias("label"),
        (col("at_home") / total).alias("quality"),
        (2 * (col("best.gain") - col("at_home")) / total).alias("promise"),
    )
