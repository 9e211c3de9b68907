"""Build the co-mention network and propagate exposure from listed names through it.

Two names are linked if they co-occur in at least two articles. Names that occur in exactly the
same articles, and are all listed or all unlisted, are structurally equivalent. They are merged into
one node, so a long list of names published twice produces one edge instead of one per pair.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from namesieve.graph.edges import ENDPOINT_COLUMNS, Graph
from namesieve.operators.dictionary import get_listed_parties
from namesieve.operators.joins import lookup_join, union_all
from namesieve.operators.pairs import fingerprint_article_sets, find_cooccurring_pairs
from namesieve.runtime import checkpoint, measure

_PASSES_PER_CHECKPOINT = 4


class CoMentionNetwork:
    """A co-occurrence graph built from mentions, with equivalent names merged into one node.

    Attributes:
        names: Each ``entity_norm`` with its ``node`` and the minimum matching ``sanction_id``.
        nodes: Each ``node``, identified by its minimum name, with its number of merged names
            (``twins``) and their minimum ``sanction_id``.
    """

    def __init__(self, mentions: DataFrame, dictionary: DataFrame):
        self._members = checkpoint(
            mentions.select("gkgrecordid", "entity_norm")
            .distinct()
            .toDF("article", "member")
        )
        min_sanction_id = F.min("sanction_id").alias("sanction_id")
        listed = (
            get_listed_parties(dictionary).groupBy("entity_norm").agg(min_sanction_id)
        )
        names = fingerprint_article_sets(self._members).withColumnRenamed(
            "member", "entity_norm"
        )
        names = names.join(listed, "entity_norm", "left")
        names = checkpoint(names.withColumn("is_listed", isnotnull("sanction_id")))

        group_keys = ["articles", "is_listed"]
        node = F.min("entity_norm").alias("node")
        name_count = count("*").alias("twins")
        self._nodes = measure(
            names.groupBy(*group_keys).agg(node, name_count, min_sanction_id)
        )
        self.nodes = self._nodes.frame.drop("articles")
        self.names = lookup_join(
            names, self._nodes.select(*group_keys, "node"), group_keys
        ).drop("articles")

    def links(self) -> DataFrame:
        """Return edges between nodes, weighted by shared article count summed over name pairs."""
        return self._links(self._members, lit(1.0))

    def discounted_links(self) -> DataFrame:
        """Return edges where an article with n names weighs 1 / (n - 1), to discount long lists."""
        sizes = self._members.groupBy("article").count().filter(col("count") > 1)
        return self._links(
            lookup_join(self._members, sizes, "article"), 1 / (col("count") - 1)
        )

    def _links(self, members: DataFrame, weight: Column) -> DataFrame:
        """Build weighted edges; a self-loop holds the weight of all name pairs within a node."""

        def get_name_counts(col_name: str):
            return self._nodes.select(
                col("node").alias(col_name), col("twins").alias(f"{col_name}_twins")
            )

        representatives = checkpoint(
            lookup_join(members, get_name_counts("member"), "member")
        )
        edges = find_cooccurring_pairs(representatives, weight=weight)
        for end in ENDPOINT_COLUMNS:
            edges = lookup_join(edges, get_name_counts(end), end)
        edges = edges.select(
            *ENDPOINT_COLUMNS, col("weight") * col("left_twins") * col("right_twins")
        )

        name_count = col("member_twins")
        self_loops = (
            representatives.filter(name_count > 1)
            .groupBy("member")
            .agg(
                count("*").alias("shared"),
                F.sum(weight * name_count * (name_count - 1) / 2).alias("weight"),
            )
            .filter(col("shared") >= 2)
            .select("member", "member", "weight")
        )
        return edges.union(self_loops).toDF(*ENDPOINT_COLUMNS, "weight")


def compute_exposure_hops(network: CoMentionNetwork) -> DataFrame:
    """Find each reachable name's nearest listed party and its distance in ``hops``, using BFS."""
    listed = network.nodes.filter("is_listed")
    levels = [measure(listed.select("node", lit(0).alias("hops"), "sanction_id"))]
    nearest = F.min(struct("hops", "sanction_id")).alias("nearest")
    with Graph(network.links()) as graph:
        while levels[-1].rows:
            reached = graph.send(levels[-1]).select(
                "neighbour", col("hops") + 1, "sanction_id"
            )
            # A neighbour of the frontier is either unvisited or on one of the last two levels.
            candidates = union_all(level.frame for level in levels[-2:]).union(reached)
            shortest = (
                candidates.groupBy("node").agg(nearest).select("node", "nearest.*")
            )
            levels.append(measure(shortest.filter(col("hops") == len(levels))))
    paths = union_all(level.frame for level in levels).withColumnRenamed(
        "sanction_id", "reached"
    )
    sanction_id = coalesce("sanction_id", "reached").alias("sanction_id")
    return lookup_join(network.names, paths, "node").select(
        "entity_norm", "hops", sanction_id
    )


def propagate_risk(
    network: CoMentionNetwork, passes: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank seeded from the listed names, whose initial scores sum to 1.

    In each iteration a name distributes a ``damping`` fraction of its score to its neighbours by
    edge weight. The rest, and the full score of dangling names, is split evenly among listed names.
    """
    is_listed = col("is_listed")
    is_linked = col("strength").isNotNull()
    name_count = col("twins")
    with Graph(network.links()) as graph:
        nodes = checkpoint(network.nodes.join(graph.strengths(), "node", "left"))
        count_exprs = (
            zeroifnull(F.sum(expr))
            for expr in (name_count, when(~is_linked, name_count))
        )
        num_listed, num_dangling = nodes.filter(is_listed).agg(*count_exprs).first()

        def build_restart_scores(restart_score: float) -> DataFrame:
            score = when(is_listed, restart_score * name_count).otherwise(0.0)
            return nodes.filter(is_linked).select(
                "node", "strength", score.alias("score")
            )

        # A dangling listed name only ever holds the restart score, so the next restart score can
        # be derived from the previous one without aggregating over the graph.
        restart_score = 1 / max(num_listed, 1)
        scores = measure(build_restart_scores(restart_score)).in_loop(passes)
        for iteration in range(1, passes + 1):
            restart_score = (
                1 - damping + damping * num_dangling * restart_score
            ) / max(num_listed, 1)
            contribution = damping * col("score") * col("weight") / col("strength")
            messages = graph.send(scores).select("neighbour", lit(None), contribution)
            next_scores = (
                build_restart_scores(restart_score)
                .union(messages)
                .groupBy("node")
                .agg(F.max("strength").alias("strength"), F.sum("score").alias("score"))
            )
            if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == passes:
                next_scores = checkpoint(next_scores)
            # The node set is the same in every iteration, so reuse the measured size.
            scores = replace(scores, frame=next_scores)
    score = coalesce(
        col("score") / name_count, when(is_listed, restart_score), lit(0.0)
    ).alias("score")
    name_scores = nodes.join(scores.frame.drop("strength"), "node", "left").select(
        "node", score
    )
    return lookup_join(network.names, name_scores, "node").select(
        "entity_norm", is_listed, "score"
    )
