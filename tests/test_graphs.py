from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import array, randn

from namesieve.graph import variants
from namesieve.graph.communities import co_mention_communities
from namesieve.graph.components import connected_components
from namesieve.graph.exposure import (
    CoMentionNetwork,
    compute_exposure_hops,
    propagate_risk,
)
from namesieve.queries import networks
from namesieve.queries.common import load_hosted_name_vectors
from namesieve.runtime import measure
from tests.support import (
    to_multiset,
    frame,
    reference_components,
    reference_distance,
    run_sql,
)

EDGES_SCHEMA = "left string, right string, weight double"
VECTORS_SCHEMA = "entity_norm string, embedding array<double>"


def build_network(spark, articles, listed):
    mentions = [(f"a{i}", name) for i, names in enumerate(articles) for name in names]
    return CoMentionNetwork(
        frame(spark, "gkgrecordid string, entity_norm string", mentions),
        frame(spark, "norm_name string, id string", listed.items()),
    )


def find_close_pairs(vectors):
    pairs = combinations(vectors, 2)
    return [
        (a, b) for a, b in pairs if reference_distance(vectors[a], vectors[b]) <= 0.1
    ]


def reference_propagation(nodes, listed, edges, iterations):
    out_weight = Counter()
    for node, _, weight in edges:
        out_weight[node] += weight
    scores = {node: (node in listed) / max(len(listed), 1) for node in nodes}
    for _ in range(iterations):
        restart_mass = sum(
            score * (0.15 if out_weight[node] else 1) for node, score in scores.items()
        )
        next_scores = {
            node: (node in listed) * restart_mass / max(len(listed), 1)
            for node in nodes
        }
        for node, neighbour, weight in edges:
            next_scores[neighbour] += 0.85 * scores[node] * weight / out_weight[node]
        scores = next_scores
    return scores


def test_connected_components_of_chain_star_and_isolated_nodes(spark, any_size):
    chain = [f"c{n:03}" for n in range(60)]
    spokes = [f"s{n}" for n in range(80)]
    edges = [
        *pairwise(chain),
        *(("hub", spoke) for spoke in spokes),
        ("x", "x"),
        ("hub", "s1"),
    ]
    nodes = [*chain, *spokes, "hub", "x", "alone"]
    expected = reference_components(nodes, edges)
    sizes = Counter(expected.values())
    result_df = connected_components(
        frame(spark, "node string", zip(nodes)), frame(spark, EDGES_SCHEMA, edges)
    )
    assert to_multiset(result_df) == to_multiset(
        (node, label, sizes[label]) for node, label in expected.items()
    )


def test_variant_clustering_has_no_false_merges_and_few_splits(spark, any_size):
    rng = np.random.default_rng(3)
    matrix = np.repeat(rng.normal(size=(40, 16)), 5, axis=0) + rng.normal(
        0, 0.3, (200, 16)
    )
    with_duplicates = matrix.tolist() + [matrix[0].tolist()] * 60
    vectors = {f"n{n:03}": vector for n, vector in enumerate(with_duplicates)}
    edges = find_close_pairs(vectors)
    expected = reference_components(vectors, edges)

    vectors_df = frame(spark, VECTORS_SCHEMA, vectors.items())
    rows = variants.cluster_name_variants(vectors_df).collect()
    actual = {row.entity_norm: row.canonical_name for row in rows}
    sizes = Counter(actual.values())
    assert len(rows) == len(vectors)
    assert all(
        expected[name] == expected[canonical] and canonical <= name
        for name, canonical in actual.items()
    )
    assert all(row.cluster_size == sizes[row.canonical_name] for row in rows)
    non_duplicate_edges = [(a, b) for a, b in edges if b < "n200"]
    assert len(non_duplicate_edges) > 100 and sum(
        actual[a] != actual[b] for a, b in edges
    ) <= 0.05 * len(non_duplicate_edges)


def test_oversized_bucket_is_compared_exhaustively(spark, monkeypatch, any_size):
    monkeypatch.setattr(variants, "_SCOUTS", 1)
    monkeypatch.setattr(variants, "_STRIP", 2)
    # A dense cluster of near-duplicates skews its buckets, and a chain of vectors extends from it.
    rng = np.random.default_rng(4)
    angles = [*rng.uniform(-0.01, 0.01, 150), *np.arange(0.45, 3, 0.44), 4.0, 4.4, 5.2]
    vectors = {
        f"n{n:03}": [np.cos(angle), np.sin(angle)] for n, angle in enumerate(angles)
    }
    vectors_df = frame(spark, VECTORS_SCHEMA, vectors.items())
    result_df = variants.cluster_name_variants(vectors_df, probes=16).select(
        "entity_norm", "canonical_name"
    )
    assert dict(result_df.collect()) == reference_components(
        vectors, find_close_pairs(vectors)
    )


@pytest.mark.parametrize("count", [400, 40_000])
def test_hashing_assigns_each_vector_to_a_fixed_number_of_small_buckets(spark, count):
    embedding = array(*(randn(seed * 100) for seed in range(32)))
    vectors_df = (
        spark.range(count)
        .selectExpr("string(id) AS node")
        .withColumn("embedding", embedding)
    )
    sizes = dict(
        variants._hash_into_buckets(measure(vectors_df), 8)
        .groupBy("cell")
        .count()
        .collect()
    )
    assert sum(sizes.values()) == 8 * count and max(sizes.values()) < 4 * count**0.5


def test_variant_query_splits_few_linked_pairs(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    names, vectors = zip(*load_hosted_name_vectors(spark, data_dir).collect())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = [
        (names[a], names[b])
        for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.9)
        if a < b
    ]
    actual = dict(
        networks.name_variant_clusters(spark, data_dir).drop("cluster_size").collect()
    )
    expected = reference_components(names, edges)
    assert actual.keys() == expected.keys() and all(
        expected[a] == expected[b] for a, b in actual.items()
    )
    assert sum(actual[a] != actual[b] for a, b in edges) <= 0.01 * len(edges)


def test_exposure_hops_pick_nearest_party_and_break_ties_by_id(spark, any_size):
    articles = [*pairwise("abcde"), ("x", "y"), ("p", "q", "r", "s")] * 2 + [
        ("alone", "x")
    ]
    listed = {"a": "W2", "e": "W1", "alone": "W3", "p": "W5", "q": "W4"}
    result_df = compute_exposure_hops(build_network(spark, articles, listed))
    assert {
        row.entity_norm: (row.hops, row.sanction_id) for row in result_df.collect()
    } == {
        **{name: (0, party) for name, party in listed.items()},
        "b": (1, "W2"),
        "c": (2, "W1"),
        "d": (1, "W1"),
        "r": (1, "W4"),
        "s": (1, "W4"),
    }


def test_repeated_long_name_list_avoids_pairwise_expansion(spark):
    names = [f"guest {i:05}" for i in range(20_000)]
    network = build_network(spark, [names, names], {names[7]: "W1"})
    assert network.links().count() == 2
    assert to_multiset(compute_exposure_hops(network), "hops") == {
        (0,): 1,
        (1,): 19_999,
    }
    scores = dict(propagate_risk(network, passes=2).drop("is_listed").collect())
    listed_score = 0.15 + 0.85 * 0.85 / 19_999
    assert scores.pop(names[7]) == pytest.approx(listed_score)
    assert list(scores.values()) == pytest.approx(
        [(1 - listed_score) / 19_999] * 19_999
    )


def test_risk_propagation_matches_brute_force(spark, odd_dir):
    nodes = [row[0] for row in run_sql(odd_dir, "name_totals")[1]]
    listed = {row[0] for row in run_sql(odd_dir, "match_exact")[1]}
    edges = [row[:3] for row in run_sql(odd_dir, "co_mention_links")[1]]
    rows = networks.risk_propagation(spark, odd_dir).collect()
    assert {row.entity_norm for row in rows if row.is_listed} == listed
    scores = {row.entity_norm: row.score for row in rows}
    assert scores == pytest.approx(
        reference_propagation(nodes, listed, edges, 20), abs=1e-12
    )
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("listed", [{"s1", "alone"}, set()])
def test_risk_propagation_handles_skewed_hub_node(spark, listed, as_if_large):
    edges = [("hub", f"s{n}", 2 + n) for n in range(80)]
    nodes = ["hub", "alone", *(spoke for _, spoke, _ in edges)]
    articles = [
        ("alone",),
        *(endpoints for *endpoints, weight in edges for _ in range(weight)),
    ]
    network = build_network(spark, articles, dict.fromkeys(listed, "W1"))
    rows = propagate_risk(network, passes=2).collect()
    expected = reference_propagation(
        nodes, listed, edges + [(b, a, w) for a, b, w in edges], 2
    )
    assert {row.entity_norm: row.score for row in rows} == pytest.approx(
        expected, abs=1e-12
    )


def test_community_detection_separates_loosely_connected_cliques(spark, any_size):
    cliques = [[f"{letter}{n}" for n in range(5)] for letter in "abc"] + [["x0", "x1"]]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    articles = pairs * 10 + [("a0", "b0"), ("b1", "c1")] * 2 + [("unlinked", "a0")]
    assert to_multiset(
        co_mention_communities(build_network(spark, articles, {"b3": "W1"}))
    ) == to_multiset(
        (node, node == "b3", clique[0], len(clique), clique.count("b3"))
        for clique in cliques
        for node in clique
    )


def test_news_communities_have_high_modularity(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = networks.co_mention_communities(spark, data_dir).collect()
    community = {row.entity_norm: row.community for row in rows}
    volumes = Counter()
    internal_weight = 0.0
    edges = run_sql(data_dir, "co_mention_links")[1]
    for node, neighbour, _, weight in edges:
        volumes[community[node]] += weight
        internal_weight += weight * (community[node] == community[neighbour])
    assert (
        internal_weight / volumes.total()
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        >= 0.85
    )
    component = reference_components(
        {edge[0] for edge in edges}, (edge[:2] for edge in edges)
    )
    assert community.keys() == component.keys()
    assert all(component[node] == component[label] for node, label in community.items())
