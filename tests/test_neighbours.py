from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from namesieve.operators.index import (
    VectorIndex,
    build_ivf,
    evaluate_index_recall,
    knn_ivf,
)
from namesieve.operators.neighbours import NeighbourSearch, nearest_among_many
from namesieve.plans.vector_stores import StoredIndex
from namesieve.queries import search
from namesieve.sources.inputs import load
from namesieve.vectors.block_search import CandidateBlock, Ranking
from namesieve.vectors.cosine import from_matrix
from namesieve.vectors.models import TrigramModel
from tests.support import to_multiset, configured, frame, reference_distance

RANKING = Ranking(3, ("party", "alias"))

_rng = np.random.default_rng(7)

# A small integer range produces many duplicate vectors and tied distances.
QUERIES = [(f"q{n}", [1.0, *_rng.integers(-2, 3, 3).tolist()]) for n in range(60)]
QUERIES += [("huge", [1e300, -1e300, 0.0, 1e299]), ("tiny", [1e-300, 0.0, 2e-300, 0.0])]
CANDIDATES = [
    (
        f"p{n % 9}",
        [None, "a", "Z", "ｚ", "😀"][n % 5],
        [1.0, *_rng.integers(-1, 2, 3).tolist()],
    )
    for n in range(70)
]
CANDIDATES += CANDIDATES[:4] + [("p0", "scaled", [1e200, 0.0, 2e200, 0.0])]


@pytest.fixture(scope="module")
def queries(spark):
    return frame(spark, "query string, embedding array<double>", QUERIES)


@pytest.fixture(scope="module")
def candidates(spark):
    return frame(
        spark, "party string, alias string, embedding array<double>", CANDIDATES
    )


def brute_force(max_distance=2.0, one_per_party=False, candidates=CANDIDATES):
    for query, query_vector in QUERIES:
        scored = [
            (*labels, reference_distance(query_vector, vector))
            for *labels, vector in candidates
        ]
        scored.sort(key=lambda row: (row[2], row[0], row[1] is not None, row[1]))
        if one_per_party:
            best_by_party = {row[0]: row for row in reversed(scored)}
            scored = sorted(best_by_party.values(), key=lambda row: (row[2], row[0]))
        for rank, row in enumerate(scored[:3], 1):
            if row[2] <= max_distance:
                yield query, rank, *row


@pytest.mark.parametrize("max_distance", [2.0, 0.1])
def test_exact_search_matches_brute_force(queries, candidates, max_distance, any_size):
    result_df = NeighbourSearch(candidates, RANKING).nearest(queries, max_distance)
    assert to_multiset(result_df) == to_multiset(brute_force(max_distance))


def test_tiled_search_fallback_matches_brute_force(
    queries, candidates, as_if_large, monkeypatch
):
    monkeypatch.setattr("namesieve.operators.neighbours._MAX_PASSES", 2)
    assert to_multiset(
        NeighbourSearch(candidates, RANKING).nearest(queries)
    ) == to_multiset(brute_force())


def test_neighbours_are_deduplicated_by_party(queries, candidates, any_size):
    ranking = Ranking(3, RANKING.ties, one_per="party")
    result_df = NeighbourSearch(candidates, ranking).nearest(queries, 0.3)
    assert to_multiset(result_df) == to_multiset(brute_force(0.3, one_per_party=True))


@pytest.mark.parametrize("count", [0, 2])
def test_search_handles_fewer_than_k_candidates(queries, candidates, count):
    result_df = NeighbourSearch(candidates.limit(count), RANKING).nearest(queries)
    assert to_multiset(result_df) == to_multiset(
        brute_force(candidates=CANDIDATES[:count])
    )


def test_nearest_among_many_matches_brute_force(spark, queries, any_size):
    candidate_rows = [
        (f"n{n:02}", None, vector) for n, (_, _, vector) in enumerate(CANDIDATES)
    ]
    names_df = frame(
        spark,
        "name string, embedding array<double>",
        [(n, v) for n, _, v in candidate_rows],
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = to_multiset(nearest_among_many(queries, names_df, 3, "name"))
    assert actual == to_multiset(
        (q, rank, name, d)
        for q, rank, name, _, d in brute_force(candidates=candidate_rows)
    )


@pytest.mark.parametrize("suffix", ["", " international shipping holdings limited"])
def test_bound_pruning_preserves_all_matches(suffix):
    # With the common suffix, nearly all pairs pass the bound, so the search stops pruning.
    rng = np.random.default_rng(1)
    texts = sorted(
        {"".join(rng.choice(list("abcdefgh "), 14)) + suffix for _ in range(900)}
    )
    encode = TrigramModel().load()
    candidate_vectors = encode(texts)
    query_vectors = encode(["x" + text[1:] for text in texts[:200]])
    table = pa.table({"text": texts, "embedding": from_matrix(candidate_vectors)})
    block = CandidateBlock(table, Ranking(3, ("text",)))
    actual = block.nearest(
        pa.table({"row": range(200), "embedding": from_matrix(query_vectors)}), 0.22
    )

    norm_products = (
        np.outer((query_vectors**2).sum(axis=1), (candidate_vectors**2).sum(axis=1))
        ** 0.5
    )
    distances = np.round(1 - query_vectors @ candidate_vectors.T / norm_products, 9)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :3]
    expected = [
        (r, texts[c]) for r in range(200) for c in nearest[r] if distances[r, c] <= 0.22
    ]
    assert len(expected) > 150
    assert list(zip(actual["row"].to_pylist(), actual["text"].to_pylist())) == expected


@pytest.mark.parametrize(
    ("vectors", "complaint"),
    [
        ([[1.0, 2.0], [1.0]], "one length"),
        ([[1.0, 2.0, 3.0]], "different lengths"),
        ([[0.0, 0.0]], "no cosine distance"),
        ([[float("nan"), 1.0]], "no cosine distance"),
    ],
)
def test_invalid_vectors_are_rejected(vectors, complaint):
    block = CandidateBlock(
        pa.table({"id": ["a"], "embedding": [[1.0, 0.0]]}), Ranking(1, ("id",))
    )
    with pytest.raises(ValueError, match=complaint):
        block.nearest(pa.table({"embedding": vectors}), 2.0)


@pytest.fixture(scope="module")
def index(candidates):
    return build_ivf(candidates, lists=8)


def test_ivf_assigns_vectors_to_nearest_centroid(index):
    members = index.members.collect()
    assert len(members) == len(CANDIDATES) and len(index.centres) <= 8
    assert len({(tuple(m.embedding), m.list_id) for m in members}) == len(
        {tuple(m.embedding) for m in members}
    )
    for member in members:
        distances = [
            reference_distance(member.embedding, centroid) for centroid in index.centres
        ]
        assert distances[member.list_id] == min(distances)


def test_ivf_search_is_exact_when_probing_all_lists(queries, index, any_size):
    assert to_multiset(knn_ivf(queries, index, RANKING, fraction=1.0)) == to_multiset(
        brute_force()
    )


def test_recall_report_matches_ivf_search_results(queries, index):
    # Some candidates share a party and alias, so the vector is needed to distinguish them.
    members_df = index.members.withColumn("vector", col("embedding").cast("string"))
    index = VectorIndex(index.centres, members_df)
    ranking = Ranking(3, (*RANKING.ties, "vector"))
    exact_matches = to_multiset(
        NeighbourSearch(members_df, ranking).nearest(queries, 0.3),
        "query",
        *ranking.ties,
    )
    assert exact_matches.total() == len(list(brute_force(0.3)))
    report = evaluate_index_recall(queries, index, ranking, 0.3, (1, 25, 100)).collect()
    for row in report:
        ivf_matches = to_multiset(
            knn_ivf(queries, index, ranking, row.probe_pct / 100),
            "query",
            *ranking.ties,
        )
        assert (row.true_matches, row.found_matches) == (
            exact_matches.total(),
            (exact_matches & ivf_matches).total(),
        )
    assert report[0].recall < report[-1].recall == 1


def test_probe_count_rounds_up_but_ignores_floating_point_error():
    index = VectorIndex(np.zeros((100, 2)), None)
    assert [index.probes(fraction) for fraction in (0.001, 0.07, 0.101)] == [1, 7, 11]


@pytest.mark.parametrize(
    "kept", [[], [[1.0, 0.0]], [[1.0, 0.0], [1.0, 0.0], [-1.0, 0.0]]]
)
def test_rebuild_replaces_the_index_and_counts_invalid_vectors(spark, folder, kept):
    def make_vectors(embeddings):
        return frame(spark, "id int, embedding array<double>", enumerate(embeddings))

    stored_index = StoredIndex(spark, folder)
    stored_index.rebuild(make_vectors([[0.0, 1.0], [1.0, 1.0]]), 2, lists=1)
    assert (
        stored_index.rebuild(
            make_vectors([*kept, None, [0.0, 0.0]]), 2, lists=100
        ).invalid
        == 2
    )
    index = stored_index.load()
    assert sorted(row.embedding for row in index.members.collect()) == sorted(kept)
    assert len(index.centres) == len({tuple(vector) for vector in kept})


def test_watchlist_index_has_low_clustering_cost(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    vectors = dict(load(spark, data_dir, "watchlist_vectors").collect())
    rows = search.vector_index_build(spark, data_dir).collect()
    ivf_lists = defaultdict(list)
    for row in rows:
        ivf_lists[row.list_id].append(
            vectors[row.content] / np.linalg.norm(vectors[row.content])
        )

    def compute_cost(unit_vectors):
        return len(unit_vectors) - np.linalg.norm(np.sum(unit_vectors, axis=0))

    assert all(row.list_size == len(ivf_lists[row.list_id]) for row in rows)
    assert sum(map(compute_cost, ivf_lists.values())) <= 0.45 * compute_cost(
        np.concatenate(list(ivf_lists.values()))
    )


def test_ivf_search_has_high_recall_when_probing_ten_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact_rows = search.knn_exact(spark, data_dir).collect()
    kth_distance = {
        row.entity_norm: row.distance for row in exact_rows if row.neighbour_rank == 3
    }
    ivf_rows = search.knn_ivf(spark, data_dir).collect()
    assert sum(
        row.distance <= kth_distance[row.entity_norm] for row in ivf_rows
    ) >= 0.9 * len(exact_rows)
    assert max(Counter(row.entity_norm for row in ivf_rows).values()) == 3

    recalls = {
        row.probe_pct: row for row in search.index_recall(spark, data_dir).collect()
    }
    assert recalls[100].found_matches == sum(row.distance <= 0.22 for row in exact_rows)
    assert recalls[100].recall == 1 and recalls[10].recall >= 0.9

    for row in search.distance_quantiles(spark, data_dir).collect():
        distances = sorted(
            r.distance for r in exact_rows if r.neighbour_rank == row.neighbour_rank
        )
        positions = [
            n for n, distance in enumerate(distances, 1) if distance == row.distance
        ]
        assert row.row_count == len(distances)
        assert (
            min(abs(n - len(distances) * row.pct / 100) for n in positions)
            <= 1 + len(distances) / 200
        )
