from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from namesieve.llm import hnsw, mtree, queries, sql, vector_shards
from tests.llm.support import EMBEDDINGS_SCHEMA, run_sql, with_conflicting_columns
from tests.support import to_multiset, frame

INVALID_VECTORS = [
    (900, None),
    (901, []),
    (902, [1.0, None, 0.0]),
    (903, [math.nan, 1.0, 0.0]),
    (904, [-math.inf, 1.0, 0.0]),
    (None, [1.0, 1.0, 1.0]),
]


def brute_force(rows, k, convert=float):
    vectors = {vec_id: [convert(x) for x in vector] for vec_id, vector in rows}
    for query_id, query in vectors.items():
        candidate_ids = (
            i
            for i, vector in vectors.items()
            if i != query_id and len(vector) == len(query)
        )
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vectors[i])), i) for i in candidate_ids
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        )


def test_exact_search_handles_ties_duplicates_and_invalid_vectors(
    spark, monkeypatch, folder, any_size
):
    monkeypatch.setattr(vector_shards, "_QUERIES_PER_BLOCK", 60)
    random_vectors = (np.random.default_rng(1).integers(-3, 4, (100, 3)) / 100).tolist()
    edge_cases = [
        [0.0, 0.0, 0.0],
        [4e6, -4e6, 1.0],
        [4e6, -4e6, 0.99],
        [1.0, 2.0],
        [-1.0, 0.5],
    ]
    rows = list(enumerate(random_vectors + [[0.01, 0.02, 0.02]] * 50 + edge_cases))
    df = frame(
        spark,
        EMBEDDINGS_SCHEMA,
        rows + rows[:5] + INVALID_VECTORS + [(905, [1e300, 0.0, 0.0])],
    )
    df = with_conflicting_columns(df)
    mtree.build_mtrees(df, shard_rows=60, page_size=3).write.parquet(folder)
    actual_df = mtree.exact_top_k(spark.read.parquet(folder), df, k=5)
    assert to_multiset(actual_df) == to_multiset(
        brute_force(rows, 5, lambda x: math.floor(256 * x))
    )


def test_bounds_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(2)
    centres = rng.integers(-999, 999, (40, 8))
    vectors = centres.repeat(100, 0) + rng.integers(-30, 30, (4000, 8))
    ids = np.arange(4000)
    query_ids = np.arange(0, 4000, 50)
    shard = {"ids": ids, "vectors": vectors, **mtree.bulk_load(vectors, page_size=16)}
    search = mtree.BestFirstSearch(shard, query_ids, vectors[query_ids], k=5)
    search.run()
    scores = np.where(
        query_ids[:, None] == ids, -np.inf, vectors[query_ids] @ vectors.T
    )
    assert np.array_equal(
        search.places, np.argsort(-scores, axis=1, kind="stable")[:, :5]
    )
    assert search.computed < 0.5 * scores.size


def test_exact_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    expected = run_sql(data_dir, sql.TOP_INNER_PRODUCTS_SQL)
    assert to_multiset(queries.mtree_top_k(spark, data_dir)) == to_multiset(expected)


def test_small_hnsw_graphs_are_exact_with_ties_duplicates_and_invalid_vectors(
    spark, folder
):
    random_vectors = (
        np.random.default_rng(3).integers(1, 4, (25, 3)).astype(float).tolist()
    )
    rows = list(
        enumerate(
            random_vectors + [[2.0, -1.0, 3.0]] * 90 + [[1.0, 2.0], [-1e100, 0.5]]
        )
    )
    df = frame(
        spark,
        EMBEDDINGS_SCHEMA,
        rows + rows[:5] + INVALID_VECTORS + [(905, [0.0, -0.0, 0.0])],
    )
    df = with_conflicting_columns(df)
    hnsw.build_graphs(df, shard_rows=60).write.parquet(folder)
    actual_df = hnsw.approximate_top_k(spark.read.parquet(folder), df, k=20)
    assert to_multiset(actual_df) == to_multiset(brute_force(rows, 20))


def recall(results, ids, matrix):
    """Return mean recall@20 over IDs divisible by 20, asserting that the scores are exact."""
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    recalls = []
    for query_id in ids[ids % 20 == 0]:
        scores = np.where(
            ids == query_id, -np.inf, matrix @ matrix[index_by_id[query_id]]
        )
        ranked = sorted(row for row in results if row.query_id == query_id)
        exact_scores = [scores[index_by_id[row.vec_id]] for row in ranked]
        assert [row["rank"] for row in ranked] == list(range(1, 21))
        assert [row.score for row in ranked] == pytest.approx(
            sorted(exact_scores, reverse=True), rel=1e-12
        )
        recalls.append(np.mean(exact_scores >= np.sort(scores)[-20]))
    return np.mean(recalls)


def test_recall_across_shards_with_varying_norms_and_many_near_duplicates(spark):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(6000, 32)) * rng.lognormal(0, 0.5, (6000, 1))
    matrix[::3] = matrix[0] + rng.normal(0, 0.01, (2000, 32))
    df = frame(spark, EMBEDDINGS_SCHEMA, enumerate(matrix.tolist()))
    index_df = hnsw.build_graphs(df, shard_rows=3000)
    shards = index_df.collect()
    assert sorted(vec_id for shard in shards for vec_id in shard.ids) == list(
        range(6000)
    )
    assert [len(shard.layer_sizes) for shard in shards] == [3, 3]
    results = hnsw.approximate_top_k(
        index_df, df.filter("vec_id % 20 = 0"), k=20
    ).collect()
    assert recall(results, np.arange(6000), matrix) >= 0.9


def test_approximate_query_recall(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet")
    results = queries.hnsw_neighbours(spark, f"{data_root}/sf0.1").collect()
    matrix = np.array(table["embedding"].to_pylist())
    assert recall(results, table["vec_id"].to_numpy(), matrix) >= 0.98


@pytest.mark.parametrize(
    ("build", "search"),
    [
        (mtree.build_mtrees, mtree.exact_top_k),
        (hnsw.build_graphs, hnsw.approximate_top_k),
    ],
)
@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_results(spark, build, search, rows):
    df = frame(spark, EMBEDDINGS_SCHEMA, rows)
    assert search(build(df), df, k=3).collect() == []
