"""Tests that search over sparse count vectors is exact and avoids dense multiplication."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from namesieve.vectors.block_search import CandidateBlock, Ranking
from namesieve.vectors.cosine import Vectors, from_matrix
from namesieve.vectors.models import TrigramModel

_rng = np.random.default_rng(5)

# Synthetic names. The small alphabet produces many tied distances.
NAMES = sorted({"".join(_rng.choice(list("abcde"), 5 + n % 20)) for n in range(5000)})


@pytest.fixture
def multiplied(monkeypatch) -> list[int]:
    """Record the indices of queries that fall back to matrix multiplication."""
    query_indices, original = [], Vectors._by_products

    def record_rows(vectors, rows, *args):
        query_indices.extend(rows.tolist())
        return original(vectors, rows, *args)

    monkeypatch.setattr(Vectors, "_by_products", record_rows)
    return query_indices


def assert_equals_brute_force(queries, candidates, max_distance):
    query_vecs, candidate_vecs = map(TrigramModel().load(), (queries, candidates))
    table = pa.table(
        {"column": range(len(candidate_vecs)), "embedding": from_matrix(candidate_vecs)}
    )
    actual = CandidateBlock(table, Ranking(3, ("column",))).nearest(
        pa.table({"row": range(len(query_vecs)), "embedding": from_matrix(query_vecs)}),
        max_distance,
    )
    norm_products = (
        np.outer((query_vecs**2).sum(axis=1), (candidate_vecs**2).sum(axis=1)) ** 0.5
    )
    distances = np.round(1 - query_vecs @ candidate_vecs.T / norm_products, 9)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :3]
    ranked = [
        (r, c, distances[r, c]) for r, columns in enumerate(nearest) for c in columns
    ]
    rows = zip(*(actual[name].to_pylist() for name in ("row", "column", "distance")))
    assert list(rows) == [row for row in ranked if row[2] <= max_distance]


@pytest.mark.parametrize("max_distance", [2.0, 0.22])
def test_name_search_avoids_matrix_multiplication(max_distance, multiplied):
    queries = ["x" + name[1:] for name in NAMES[::20]] + [NAMES[0], "z"]
    assert_equals_brute_force(queries, NAMES + NAMES[:9], max_distance)
    assert multiplied == []


@pytest.mark.parametrize(
    ("repeats", "left_over"), [(30, [1, 2]), (250, [2]), (300, [0, 1, 2])]
)
def test_large_counts_do_not_overflow(repeats, left_over, multiplied):
    queries = ["abcde edcba", "a" * 40, " ".join(NAMES[::200])]
    assert_equals_brute_force(queries, [*NAMES, "a" * repeats], 2.0)
    assert multiplied == left_over


@pytest.fixture
def added_up(monkeypatch) -> list[int]:
    """Record the indices of queries that accumulate a dot product with every candidate."""
    query_indices, original = [], Vectors._by_counts

    def record_rows(vectors, rows, *args):
        query_indices.extend(rows.tolist())
        return original(vectors, rows, *args)

    monkeypatch.setattr(Vectors, "_by_counts", record_rows)
    return query_indices


@pytest.mark.parametrize("max_distance", [0.0, 0.22, 0.3])
def test_small_max_distance_prunes_candidates(max_distance, added_up, multiplied):
    edge_cases = [
        "z",
        "a" * 40,
        "a" * 250,
        "abab" * 9,
        " ".join(NAMES[::200]),
        " ".join(NAMES[::100]),
    ]
    edited = [name[:3] + "xy"[: n % 3] + name[4:] for n, name in enumerate(NAMES[::7])]
    assert_equals_brute_force(
        edited + edge_cases, NAMES + NAMES[:9] + edge_cases, max_distance
    )
    assert len(added_up + multiplied) < len(edited) / 2


def test_name_with_many_near_duplicates_falls_back_to_full_scan(added_up):
    near_duplicates = [f"norvik shipping holdings {n}" for n in range(300)]
    assert_equals_brute_force(
        [NAMES[7], "norvik shipping holdings"], NAMES + near_duplicates, 0.1
    )
    assert added_up == [1]
