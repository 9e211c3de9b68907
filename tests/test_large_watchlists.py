"""Tests that watchlists too large to broadcast are searched without collecting to the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from namesieve.operators.neighbours import NeighbourSearch
from namesieve.plans.refresh import ScreeningStore
from namesieve.settings import Settings
from namesieve.vectors.block_search import CandidateBlock, Ranking
from namesieve.vectors.cosine import from_matrix
from namesieve.vectors.packing import pack_blocks, search_blocks
from tests.support import to_multiset, frame


@pytest.fixture
def collected_rows(spark, monkeypatch) -> list[int]:
    """Record the row count of every Arrow table collected during the test."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        row_counts.append(table.num_rows)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return row_counts


def test_large_candidate_set_is_not_collected(spark, collected_rows):
    def make_vectors(ids_df, id_col):
        embedding_expr = (
            "concat(array(cos(id / 6000), sin(id / 6000)), array_repeat(0D, 254))"
        )
        return ids_df.selectExpr(f"id AS {id_col}", f"{embedding_expr} AS embedding")

    search = NeighbourSearch(
        make_vectors(spark.range(35_000), "party"), Ranking(3, ("party",))
    )
    result_df = search.nearest(make_vectors(spark.range(1, 35_000, 7000), "name"))
    assert to_multiset(result_df, "name", "party") == to_multiset(
        (name, name + offset)
        for name in range(1, 35_000, 7000)
        for offset in (-1, 0, 1)
    )
    assert search.nearest(make_vectors(spark.range(0), "name")).collect() == []
    assert sum(collected_rows) < 100


@pytest.mark.parametrize("one_per", [None, "party"])
@pytest.mark.parametrize("max_distance", [2.0, 0.01])
def test_packed_block_search_finds_all_neighbours(one_per, max_distance):
    rng = np.random.default_rng(3)
    ranking = Ranking(3, ("party", "alias"), one_per)

    def make_table(num_rows, **columns):
        # Integer and fractional blocks use different encodings, so cover both.
        matrix = rng.integers(1, 4, (num_rows, 4)).astype(float)
        matrix[num_rows // 2 :] /= 4
        return pa.table({**columns, "embedding": from_matrix(matrix)})

    def pack_table(table):
        return [
            batch["block"][0].as_py() for batch in pack_blocks(table.to_batches(7), 10)
        ]

    queries = make_table(30, name=range(30))
    candidates = make_table(80, party=[n % 5 for n in range(80)], alias=range(80))
    pairs = [
        pa.record_batch({"block": [query_block], "offered": [candidate_block]})
        for query_block in pack_table(queries)
        for candidate_block in pack_table(candidates)
    ]
    actual = pa.Table.from_batches(search_blocks(pairs, ranking, max_distance))
    expected = CandidateBlock(candidates, ranking).nearest(queries, max_distance)
    actual, expected = (
        t.drop_columns("neighbour_rank").to_pylist() for t in (actual, expected)
    )
    assert expected and all(actual.count(row) == 1 for row in expected)
    assert all(row["distance"] <= max_distance for row in actual)


def test_rescreening_does_not_collect_an_expanded_watchlist(
    spark, folder, collected_rows
):
    def make_watchlist(num_parties):
        # The parties and their names are synthetic.
        name_expr = "if(id = 34000, 'marko velten', md5(string(id))) AS name"
        null_exprs = (
            f"string(NULL) AS {c}"
            for c in ("schema", "aliases", "program_ids", "dataset")
        )
        return spark.range(num_parties).selectExpr(
            "string(id) AS id", name_expr, *null_exprs
        )

    store = ScreeningStore(spark, folder, Settings())
    store.take_names(
        frame(spark, "entity_norm string", [("marko veltens",), ("nobody known",)])
    )
    store.take_watchlist(make_watchlist(5))
    store.rematch()
    changes_df = store.rescreen(make_watchlist(35_000))
    assert to_multiset(
        changes_df, "entity_norm", "sanction_id", "outcome", "new_match_type"
    ) == to_multiset([("marko veltens", "34000", "new", "vector")])
    assert sum(collected_rows) < 100
