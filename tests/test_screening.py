"""Screening tests on a small dataset with hand-computed results. All names are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from namesieve.operators import reports, risk, tuning
from namesieve.plans.screening import Screening
from namesieve.vectors.models import FunctionModel
from tests.support import SETTINGS, article, to_multiset, frame, news, watchlist

VECTORS = {
    "marko velten": [1, 0, 0, 0, 0],
    "velten marko": [24, 7, 0, 0, 0],
    "mirko velten": [12, -5, 0, 0, 0],
    "marco velten": [15, 8, 0, 0, 0],
    "norvik shipping": [0, 0, 1, 0, 0],
    "norvik star": [0, 0, 3, 4, 0],
    "norvik shipping group": [0, 0, 12, -5, 0],
    "quiet bakery": [0, 0, 0, 0, 1],
}
CLOSE = round(1 - 12 / 13, 9)
CLOSER = round(1 - 416 / 425, 9)


def make_lookup_model_settings(vectors: dict):
    model = FunctionModel(
        "lookup", 5, lambda texts: [vectors.get(text) for text in texts]
    )
    return replace(SETTINGS, model=model)


@pytest.fixture(scope="module")
def screening(spark):
    articles = [
        article(
            "g1",
            "2025-09-30",
            "Marko Velten,1;Marko Velten,25;Li Wen,4;",
            "Norvik Shipping",
        ),
        article("g2", "2025-09-29", "MARCO  VELTEN,5"),
        article(
            "g3",
            "2025-09-29",
            None,
            "Norvik Shipping Group,12;Stone & River;Quiet Bakery,55",
        ),
        article("g4", "2025-07-02", "Anna-Lena Dorsch,3", ""),
        article("g5", "2025-07-01", "Marko Velten,1"),
        article("g6", "2025-10-01", "Marko Velten", ";,9"),
    ]
    watchlist_df = watchlist(
        spark,
        ("W1", "Person", "Marko Velten", "MARKO VELTEN|Velten, Marko", "P1"),
        ("W2", "Organization", "Norvik Shipping", None, "P2"),
        ("W3", "Person", "Anna-Lena Dorsch", " ;Анна Дорш|", "P1;P3"),
        ("W4", "Vessel", "Norvik Star", "Norvik Shipping", "P2"),
        ("W5", "Person", "Mirko Velten", "", "P3"),
    )
    articles_df = news(spark, *({**row, "url": row["gkgrecordid"]} for row in articles))
    return Screening(articles_df, watchlist_df, make_lookup_model_settings(VECTORS))


def test_hits(screening):
    # W5 is close to "marko velten", but W1's three spellings are the top three nearest neighbours.
    assert to_multiset(
        screening.hits(), "entity_norm", "sanction_id", "match_type", "distance"
    ) == {
        ("marko velten", "W1", "exact", 0): 3,
        ("marco velten", "W1", "vector", CLOSER): 1,
        ("norvik shipping", "W2", "exact", 0): 1,
        ("norvik shipping", "W4", "exact", 0): 1,
        ("norvik shipping group", "W2", "vector", CLOSE): 1,
        ("norvik shipping group", "W4", "vector", CLOSE): 1,
        ("annalena dorsch", "W3", "exact", 0): 1,
    }


def test_leaderboard_from_name_totals_matches_leaderboard_from_hits(screening):
    top_rows = reports.mentions_top(screening.matches.frame, 3).collect()
    assert (
        top_rows
        == reports.mentions_top(reports.match_totals(screening.hits()), 3).collect()
    )
    assert [(row.sanction_id, row.mentions) for row in top_rows] == [
        ("W1", 4),
        ("W2", 2),
        ("W4", 2),
    ]
    assert (top_rows[0].first_seen, top_rows[0].last_seen) == (
        date(2025, 9, 29),
        date(2025, 10, 1),
    )


def test_daily_series_is_sorted_by_date(screening):
    assert [row.hits for row in reports.mentions_daily(screening.hits()).collect()] == [
        1,
        3,
        4,
        1,
    ]


def test_histogram(screening):
    bins = tuning.distance_histogram(screening.neighbours(), 0.22).collect()
    assert [row.matches for row in bins] == [6, 2, 2, 0, 0, 0, 0]
    assert (bins[-1].label, bins[-1].neighbours) == ("[0.30,+∞)", 5)


def test_preview_lists_latest_articles_first(screening):
    context_df = reports.match_context(screening.vector_matches(), screening.mentions)
    top_match = reports.nest_samples(context_df).filter("match_rank = 1").first()
    assert top_match.entity_norm == "marko velten"
    assert [sample.url for sample in top_match.sample_articles] == ["g6", "g1", "g1"]


def test_lookup_misses_punctuated_names_unless_normalised(spark, screening, any_size):
    raw_names = [" Marco Velten", "Quiet Bakery", "Anna-Lena Dorsch", None]
    names_df = frame(spark, "name string", zip(raw_names))
    assert to_multiset(
        risk.risk_lookup(names_df, risk.entity_risk(screening.hits()))
    ) == to_multiset(
        [
            (" Marco Velten", 1 - CLOSER, 1 - CLOSER),
            ("Quiet Bakery", 0, 0),
            ("Anna-Lena Dorsch", 0, 1),
            (None, 0, 0),
        ]
    )


def test_cutoff_is_inclusive(spark):
    vectors = {
        "listed name": [1, 0, 0, 0, 0],
        "right there": [0.78, (1 - 0.78**2) ** 0.5, 0, 0, 0],
        "just beyond": [0.78, (1 - 0.78**2) ** 0.5 + 1e-8, 0, 0, 0],
    }
    screening = Screening(
        news(spark, article("a", persons="Right There;Just Beyond")),
        watchlist(spark, ("W1", None, "Listed Name")),
        make_lookup_model_settings(vectors),
    )
    assert to_multiset(screening.hits(), "entity_norm", "distance") == {
        ("right there", 0.22): 1
    }
    cutoff_bin = tuning.distance_histogram(screening.neighbours(), 0.22).collect()[5]
    assert (cutoff_bin.matches, cutoff_bin.neighbours) == (1, 2)
