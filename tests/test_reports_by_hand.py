"""Tests that compare reports on six synthetic articles with hand-computed results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from inspect import signature

import pytest

from namesieve.queries.catalog import QUERIES
from namesieve.vectors.models import FunctionModel
from tests import odd_tables
from tests.support import SETTINGS, article, to_multiset

# Cosine distances: "marco velten" is 0.04 from W1, "norvik lines" 0.2 from W2,
# and "olsen freight" 0.276 from W1.
VECTORS = {
    "marko velten": [1, 0, 0],
    "norvik shipping": [0, 1, 0],
    "marco velten": [24, 7, 0],
    "norvik lines": [3, 4, 0],
    "olsen freight": [21, 0, 20],
}

SEP_1, SEP_2, SEP_8, SEP_10 = (date(2025, 9, day) for day in (1, 2, 8, 10))
REMOVED_AT = datetime(2025, 9, 5, 12)
ADDED_AT = datetime(2025, 9, 10, 9)

BAKERY_ARTICLE = article(
    "20250908-4", "2025-09-08", "Quiet Bakery", source_name="b", locations="1#B#XB"
)
TABLES = {
    "news_articles": [
        article(
            "20250901-1",
            "2025-09-01",
            "Marko Velten;" * 5,
            source_name="a",
            avg_tone=-2.0,
        )
        | {"themes": "FRAUD;PORTS;", "locations": "1#A#xa"}
        | {"text_stub": "MARKO Velten met Norvik Shipping. Marko Veltens left"},
        article(
            "20250905-2", "2025-09-02", "Marco Velten", "Norvik Lines", source_name="b"
        )
        | {"avg_tone": 4.0, "themes": "PORTS;", "locations": "1#A#XA;1#B#XB"},
        article(
            "20250908-3", "2025-09-08", "Marko Velten", "Norvik Lines;Olsen Freight"
        )
        | {"source_name": "a"},
        BAKERY_ARTICLE,
        BAKERY_ARTICLE,
        article("20250909-5", None, "Li Wen"),
    ],
    "watchlist": [
        ("W1", "Person", "Marko Velten", None, "P1; P2;P1"),
        ("W2", "Company", "Norvik Shipping", None, "P2"),
    ],
    "watchlist_changes": [
        (1, REMOVED_AT, "remove", "W1"),
        (2, ADDED_AT, "add", "W3", "Company", "Norvik Lines", "Fresh Name"),
    ],
    "lookup_requests": [
        (1, ADDED_AT, None, "MARKO Velten."),
        (2, ADDED_AT, None, " Norvik Lines"),
        (3, ADDED_AT, None, None),
    ],
    "match_reviews": [
        {
            "review_id": i,
            "opened_at": ADDED_AT,
            "entity_raw": raw_name,
            "sanction_id": sanction_id,
            "is_match": is_match,
        }
        for i, (raw_name, sanction_id, is_match) in enumerate(
            [
                ("Marco Velten", "W1", True),
                ("Norvik Lines", "W2", False),
                ("Olsen Freight", "W1", True),
                ("Marko Velten", "unknown", False),
                ("Norvik Lines", "W2", None),
            ]
        )
    ],
}

# For long reports, expected results cover only the rows that match these filters.
RESULT_FILTERS = {
    "daily_spikes": "hits > 0",
    "cutoff_precision_recall": "cutoff_pct IN (3, 4, 20, 28)",
}

EXPECTED = {
    "daily_spikes": [
        (SEP_1, 5, 0.0, True),
        (SEP_2, 2, 5 / 7, True),
        (SEP_8, 2, 1.0, False),
    ],
    "party_spikes": [("W1", SEP_1, 5, 0.0)],
    "program_exposure": [
        ("P1", SEP_1, 6, 5, 1, 2, 5.96),
        ("P2", SEP_1, 7, 5, 2, 2, 6.76),
        ("P1", SEP_8, 1, 1, 1, 1, 1.0),
        ("P2", SEP_8, 2, 1, 2, 1, 1.8),
    ],
    "country_exposure": [("XA", 2, 2, 2, 1.0), ("XB", 2, 1, 2, 0.5)],
    "party_media_profile": [
        ("W1", 3, 2, 1.0, 1, "PORTS"),
        ("W2", 2, 2, 4.0, 0, "PORTS"),
    ],
    "feed_quality": [
        ("a", 2, 0, 0, 0, 0, 0),
        ("b", 3, 1, 0, 0, 1, 0),
        (None, 1, 0, 1, 0, 0, 1),
    ],
    "text_mentions": [
        ("20250901-1", "marko velten", "W1", 1, True),
        ("20250901-1", "norvik shipping", "W2", 1, False),
    ],
    "match_unicode": [("marko velten", "W1", 6, 2)],
    "point_in_time_hits": [(SEP_1, "marko velten", "W1", 5, False)],
    "watchlist_history": [
        (
            "W1",
            "Person",
            "Marko Velten",
            None,
            "P1; P2;P1",
            None,
            None,
            None,
            REMOVED_AT,
        ),
        ("W2", "Company", "Norvik Shipping", None, "P2", None, None, None, None),
        ("W3", "Company", "Norvik Lines", "Fresh Name", None, None, 2, ADDED_AT, None),
    ],
    "listing_lead_time": [
        ("norvik lines", SEP_10, 2, SEP_2, 8, True),
        ("fresh name", SEP_10, 0, None, None, False),
    ],
    "cutoff_sweep": [
        *((pct, 7, 1, 2, 1, 3) for pct in (5, 10, 15)),
        *((pct, 9, 3, 3, 2, 3) for pct in (20, 22)),
        (30, 10, 4, 4, 2, 3),
    ],
    "cutoff_precision_recall": [
        (3, 0, 0, 2, 2, None, 0.0),
        (4, 1, 0, 1, 2, 1.0, 0.5),
        (20, 1, 1, 1, 1, 0.5, 0.5),
        (28, 2, 1, 0, 1, 2 / 3, 1.0),
    ],
    "counterparty_screen": [
        (1, "marko velten", "W1", "Marko Velten", "exact", 1.0),
        (2, "norvik lines", "W2", "Norvik Shipping", "vector", 0.8),
        (3, None, None, None, "none", 0.0),
    ],
    "early_warnings": [
        ("marco velten", "W1", "Marko Velten", 0.96, 1, 1, SEP_2, SEP_2),
        ("norvik lines", "W2", "Norvik Shipping", 0.8, 1, 2, SEP_2, SEP_8),
    ],
    "risk_leaderboard": [
        ("W1", 1, 1.0, 7, SEP_1, SEP_8),
        ("W2", 2, 0.8, 2, SEP_2, SEP_8),
    ],
    "risk_drilldown": [
        *[(1, "marko velten", "exact", 0.0, 1.0)] * 6,
        (2, "marco velten", "vector", 0.04, 0.96),
        *[(3, "norvik lines", "vector", 0.2, 0.8)] * 2,
    ],
    "alert_triage": [
        ("marko velten", "W1", 6, 1.0, "new", None, 1),
        ("marco velten", "W1", 1, 0.96, "confirmed", 0, None),
        ("norvik lines", "W2", 2, 0.8, "cleared", 1, None),
    ],
    "stored_risk_report": [
        (
            2,
            "W2",
            "norvik lines",
            "Norvik Shipping",
            "vector",
            0.2,
            0.8,
            2,
            SEP_2,
            SEP_8,
        ),
        *((request_id, *[None] * 5, 0.0, 0, None, None) for request_id in (1, 3)),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = odd_tables.write(tmp_path_factory.mktemp("by_hand"), TABLES)
    vectors = VECTORS
    model = FunctionModel(
        "by hand", 3, lambda texts: [vectors.get(t, [0, 0, 1]) for t in texts]
    )
    overrides = {"settings": replace(SETTINGS, model=model)}

    def run_query(name):
        kwargs = overrides if "settings" in signature(QUERIES[name]).parameters else {}
        return to_multiset(
            QUERIES[name](spark, data_dir, **kwargs).filter(
                RESULT_FILTERS.get(name, "true")
            )
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_result(results, name):
    assert results[name].result() == to_multiset(EXPECTED[name])
