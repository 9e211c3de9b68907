"""Tests that every query expressible in SQL returns exactly the same rows as its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from namesieve.queries import sql
from namesieve.queries.catalog import QUERIES
from tests.support import to_multiset, run_sql

# SQL statements share their query's name, except for these, which have more descriptive names.
ALIASED_STATEMENTS = {
    "screening_refresh": "article_hits",
    "corpus_materialize": "corpus_window",
    "table_append": "grown_lexicon",
    "table_replace": "edited_texts",
    "publish_views": "view_sizes",
    "stream_screen_hits": "article_hits",
    "stream_daily_hits": "daily_party_hits",
    "stream_party_bursts": "party_bursts",
    "stream_lexicon_embed": "new_name_vectors",
    "stream_feed_upsert": "latest_feed_articles",
    "stream_watchlist_dictionary": "edited_dictionary",
    "stream_lookup_alerts": "lookup_alerts",
}
SAME_NAME_STATEMENTS = {
    name: name for name in QUERIES if (files(sql) / f"{name}.sql").is_file()
}
STATEMENTS = SAME_NAME_STATEMENTS | ALIASED_STATEMENTS


@pytest.fixture(scope="module")
def results(request, spark, data_root, odd_dir):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_case(name: str, data: str) -> tuple:
        data_dir = odd_dir if data == "odd" else f"{data_root}/{data}"
        result_df = QUERIES[name](spark, data_dir)
        return (
            result_df.columns,
            result_df.collect(),
            *run_sql(data_dir, STATEMENTS[name]),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_case, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_query_matches_reference_sql(results, name, data):
    columns, rows, expected_columns, expected_rows = results[name, data].result()
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)
    assert (
        rows or data != "odd"
    ), "the odd tables should give every query something to return"
