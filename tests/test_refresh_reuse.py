"""A refresh reuses what it has stored. All articles and names are made up for the tests."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import replace

import pytest

from namesieve import Quota
from namesieve.functions.names import NameRule
from namesieve.operators import reports
from namesieve.plans import lexicon
from namesieve.plans.corpus import Corpus
from namesieve.plans.refresh import QuotaExhaustedError, ScreeningStore, refresh
from namesieve.plans.screening import Screening
from namesieve.plans.views import VIEW_NAMES
from namesieve.queries.refreshes import screening_refresh_rollover
from namesieve.runtime import measure
from namesieve.sources.table import Table
from namesieve.vectors.models import FunctionModel
from tests.support import (
    SETTINGS,
    article,
    to_multiset,
    frame,
    news,
    run_sql,
    watchlist,
)

ARTICLES = [
    *[article("twice", persons="Marko Velten;Marko Velten;Marko Veltens", url="u")] * 2,
    article("firm", "2025-09-01", orgs="Norvik Shipping;;Quite Unknown"),
    article("undated", None, "Marko Velten"),
    article("nameless", orgs=""),
]
ENTRIES = [
    *[("W1", None, "Marko Velten", "MARKO VELTEN;?")] * 2,
    (None, None, "Norvik Shipping"),
    ("W3", None, None),
]


def get_scanned_tables(df) -> set[str]:
    """Return the directory names of the persisted tables that the DataFrame scans."""
    return set(re.findall(r"(\w+)/write=", " ".join(df.inputFiles())))


def names(spark, *keys):
    return frame(spark, "entity_norm string", zip(keys))


@pytest.fixture
def sources_of(monkeypatch) -> dict[str, set[str]]:
    """Record lineage by mapping each written table to the persisted tables its writes scan."""
    lineage = defaultdict(set)
    original_write = Table._write

    def spy_write(table, df, *args):
        lineage[table.path.rpartition("/")[2]].update(get_scanned_tables(df))
        return original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", spy_write)
    return lineage


def test_views_and_reports_read_persisted_results(spark, folder, sources_of):
    refresh(
        spark,
        news(spark, *ARTICLES),
        watchlist(spark, *ENTRIES),
        folder,
        SETTINGS,
        "reused",
    )
    assert sources_of["matches"] == {"exact_matches", "vector_matches"}
    assert sources_of["leaderboard"] == {"totals"}
    assert not sources_of["counts"]


def test_views_match_stateless_screening_on_edge_cases(spark, folder):
    articles_df = news(spark, *ARTICLES)
    watchlist_df = watchlist(spark, *ENTRIES)
    strict_settings = replace(SETTINGS, max_distance=0.01)
    for settings, namespace in ((SETTINGS, "odd_rows"), (strict_settings, None)):
        store = refresh(spark, articles_df, watchlist_df, folder, settings, namespace)
        expected = Screening(articles_df, watchlist_df, settings).relations()
        for relation, view in VIEW_NAMES.items():
            expected_df = getattr(expected, relation)
            assert to_multiset(
                spark.table(f"odd_rows.{view}"), *expected_df.columns
            ) == to_multiset(expected_df)
        counts_df = reports.sanity_counts(
            expected.hits, expected.leaderboard, expected.daily
        )
        assert to_multiset(store.counts.read()) == to_multiset(counts_df)
        assert store.counts.read().dtypes == counts_df.dtypes
    lenient_store = ScreeningStore(spark, folder, SETTINGS)
    assert ("marko veltens",) in to_multiset(
        lenient_store.vector_matches(), "entity_norm"
    )


def test_row_count_tracks_appends_and_partition_overwrites(spark, folder):
    df = spark.range(6).selectExpr("id", "id % 2 AS part")
    unpartitioned = Table(spark, f"{folder}/a")
    partitioned = Table(spark, f"{folder}/b", partition_by="part")
    assert unpartitioned.row_count == 0
    for table in (unpartitioned, partitioned):
        table.replace(df)
        table.append(df)
        assert table.row_count == 12
    partitioned.replace_partitions([0], df.filter("id = 0"))
    assert partitioned.row_count == 7


def test_stored_vectors_are_looked_up_only_if_some_are_missing(
    spark, folder, monkeypatch
):
    scanned_tables = set()

    def spy_measure(df):
        scanned_tables.update(get_scanned_tables(df))
        return measure(df)

    def embed_and_list_names(keys, embedding):
        model = FunctionModel("hosted", 1, lambda texts: [embedding] * len(texts))
        store = ScreeningStore(spark, folder, replace(SETTINGS, model=model))
        store.take_names(names(spark, *keys))
        return sorted(
            row.entity_norm for row in store.name_vectors.table.read().collect()
        )

    monkeypatch.setattr(lexicon, "measure", spy_measure)
    assert embed_and_list_names([], [1.0]) == []
    assert embed_and_list_names(["a", "a", None], [1.0]) == ["a"]
    assert embed_and_list_names(["a", "b"], [1.0]) == ["a", "b"]
    assert embed_and_list_names(["c"], None) == ["a", "b"]
    assert scanned_tables == {"lexicon"}
    assert embed_and_list_names(["d", ""], [1.0]) == ["", "a", "b", "c", "d"]


def test_rollover_counts_hits_from_stored_totals(spark, odd_dir):
    result_df = screening_refresh_rollover(spark, odd_dir)
    assert "hits" not in get_scanned_tables(result_df)
    assert to_multiset(result_df) == to_multiset(
        run_sql(odd_dir, "screening_refresh_rollover")[1]
    )


def test_preaggregated_counts_match_raw_row_counts(spark):
    names_df = names(spark, "a", "a", None, None, "")
    totals_df = (
        names_df.groupBy("entity_norm")
        .count()
        .withColumnRenamed("count", reports.ROW_COUNT_COLUMN)
    )
    counts_df = reports.count_rows_per_name(
        plain=names_df, totalled=totals_df, empty=names(spark)
    )
    assert to_multiset(counts_df) == to_multiset(
        [("a", 2, 2, 0), (None, 2, 2, 0), ("", 1, 1, 0)]
    )


def test_repeated_refresh_writes_only_missing_or_stale_tables(
    spark, folder, sources_of
):
    def capture_refresh_writes(articles, entries, settings=SETTINGS):
        sources_of.clear()
        articles = news(spark, *articles)
        entries = watchlist(spark, *entries)
        store = refresh(spark, articles, entries, folder, settings)
        expected = to_multiset(Screening(articles, entries, settings).hits())
        assert to_multiset(store.hits.read()) == expected
        assert sum(day.hits for day in store.daily.read().collect()) == expected.total()
        assert ("matches_rows", expected.total()) in to_multiset(store.counts.read())
        return set(sources_of)

    with pytest.raises(QuotaExhaustedError):
        capture_refresh_writes(
            ARTICLES, ENTRIES, replace(SETTINGS, quota=Quota(1, 2, max_runs=1))
        )
    assert capture_refresh_writes(ARTICLES, ENTRIES).isdisjoint({"corpus", "lexicon"})
    assert not capture_refresh_writes(ARTICLES[::-1], ENTRIES)

    corrected_articles = [*ARTICLES[:-1], article("nameless", orgs="Norvik Shipping")]
    assert capture_refresh_writes(corrected_articles, ENTRIES) & {
        "corpus",
        "matches",
    } == {"corpus"}
    assert capture_refresh_writes(corrected_articles, ENTRIES[:1]) & {
        "corpus",
        "matches",
    } == {"matches"}
    long_token_settings = replace(SETTINGS, names=NameRule(min_token_length=6))
    assert "hits" in capture_refresh_writes(
        corrected_articles, ENTRIES[:1], long_token_settings
    )


def test_corpus_detects_small_changes_to_articles(spark, folder):
    corpus = Corpus(spark, folder)
    window_start = SETTINGS.window_start
    person_row = article("a", persons="Marko Velten")
    null_id_row = article(None)
    assert corpus.holds(news(spark), window_start)
    corpus.replace(news(spark, person_row, person_row, null_id_row), window_start)
    assert corpus.holds(
        news(spark, null_id_row, person_row, article("undated", None), person_row),
        window_start,
    )
    for articles in (
        [],
        [person_row, null_id_row],
        [person_row, null_id_row, null_id_row],
        [person_row, person_row, article("")],
        [person_row, article("a", orgs="Marko Velten"), null_id_row],
    ):
        assert not corpus.holds(news(spark, *articles), window_start)
