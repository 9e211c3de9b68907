from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from namesieve import Quota
from namesieve.cli import main
from namesieve.operators.tuning import distance_histogram
from namesieve.plans.refresh import QuotaExhaustedError, ScreeningStore, refresh
from namesieve.plans.screening import Screening
from namesieve.plans.views import publish_views
from namesieve.queries import matches, refreshes
from namesieve.queries.catalog import QUERIES
from namesieve.sources.schemas import SchemaError
from namesieve.sources.table import Table
from namesieve.vectors.models import FunctionModel
from tests.support import (
    SETTINGS,
    article,
    to_multiset,
    make_counting_model,
    news,
    run_sql,
    watchlist,
)


def get_input_paths(data_dir):
    return f"{data_dir}/news_articles.parquet", f"{data_dir}/watchlist.parquet"


def test_cli_refresh_persists_all_reports(spark, folder, odd_dir, capsys):
    news_path, watchlist_path = get_input_paths(odd_dir)
    options = {
        "news": news_path,
        "watchlist": watchlist_path,
        "state": folder,
        "run-date": "2025-09-30",
    }
    main(["refresh", *(f"--{name}={value}" for name, value in options.items())])
    assert "matches_rows" in capsys.readouterr().out

    store = ScreeningStore(spark, folder, SETTINGS)
    reports = {
        "mentions_top": store.leaderboard,
        "mentions_daily": store.daily,
        "distance_histogram": store.histogram,
        "sanity_counts": store.counts,
    }
    for name, table in reports.items():
        assert to_multiset(table.read()) == to_multiset(run_sql(odd_dir, name)[1])
    preview = [
        (*row[:-1], rank, *sample)
        for row in store.preview.read().collect()
        for rank, sample in enumerate(row.sample_articles, 1)
    ]
    assert to_multiset(preview) == to_multiset(run_sql(odd_dir, "match_context")[1])
    view_counts = [
        (view, spark.table(view).count()) for view in publish_views(store.relations())
    ]
    assert to_multiset(view_counts) == to_multiset(run_sql(odd_dir, "view_sizes")[1])


def test_cli_lists_and_runs_queries(spark, folder, odd_dir, capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(
        [
            "query",
            "corpus_window",
            "--data",
            odd_dir,
            "--run-date=2025-10-05",
            "--window-days=0",
        ]
    )
    assert capsys.readouterr().out.count("Marko Velten") == 1
    main(["query", "watchlist_scan", "--data", odd_dir, "--out", folder])
    assert to_multiset(spark.read.parquet(folder)) == to_multiset(
        run_sql(odd_dir, "watchlist_scan")[1]
    )


def test_cli_ingests_raw_watchlist_and_screens_stream(spark, tmp_path, folder):
    (tmp_path / "list.csv").write_text(
        "W1,Person,Old Spelling,,\nW1,Person,Marko Velten,,\n"
    )
    main(
        [
            "ingest-lists",
            "--list",
            "a",
            "csv",
            f"{tmp_path}/list.csv",
            f"--out={folder}/lists",
        ]
    )
    news(spark, article("a", persons="Marko Velten;Old Spelling")).write.parquet(
        f"{folder}/in"
    )
    path_args = [
        f"--news={folder}/in",
        f"--watchlist={folder}/lists/latest",
        f"--state={folder}/live",
    ]
    main(["stream", *path_args, "--run-date=2025-09-30"])
    assert to_multiset(Table(spark, f"{folder}/live/hits").read(), "entity_norm") == {
        ("marko velten",): 1
    }


def test_invalid_schema_is_rejected_before_any_write(spark, folder):
    with pytest.raises(SchemaError, match="dataset is missing"):
        refresh(spark, news(spark), watchlist(spark).drop("dataset"), folder, SETTINGS)
    assert not Path(folder).exists()


def test_resumed_refresh_embeds_only_backlog(spark, folder, odd_dir, as_if_large):
    model, embed_count = make_counting_model(spark)
    settings = replace(SETTINGS, model=model)
    with pytest.raises(QuotaExhaustedError) as exc_info:
        refresh(
            spark,
            *get_input_paths(odd_dir),
            folder,
            replace(settings, quota=Quota(2, 5, max_runs=1)),
        )
    assert exc_info.value.report.stored == 10
    assert not ScreeningStore(spark, folder, settings).hits.version

    embed_count.value = 0
    store = refresh(spark, *get_input_paths(odd_dir), folder, settings)
    assert embed_count.value == exc_info.value.report.backlog
    assert to_multiset(store.hits.read()) == to_multiset(
        run_sql(odd_dir, "article_hits")[1]
    )


def test_refresh_embeds_and_searches_incrementally(spark, folder, monkeypatch):
    model, embed_count = make_counting_model(spark)
    settings = replace(SETTINGS, model=model)
    search_counts = []
    original_nearest = ScreeningStore._nearest

    def spy_nearest(store, names_df):
        search_counts.append(names_df.count())
        return original_nearest(store, names_df)

    def measure_refresh(articles, entries):
        embed_count.value, search_counts[:] = 0, []
        articles = news(spark, article("a", persons=articles))
        entries = watchlist(spark, *entries)
        hits_df = refresh(spark, articles, entries, folder, settings).hits.read()
        assert to_multiset(hits_df) == to_multiset(
            Screening(articles, entries, SETTINGS).hits()
        )
        return embed_count.value, sum(search_counts)

    monkeypatch.setattr(ScreeningStore, "_nearest", spy_nearest)
    entries = [("W1", None, "Marko Velten", "?")]
    new_entry = ("W2", None, "Norvik Shipping")
    assert measure_refresh("Marko Veltens;Norvik Shippings", entries) == (4, 2)
    assert measure_refresh("Marko Veltens;Norvik Shippings;Marko Veltena", entries) == (
        1,
        1,
    )
    assert measure_refresh("Norvik Shippings", entries) == (0, 0)
    assert measure_refresh("Norvik Shippings", [entries[0][:3], new_entry]) == (1, 3)


def test_failed_watchlist_embeddings_are_retried(spark, folder):
    watchlist_df = watchlist(spark, ("W1", None, "Marko Velten"))
    for embedding in (None, [1.0]):
        model = FunctionModel(
            "hosted", 1, lambda texts, embedding=embedding: [embedding] * len(texts)
        )
        store = ScreeningStore(spark, folder, replace(SETTINGS, model=model))
        store.take_watchlist(watchlist_df)
        assert [row.embedding for row in store.watchlist_vectors.read().collect()] == [
            embedding or []
        ]


def test_index_is_updated_when_watchlist_changes(spark, folder):
    settings = replace(SETTINGS, probe_fraction=0.1)
    articles_df = news(
        spark, article("a", persons="Marko Veltens", orgs="Norvik Shippings")
    )
    watchlist_df = watchlist(spark, ("W1", None, "Marko Velten"))
    store = refresh(spark, articles_df, watchlist_df, folder, settings)
    diff_df = store.rescreen(watchlist(spark, ("W2", None, "Norvik Shipping")))
    assert to_multiset(diff_df, "sanction_id", "outcome") == to_multiset(
        [("W1", "cleared"), ("W2", "new")]
    )


def test_indexed_refresh_keeps_exact_hits_and_most_vector_hits(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    baseline_hits = matches.article_hits(spark, data_dir).collect()
    indexed_hits = refreshes.screening_refresh_indexed(spark, data_dir).collect()

    def filter_by_type(hits, match_type):
        return [hit for hit in hits if hit.match_type == match_type]

    def count_vector_pairs(hits):
        return to_multiset(
            (hit.entity_norm, hit.sanction_id) for hit in filter_by_type(hits, "vector")
        )

    assert to_multiset(filter_by_type(indexed_hits, "exact")) == to_multiset(
        filter_by_type(baseline_hits, "exact")
    )
    assert len(
        count_vector_pairs(baseline_hits).items()
        & count_vector_pairs(indexed_hits).items()
    ) >= 0.9 * len(count_vector_pairs(baseline_hits))
    assert max(hit.distance for hit in indexed_hits) <= 0.22


def test_distant_neighbours_are_counted_without_being_ranked(spark, folder):
    watchlist_df = watchlist(
        spark, ("W1", None, "Marko Velten", "?"), ("W2", None, "Norvik Shipping")
    )

    def refresh_neighbours(persons, settings):
        articles_df = news(spark, article("a", persons=persons))
        store = refresh(spark, articles_df, watchlist_df, folder, settings)
        all_neighbours_df = Screening(articles_df, watchlist_df, settings).neighbours()
        expected_df = distance_histogram(all_neighbours_df, settings.max_distance)
        assert to_multiset(store.histogram.read()) == to_multiset(expected_df)
        return {row.entity_norm for row in store.neighbours.read().collect()}

    names = "Marko Veltens;Marko Veltmann"
    close_names = {"marko veltens", "marko valten"}
    assert refresh_neighbours(names, SETTINGS) == {"marko veltens"}
    names += ";Marko Valten;Quite Unknown"
    assert refresh_neighbours(names, SETTINGS) == close_names
    lenient_settings = replace(SETTINGS, max_distance=0.4)
    assert refresh_neighbours(names, lenient_settings) == {
        *close_names,
        "marko veltmann",
    }
