"""The jobs that start from stored state. All names and verdicts are made up for the tests."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from namesieve import Quota
from namesieve.cli import main
from namesieve.operators.embedding import filter_valid_vectors
from namesieve.plans.daily import run_daily_screening
from namesieve.plans.desk import RefreshResults
from namesieve.plans.migration import VectorState, migrate
from namesieve.plans.name_index import NameIndex
from namesieve.plans.refresh import (
    NoCompletedRefreshError,
    QuotaExhaustedError,
    refresh,
)
from namesieve.plans.vector_stores import IndexUpdate
from namesieve.plans.views import view_sizes
from namesieve.queries import upkeep
from namesieve.queries.common import load_hosted_name_vectors, run_refresh
from namesieve.sources import schemas
from namesieve.sources.inputs import load
from namesieve.sources.table import Table
from tests.support import (
    RUN_DATE,
    SETTINGS,
    article,
    to_multiset,
    make_counting_model,
    make_feed_line,
    frame,
    news,
    reference_distance,
    run_sql,
    watchlist,
)


@pytest.fixture(scope="module")
def state(spark, odd_dir, tmp_path_factory) -> str:
    return run_refresh(
        spark, odd_dir, str(tmp_path_factory.mktemp("state")), SETTINGS
    ).folder


def test_risk_queries_read_published_results_without_writing(
    spark, odd_dir, state, capsys
):
    files_before = set(Path(state).rglob("*"))
    results = RefreshResults(spark, state)
    requests_df = load(spark, odd_dir, "lookup_requests").select("request_id", "name")
    reports = {
        "entity_risk": results.entity_risk(),
        "risk_drilldown": results.risk_drilldown(),
        "risk_lookup": results.risk_lookup(requests_df),
    }
    for name, df in reports.items():
        assert to_multiset(df) == to_multiset(run_sql(odd_dir, name)[1])
    scanned_tables = {
        Path(file).parts[-3]
        for file in results.totals.inputFiles() + results.hits.inputFiles()
    }
    assert scanned_tables == {"totals", "hits"}
    main(["lookup", "--state", state, " MIRKO VELTEN", "nobody"])
    assert "W5" in capsys.readouterr().out
    assert set(Path(state).rglob("*")) == files_before


def test_state_without_completed_refresh_is_rejected(spark, folder):
    Table(spark, f"{folder}/hits").replace(spark.range(1))
    with pytest.raises(NoCompletedRefreshError):
        RefreshResults(spark, folder)
    with pytest.raises(NoCompletedRefreshError):
        run_daily_screening(
            spark, frame(spark, schemas.NEWS_FEED_LINES, []), None, folder, SETTINGS
        )


def test_triage_separates_cleared_hits_and_can_be_rerun(spark, odd_dir, state, folder):
    results = RefreshResults(spark, state)
    reviews_df = load(spark, odd_dir, "match_reviews")
    results.triage(reviews_df.limit(0), folder)
    path_args = [
        f"--state={state}",
        f"--reviews={odd_dir}/match_reviews.parquet",
        f"--out={folder}",
    ]
    main(["triage", *path_args])
    cleared_df, open_df, queue_df = (
        Table(spark, f"{folder}/{name}").read() for name in ("cleared", "open", "queue")
    )
    applied_reviews = to_multiset(cleared_df, "entity_norm", "sanction_id", "review_id")
    assert set(applied_reviews) == {("marko velten", "W1", 1)}
    assert to_multiset(cleared_df.union(open_df), *results.hits.columns) == to_multiset(
        results.hits
    )
    expected = run_sql(odd_dir, "alert_triage")[1]
    assert to_multiset(queue_df) == to_multiset(
        (*row[:4], row[-1]) for row in expected if row[4] == "new"
    )


def test_catalog_views_reflect_subsequent_refreshes(spark, folder):
    articles_df = news(spark, article("a", persons="Marko Velten"))
    refresh(
        spark,
        articles_df,
        watchlist(spark),
        folder,
        SETTINGS,
        namespace="screening_test",
    )
    reader_session = spark.newSession()
    assert (
        sum(size for _, size in view_sizes(reader_session, "screening_test").collect())
        == 1
    )
    assert (
        reader_session.table("screening_test.v_gkg_sanctions_hits").schema
        == schemas.HITS
    )
    store = refresh(
        spark,
        articles_df,
        watchlist(spark, ("W1", None, "Marko Velten")),
        folder,
        SETTINGS,
    )
    assert [
        size for _, size in view_sizes(reader_session, "screening_test").collect()
    ] == [1] * 7
    assert to_multiset(
        reader_session.table("screening_test.v_gkg_sanctions_hits")
    ) == to_multiset(store.hits.read())


def test_daily_run_logs_changes_exactly_once_after_crash(spark, folder, monkeypatch):
    model, embed_count = make_counting_model(spark)
    dates_by_id = {
        "old": "2025-07-02",
        "fixed": "2025-09-01",
        "misspelt": "2025-09-01",
        "same": "2025-09-02",
    }
    articles_df = news(
        spark,
        *(
            article(record_id, day, "Marko Velten")
            for record_id, day in dates_by_id.items()
        ),
    )
    settings = replace(SETTINGS, model=model)
    refresh(
        spark,
        articles_df,
        watchlist(spark, ("W1", None, "Marko Velten")),
        folder,
        settings,
    )

    names_by_id = {"fixed": "", "misspelt": "Marko Veltens", "new": "Marko Velten"}
    lines = [
        "cut short",
        *(
            make_feed_line(record_id, persons=name)
            for record_id, name in names_by_id.items()
        ),
    ]
    rows = [(i, "f", datetime(2025, 10, 1), line) for i, line in enumerate(lines)]
    feed_df = frame(spark, schemas.NEWS_FEED_LINES, rows)
    next_day_settings, embed_count.value = (
        replace(settings, run_date=RUN_DATE + timedelta(1)),
        0,
    )
    original_append = Table.append

    def crash_after_logging(table, *args, **properties):
        written = original_append(table, *args, **properties)
        if table.path.endswith("alert_log") and written:
            raise RuntimeError("stopped by the test")
        return written

    monkeypatch.setattr(Table, "append", crash_after_logging)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        run_daily_screening(spark, feed_df, None, folder, next_day_settings)
    for _ in range(2):
        alert_log_df = run_daily_screening(
            spark, feed_df, None, folder, next_day_settings
        ).read()
        assert to_multiset(alert_log_df, "gkgrecordid", "outcome") == to_multiset(
            [
                ("old", "expired"),
                ("fixed", "withdrawn"),
                ("misspelt", "rescored"),
                ("new", "raised"),
            ]
        )
    assert (
        embed_count.value == 1
        and Table(spark, f"{folder}/quarantine").read().count() == 1
    )


def test_interrupted_migration_keeps_old_model_and_resumes(spark, odd_dir, folder):
    model, embed_count = make_counting_model(spark)
    settings = replace(SETTINGS, model=model)
    small_quota = Quota(shards=1, per_shard=3, max_runs=1)
    with pytest.raises(QuotaExhaustedError) as exc_info:
        upkeep.embedding_model_migration(
            spark, odd_dir, replace(settings, quota=small_quota), folder
        )
    assert VectorState(spark, folder).in_use().model == "hosted"

    embed_count.value = 0
    result = migrate(spark, folder, settings)
    assert to_multiset(result.comparison) == to_multiset(
        run_sql(odd_dir, "embedding_model_migration")[1]
    )
    assert to_multiset(result.names.failed_names) == to_multiset(zip(["", " "]))
    assert (
        embed_count.value
        == exc_info.value.report.backlog + result.names.failed + result.texts.failed
    )
    active_vectors = VectorState(spark, folder).in_use()
    assert (
        active_vectors.names.properties["model"]
        == active_vectors.texts.properties["model"]
        == "counting/256"
    )


def test_name_index_updates_incrementally_and_scans_only_probed_lists(
    spark, folder, any_size
):
    vectors = [
        (f"n{i}", v.tolist())
        for i, v in enumerate(np.random.default_rng(8).normal(size=(90, 3)))
    ]
    schema = "entity_norm string, embedding array<double>"
    index = NameIndex(spark, folder, dimension=3, lists=6)
    assert index.add(frame(spark, schema, [*vectors[:60], ("bad", [])])) == IndexUpdate(
        60, 1
    )
    assert index.add(frame(spark, schema, vectors[40:] * 2)) == IndexUpdate(30, 0)
    assert index.stored.centres.version == 1

    queries_df = frame(spark, schema, [*vectors[:30], ("zero", [0.0] * 3)]).toDF(
        "content", "embedding"
    )
    pairs = (
        (a, b, reference_distance(v, w)) for a, v in vectors[:30] for b, w in vectors
    )
    assert to_multiset(index.search(queries_df, 0.22, fraction=1)) == to_multiset(
        p for p in pairs if p[2] <= 0.22
    )
    result_df = index.search(queries_df.filter("content = 'n0'"), 0.22, fraction=0.3)
    assert len({Path(file).parent.name for file in result_df.inputFiles()}) == 2


def test_name_index_search_has_high_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    queries_df = filter_valid_vectors(load(spark, data_dir, "watchlist_vectors"), 64)
    collected_columns = [
        zip(*df.collect())
        for df in (queries_df, load_hosted_name_vectors(spark, data_dir))
    ]
    (contents, query_vectors), (names, name_vectors) = collected_columns
    query_vectors, name_vectors = (
        m / np.linalg.norm(m, axis=1, keepdims=True)
        for m in (query_vectors, name_vectors)
    )
    expected_pairs = {
        (contents[i], names[j])
        for i, j in np.argwhere(query_vectors @ name_vectors.T >= 0.78)
    }
    actual_pairs = to_multiset(
        upkeep.name_index_search(spark, data_dir), "content", "entity_norm"
    )
    assert (
        actual_pairs.total()
        == len(actual_pairs.keys() & expected_pairs)
        >= 0.95 * len(expected_pairs)
    )
