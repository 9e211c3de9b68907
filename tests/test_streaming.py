"""Tests that streaming jobs converge to the batch result, even if they crash after any write."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from namesieve.queries.common import counts
from namesieve.sources import schemas
from namesieve.sources.inputs import INPUT_SCHEMAS, load
from namesieve.sources.schemas import LONG, columns
from namesieve.sources.table import Table
from namesieve.streaming.alerts import LookupAlertStream
from namesieve.streaming.feeds import ArticleFeedStream, DictionaryStream
from namesieve.streaming.job import UpsertTable, read_file_stream
from namesieve.streaming.screening import (
    BurstStream,
    DailyHitStream,
    HitStream,
    LexiconStream,
)
from namesieve.vectors.models import FunctionModel, TrigramModel
from tests import odd_tables
from tests.support import SETTINGS, article, to_multiset, frame, run_sql, watchlist


def write_and_stream(spark, landing_dir, schema, rows):
    frame(spark, schema, rows).coalesce(1).write.mode("append").parquet(
        str(landing_dir)
    )
    return read_file_stream(spark, str(landing_dir), schema, maxFilesPerTrigger=1)


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Run a job on two out-of-order micro-batches, crashing and restarting after every commit."""
    original_write = Table._write

    def write_then_crash(table, *args):
        previous_version = table.version
        written = original_write(table, *args)
        if table.version > previous_version:
            raise RuntimeError("stopped by the test")
        return written

    def run_job(job, *table_names):
        streams = []
        for name in table_names:
            rows = odd_tables.TABLES[name]
            schema = INPUT_SCHEMAS[name]
            write_and_stream(spark, tmp_path / name, schema, rows[3:])
            streams.append(write_and_stream(spark, tmp_path / name, schema, rows[:3]))
        monkeypatch.setattr(Table, "_write", write_then_crash)
        for restart_count in range(20):
            try:
                job.catch_up(*streams)
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
            else:
                assert restart_count >= 2
                return job.result()
        pytest.fail("the job keeps repeating a write")

    return run_job


def test_hits_are_appended_exactly_once(spark, folder, odd_dir, run_with_stops):
    job = HitStream(spark, folder, load(spark, odd_dir, "watchlist"), SETTINGS)
    assert to_multiset(run_with_stops(job, "news_articles")) == to_multiset(
        run_sql(odd_dir, "article_hits")[1]
    )
    expected_names = to_multiset(row[:1] for row in run_sql(odd_dir, "name_totals")[1])
    assert to_multiset(job.lexicon.table.read(), "entity_norm") == expected_names
    assert to_multiset(job.vectors.table.read(), "entity_norm") == expected_names


def test_crash_between_vector_and_lexicon_writes_loses_no_vectors(
    spark, folder, odd_dir, run_with_stops
):
    job = LexiconStream(spark, folder, SETTINGS)
    job.lexicon.adopt(load(spark, odd_dir, "entity_lexicon"))
    vectors_df = run_with_stops(job, "news_articles").select("entity_norm", counts())
    assert to_multiset(vectors_df) == to_multiset(
        run_sql(odd_dir, "new_name_vectors")[1]
    )
    assert to_multiset(job.lexicon.table.read(), "entity_norm") == to_multiset(
        run_sql(odd_dir, "grown_lexicon")[1]
    )


def test_daily_totals_do_not_double_count(spark, folder, odd_dir, run_with_stops):
    job = DailyHitStream(spark, folder, load(spark, odd_dir, "watchlist"), SETTINGS)
    assert to_multiset(run_with_stops(job, "news_articles")) == to_multiset(
        run_sql(odd_dir, "daily_party_hits")[1]
    )


def test_feed_keeps_latest_lines_and_quarantines_once(
    spark, folder, odd_dir, run_with_stops
):
    job = ArticleFeedStream(spark, folder)
    articles_df = run_with_stops(job, "news_feed_lines")
    assert to_multiset(articles_df) == to_multiset(
        run_sql(odd_dir, "latest_feed_articles")[1]
    )
    rejected_rows = [
        row[:2] for row in run_sql(odd_dir, "news_feed_ingest")[1] if row[1] != "ok"
    ]
    assert to_multiset(job.quarantine.read(), "line_id", "status") == to_multiset(
        rejected_rows
    )


def test_late_update_does_not_restore_deleted_party(
    spark, folder, odd_dir, run_with_stops, any_size
):
    job = DictionaryStream(spark, folder, load(spark, odd_dir, "watchlist"))
    dictionary_df = run_with_stops(job, "watchlist_changes")
    stored_df = Table(spark, f"{folder}/dictionary").read().drop("bucket")
    assert (
        to_multiset(dictionary_df)
        == to_multiset(stored_df)
        == to_multiset(run_sql(odd_dir, "edited_dictionary")[1])
    )


def test_alerts_are_independent_of_stream_arrival_order(
    spark, folder, odd_dir, run_with_stops
):
    job = LookupAlertStream(spark, folder, SETTINGS)
    alerts_df = run_with_stops(job, "lookup_requests", "news_articles")
    assert to_multiset(alerts_df) == to_multiset(run_sql(odd_dir, "lookup_alerts")[1])


def test_late_article_merges_two_bursts(spark, tmp_path, folder):
    def make_article(day):
        return article(f"a{day}", persons="Marko Velten", dt=datetime(2025, 9, day, 12))

    job = BurstStream(
        spark, folder, watchlist(spark, ("W1", None, "Marko Velten")), SETTINGS
    )
    job.catch_up(
        write_and_stream(
            spark, tmp_path / "in", schemas.NEWS, [make_article(1), make_article(3)]
        )
    )
    assert job.result().count() == 2
    job.catch_up(
        write_and_stream(spark, tmp_path / "in", schemas.NEWS, [make_article(2)])
    )
    (burst,) = job.result().collect()
    assert (burst.first_at.day, burst.last_at.day, burst.hits) == (1, 3, 3)


def test_restart_with_new_watchlist_rematches_known_names(spark, tmp_path, folder):
    for i, listed_name in enumerate(["Marko Velten", "Norvik Shippings"]):
        new_article = article(f"a{i}", persons="Marko Velten", orgs="Norvik Shipping")
        job = HitStream(
            spark, folder, watchlist(spark, (f"W{i}", None, listed_name)), SETTINGS
        )
        job.catch_up(
            write_and_stream(spark, tmp_path / "in", schemas.NEWS, [new_article])
        )
    assert to_multiset(job.result(), "gkgrecordid", "sanction_id") == to_multiset(
        [("a0", "W0"), ("a1", "W1")]
    )


def test_upsert_drops_superseded_rows_and_rewrites_only_affected_buckets(
    spark, folder, any_size
):
    def sum_totals(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    totals = UpsertTable(spark, folder, columns(id=LONG, total=LONG), expr("id DIV 10"))
    expected = Counter()
    for batch_id, (start, end, expected_rewrites) in enumerate(
        [(0, 40, 4), (5, 15, 2), (39, 45, 2), (0, 0, 0)]
    ):
        locations_before = set(totals.table.locations())
        totals.upsert(
            spark.range(start, end).withColumn("total", lit(1)), sum_totals, batch_id
        )
        expected.update(range(start, end))
        assert to_multiset(Table(spark, folder).read(), "id", "total") == to_multiset(
            expected.items()
        )
        assert (
            len(set(totals.table.locations()) - locations_before) == expected_rewrites
        )


def make_flaky_model_settings(outage_marker):
    """Return settings whose model fails on every text while the ``outage_marker`` file exists."""
    encode = TrigramModel().load()

    def encode_or_fail(texts):
        if outage_marker.exists():
            raise ConnectionError("made up for the test")
        return encode(texts)

    return replace(
        SETTINGS, model=FunctionModel("flaky", TrigramModel.dimension, encode_or_fail)
    )


def test_hits_are_backfilled_after_model_outage(spark, tmp_path, folder, odd_dir):
    settings = make_flaky_model_settings(outage_marker := tmp_path / "outage")
    job = HitStream(spark, folder, load(spark, odd_dir, "watchlist"), settings)
    outage_marker.touch()
    job.catch_up(
        write_and_stream(spark, tmp_path / "in", schemas.NEWS, odd_tables.NEWS[:6])
    )
    assert job.failed.read().count() == job.lexicon.names().count() > 0
    assert job.result().filter("match_type = 'vector'").isEmpty()

    outage_marker.unlink()
    job.catch_up(
        write_and_stream(spark, tmp_path / "in", schemas.NEWS, odd_tables.NEWS[6:])
    )
    assert job.failed.is_empty and job.held.is_empty
    assert to_multiset(job.vectors.table.read(), "entity_norm") == to_multiset(
        job.lexicon.names()
    )
    assert to_multiset(job.result()) == to_multiset(run_sql(odd_dir, "article_hits")[1])


@pytest.mark.parametrize("summary", [DailyHitStream, BurstStream])
def test_summaries_are_backfilled_after_model_outage(spark, tmp_path, folder, summary):
    def stream_article(record_id, **fields):
        rows = [article(record_id, dt=datetime(2025, 9, 1, 12), **fields)]
        return write_and_stream(spark, tmp_path / "in", schemas.NEWS, rows)

    settings = make_flaky_model_settings(outage_marker := tmp_path / "outage")
    watchlist_df = watchlist(
        spark, ("exact", None, "Marko Velten"), ("near", None, "Norvik Shippings")
    )
    job = summary(spark, folder, watchlist_df, settings)
    outage_marker.touch()
    job.catch_up(stream_article("a1", persons="Marko Velten", orgs="Norvik Shipping"))
    assert to_multiset(job.result(), "sanction_id", "hits") == to_multiset(
        [("exact", 1)]
    )

    outage_marker.unlink()
    job.catch_up(stream_article("a2", persons="Marko Velten"))
    assert to_multiset(job.result(), "sanction_id", "hits") == to_multiset(
        [("exact", 2), ("near", 1)]
    )
    assert job.failed.is_empty and job.held.is_empty


def test_lookback_window_can_track_wall_clock(spark, tmp_path, folder):
    today = datetime.now(UTC).date()
    articles = [
        article("a", str(today - timedelta(age)), f"Aged {age:04}") for age in (88, 92)
    ]
    job = LexiconStream(spark, folder, SETTINGS)
    job.follows_clock = True
    job.catch_up(write_and_stream(spark, tmp_path / "in", schemas.NEWS, articles))
    assert to_multiset(job.lexicon.names()) == {("aged 0088",): 1}
