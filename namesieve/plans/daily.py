"""The daily job: apply raw feed lines and watchlist edits, then log the alert changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from namesieve.operators.triage import diff_alerts, build_article_alerts
from namesieve.plans.ingest import read_news_quarantine
from namesieve.plans.refresh import NoCompletedRefreshError, ScreeningStore
from namesieve.runtime import checkpoint, run_concurrently
from namesieve.settings import Settings
from namesieve.sources.schemas import (
    DATE,
    DOUBLE,
    NEWS_FEED_LINES,
    TEXT,
    columns,
    enforce_schema,
)
from namesieve.sources.table import Table

ALERT_LOG_SCHEMA = columns(
    run_date=DATE,
    gkgrecordid=TEXT,
    sanction_id=TEXT,
    outcome=TEXT,
    old_score=DOUBLE,
    new_score=DOUBLE,
)


def run_daily_screening(
    spark: SparkSession,
    lines: DataFrame,
    edits: DataFrame | None,
    folder: str,
    settings: Settings,
) -> Table:
    """Update the screening store in ``folder`` to ``settings.run_date`` and return its alert log.

    ``lines`` are the feed lines received since the last run, and ``edits`` the watchlist changes,
    if any. Only affected date partitions are rewritten, and only new names are embedded. An
    interrupted run can safely be restarted; repeating a completed run logs no changes.
    """
    lines = enforce_schema(lines, NEWS_FEED_LINES, "news feed")
    store = ScreeningStore(spark, folder, settings)
    if not (store.counts.version and store.watchlist.table.version):
        raise NoCompletedRefreshError(
            f"{folder} holds no finished refresh to start from"
        )
    alerts = Table(spark, f"{folder}/alerts")
    alert_log = Table(spark, f"{folder}/alert_log", ALERT_LOG_SCHEMA)
    if not alerts.version:
        alerts.replace(build_article_alerts(store.hits.read()))

    def ingest_lines() -> None:
        quarantine = read_news_quarantine(spark, f"{folder}/quarantine")
        store.corpus.upsert(lines, settings.window_start, quarantine)
        store.take_names(store.mentions())

    run_concurrently(spark, ingest_lines, lambda: store.take_edits(edits))
    store.rematch()
    store.publish()

    new_alerts = checkpoint(build_article_alerts(store.hits.read()))
    # Record the compared version to avoid logging twice if the job stops before replacing alerts.
    if alert_log.properties.get("compared_with") != alerts.version:
        changes = diff_alerts(
            alerts.read(), new_alerts, store.corpus.read(settings.window_start)
        )
        alert_log.append(
            changes.withColumn("run_date", lit(settings.run_date)),
            compared_with=alerts.version,
        )
    alerts.replace(new_alerts)
    return alert_log
