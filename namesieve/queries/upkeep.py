"""Jobs that operate on stored state: daily runs, analyst reports, SQL views and vector maintenance."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_diff, greatest, least, lit, to_date

from namesieve.operators.index import DEFAULT_PROBE_FRACTION
from namesieve.operators.joins import union_all
from namesieve.plans.daily import run_daily_screening
from namesieve.plans.desk import RefreshResults
from namesieve.plans.migration import VectorState, migrate
from namesieve.plans.name_index import NameIndex
from namesieve.plans.refresh import refresh
from namesieve.plans.views import view_sizes
from namesieve.queries.common import (
    DEFAULT_SETTINGS,
    FEED_DAYS,
    HOSTED_DIMENSION,
    load_dictionary,
    build_monthly_run_inputs,
    run_refresh,
)
from namesieve.runtime import new_scratch_path
from namesieve.settings import Settings
from namesieve.sources.inputs import load


def daily_feed_screening(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh, run the daily job for each day of the feed, and return the alert change log.

    Watchlist changes are applied on the second day.
    """
    folder = new_scratch_path(spark, "screening")
    lines = load(spark, data_dir, "news_feed_lines")
    run_refresh(spark, data_dir, folder, settings)
    day_offset = date_diff(to_date("received_at"), lit(settings.run_date))
    batch_day = least(greatest(day_offset, lit(1)), lit(FEED_DAYS))
    for day in range(1, FEED_DAYS + 1):
        changes = load(spark, data_dir, "watchlist_changes") if day == 2 else None
        run_settings = replace(settings, run_date=settings.run_date + timedelta(day))
        alert_log = run_daily_screening(
            spark, lines.filter(batch_day == day), changes, folder, run_settings
        )
    return alert_log.read()


def stored_risk_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Refresh, then return each lookup's risk score and contributing parties from the stored state."""
    folder = folder or new_scratch_path(spark, "screening")
    run_refresh(spark, data_dir, folder, settings)
    requests = load(spark, data_dir, "lookup_requests").select("request_id", "name")
    return RefreshResults(spark, folder).risk_report(requests).drop("name")


def alert_triage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Refresh, suppress hits cleared by analysts, and queue the unreviewed hits by risk."""
    folder = folder or new_scratch_path(spark, "screening")
    run_refresh(spark, data_dir, folder, settings)
    return RefreshResults(spark, folder).triage(
        load(spark, data_dir, "match_reviews"), f"{folder}/triage"
    )


def catalog_views(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run two monthly refreshes, counting the rows per view from a new session after each run."""
    folder = new_scratch_path(spark, "screening")
    namespace = f"screening_{uuid.uuid4().hex[:12]}"
    snapshots = []
    for news, watchlist, run_settings in build_monthly_run_inputs(
        spark, data_dir, settings
    ):
        refresh(spark, news, watchlist, folder, run_settings, namespace)
        row_counts = view_sizes(spark.newSession(), namespace)
        path = f"{folder}/view_sizes/{run_settings.run_date}"
        row_counts.select(
            lit(run_settings.run_date).alias("run_date"), "*"
        ).write.parquet(path)
        snapshots.append(spark.read.parquet(path))
    return union_all(snapshots)


def embedding_model_migration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Migrate vectors from the hosted model to the configured model and compare their matches."""
    folder = folder or new_scratch_path(spark, "vectors")
    state = VectorState(spark, folder)
    state.adopt(
        state.stores_of("hosted", HOSTED_DIMENSION),
        lexicon=load(spark, data_dir, "entity_lexicon"),
        name_vectors=load(spark, data_dir, "entity_embeddings"),
        dictionary=load_dictionary(spark, data_dir, settings),
        text_vectors=load(spark, data_dir, "watchlist_vectors"),
    )
    return migrate(spark, folder, settings).comparison


def name_index_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Index the stored news names and find those within the distance threshold of each watchlist text."""
    folder = folder or new_scratch_path(spark, "name-index")
    index = NameIndex(spark, folder, HOSTED_DIMENSION, settings.index_lists)
    index.add(load(spark, data_dir, "entity_embeddings"))
    probe_fraction = settings.probe_fraction or DEFAULT_PROBE_FRACTION
    return index.search(
        load(spark, data_dir, "watchlist_vectors"),
        settings.max_distance,
        probe_fraction,
    )
