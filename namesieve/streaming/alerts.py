"""Streaming alerts for news mentions of names that analysts have looked up."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftright,
    to_date,
)

from namesieve.operators.joins import lookup_join
from namesieve.operators.mentions import (
    corpus_window,
    extract_entity_mentions,
    filter_names,
    normalize_names,
)
from namesieve.operators.reports import combined_coverage_aggregates
from namesieve.runtime import checkpoint
from namesieve.settings import Settings
from namesieve.sources.schemas import DATE, LONG, TEXT, columns
from namesieve.sources.table import Table
from namesieve.streaming.job import (
    StreamJob,
    UpsertTable,
    append_idempotent,
    is_batch_committed,
    hash_bucket,
)

# Each event is a lookup request or, if request_id is null, a mention count for a name and date.
EVENTS = columns(entity_norm=TEXT, d=DATE, request_id=LONG, mentions=LONG)
ALERTS = columns(
    request_id=LONG, entity_norm=TEXT, mentions=LONG, first_seen=DATE, last_seen=DATE
)


class LookupAlertStream(StreamJob):
    """Joins a stream of lookup requests to a stream of articles, regardless of arrival order.

    A request matches mentions of its name in the ``watch_days`` days after the request date.
    Mentions are pre-aggregated by name and date before the join, so the cost of a hot key scales
    with the sum of its requests and mentions rather than their product.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings, watch_days: int = 7
    ):
        super().__init__(spark, folder)
        self._settings = settings
        self._watch_days = watch_days
        self.events = Table(spark, f"{folder}/events", EVENTS)
        # Request IDs are sequential, so active requests fall into a few buckets.
        request_bucket = hash_bucket(shiftright("request_id", 20), 1024)
        self.alerts = UpsertTable(spark, f"{folder}/alerts", ALERTS, request_bucket)

    def prepare(self, requests: DataFrame, articles: DataFrame) -> DataFrame:
        rule = self._settings.names
        normalized_df = normalize_names(requests, "name", "entity_norm", rule)
        request_events_df = filter_names(normalized_df, "entity_norm", rule).select(
            "entity_norm", to_date("requested_at").alias("d"), "request_id"
        )
        mentions_df = extract_entity_mentions(
            corpus_window(articles, self._settings.window_start), rule
        )
        return request_events_df.union(
            mentions_df.select("entity_norm", "d", lit(None))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = checkpoint(
            batch_df.groupBy(*batch_df.columns).agg(count("*").alias("mentions"))
        )
        # Upsert alerts first, while the events table still contains only earlier batches.
        if not is_batch_committed(self.alerts.table, batch_id):
            self.alerts.upsert(self._new_catches(events_df), _merge_alerts, batch_id)
        append_idempotent(self.events, events_df.sortWithinPartitions("d"), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _new_catches(self, new_events_df: DataFrame) -> DataFrame:
        """Aggregate request-mention matches where at least one side is from the current batch."""
        min_date, max_date = new_events_df.agg(F.min("d"), F.max("d")).first()
        window = timedelta(self._watch_days)
        in_window = (
            col("d").between(min_date - window, max_date + window)
            if min_date
            else lit(False)
        )
        prior_events_df = lookup_join(
            self.events.read().filter(in_window),
            new_events_df.select("entity_norm").distinct(),
            "entity_norm",
            "left_semi",
        )
        events_df = new_events_df.withColumn("is_new", lit(True)).unionByName(
            prior_events_df.withColumn("is_new", lit(False))
        )
        mention_counts_df = (
            events_df.filter(isnull("request_id"))
            .groupBy("entity_norm", "d", col("is_new").alias("is_news_new"))
            .agg(F.sum("mentions").alias("mentions"))
        )
        watched_dates = sequence(date_add("d", 1), date_add("d", self._watch_days))
        request_dates_df = events_df.filter(isnotnull("request_id")).select(
            "request_id", "entity_norm", "is_new", explode(watched_dates).alias("d")
        )
        matches_df = lookup_join(
            request_dates_df, mention_counts_df, ["entity_norm", "d"]
        )
        matches_df = matches_df.filter(col("is_new") | col("is_news_new"))
        date_cols = {"first_seen": col("d"), "last_seen": col("d")}
        return _merge_alerts(matches_df.withColumns(date_cols))


def _merge_alerts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("request_id", "entity_norm").agg(
        *combined_coverage_aggregates()
    )
