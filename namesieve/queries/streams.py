"""Streaming jobs, backfilled from the input tables in multiple batches with restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.queries.common import DEFAULT_SETTINGS, counts
from namesieve.runtime import new_scratch_path
from namesieve.settings import Settings
from namesieve.sources.inputs import load
from namesieve.streaming.alerts import LookupAlertStream
from namesieve.streaming.feeds import ArticleFeedStream, DictionaryStream
from namesieve.streaming.replay import replay
from namesieve.streaming.screening import (
    BurstStream,
    DailyHitStream,
    HitStream,
    LexiconStream,
)


def stream_screen_hits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Screen incoming articles, appending each hit exactly once."""
    watchlist = load(spark, data_dir, "watchlist")
    job = HitStream(spark, new_scratch_path(spark, "hit-stream"), watchlist, settings)
    return replay(job, load(spark, data_dir, "news_articles"))


def stream_daily_hits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally aggregate hits and risk by date and party as articles arrive."""
    watchlist = load(spark, data_dir, "watchlist")
    job = DailyHitStream(
        spark, new_scratch_path(spark, "daily-stream"), watchlist, settings
    )
    return replay(job, load(spark, data_dir, "news_articles"))


def stream_party_bursts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sessionize each party's incoming hits into bursts separated by gaps of more than 24 hours."""
    watchlist = load(spark, data_dir, "watchlist")
    job = BurstStream(
        spark, new_scratch_path(spark, "burst-stream"), watchlist, settings
    )
    return replay(job, load(spark, data_dir, "news_articles"))


def stream_lexicon_embed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add new names from incoming articles to the existing lexicon and return their vectors."""
    job = LexiconStream(spark, new_scratch_path(spark, "lexicon-stream"), settings)
    job.lexicon.adopt(load(spark, data_dir, "entity_lexicon"))
    return replay(job, load(spark, data_dir, "news_articles")).select(
        "entity_norm", counts()
    )


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming feed lines and upsert the latest version of each article."""
    job = ArticleFeedStream(spark, new_scratch_path(spark, "feed-stream"))
    return replay(job, load(spark, data_dir, "news_feed_lines"))


def stream_watchlist_dictionary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update the name dictionary as watchlist changes arrive."""
    folder = new_scratch_path(spark, "edit-stream")
    watchlist = load(spark, data_dir, "watchlist")
    job = DictionaryStream(spark, folder, watchlist, settings.names)
    return replay(job, load(spark, data_dir, "watchlist_changes"))


def stream_lookup_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Alert on each requested name that appears in the news within a week after the lookup."""
    job = LookupAlertStream(spark, new_scratch_path(spark, "alert-stream"), settings)
    requests = load(spark, data_dir, "lookup_requests")
    return replay(job, requests, load(spark, data_dir, "news_articles"))
