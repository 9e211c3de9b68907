"""Queries for news ingestion, storage, data quality audits and entity mention extraction."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit

from namesieve.operators import audits, mentions, reports
from namesieve.plans.corpus import Corpus
from namesieve.plans.ingest import ingest_news, read_news_quarantine
from namesieve.plans.lexicon import Lexicon
from namesieve.queries.common import (
    DEFAULT_SETTINGS,
    FEED_DAYS,
    load_corpus,
    load_mentions,
)
from namesieve.runtime import new_scratch_path
from namesieve.settings import Settings
from namesieve.sources.feeds import STATUS_OK
from namesieve.sources.inputs import load
from namesieve.sources.schemas import LEXICON, NEWS
from namesieve.sources.table import Table


def news_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all articles, validating their 13 columns against the declared schema."""
    return load(spark, data_dir, "news_articles")


def news_feed_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the raw feed into article and quarantine tables, and return each line with its status."""
    lines = load(spark, data_dir, "news_feed_lines")
    ingested = ingest_news(lines, folder or new_scratch_path(spark, "feed"))
    accepted = ingested.accepted.read().select(
        "line_id", lit(STATUS_OK).alias("status"), *NEWS.names
    )
    rejected = ingested.quarantine.read().select("line_id", "status")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def feed_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each publisher's records that are duplicated, undated, future-dated, late or lack names."""
    news = load(spark, data_dir, "news_articles")
    return audits.feed_quality(news, settings.run_date, settings.names)


def corpus_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the articles within the news window."""
    return load_corpus(spark, data_dir, settings)


def corpus_materialize(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Write the articles in the news window to the date-partitioned corpus and read it back."""
    return _materialize_corpus(spark, data_dir, settings, folder).read(
        settings.window_start
    )


def corpus_bounded_read(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Materialize the corpus, then read only the month-to-date articles as of the run date."""
    corpus = _materialize_corpus(spark, data_dir, settings, folder)
    return corpus.read(settings.run_date.replace(day=1), settings.run_date)


def corpus_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Upsert the following days' feed into the stored corpus and return each row with its origin."""
    folder = folder or new_scratch_path(spark, "upsert")
    corpus = _materialize_corpus(spark, data_dir, settings, f"{folder}/corpus")
    window_start = settings.window_start + timedelta(FEED_DAYS)
    quarantine = read_news_quarantine(spark, f"{folder}/quarantine")
    origins = corpus.upsert(
        load(spark, data_dir, "news_feed_lines"), window_start, quarantine
    )
    return corpus.read_with_origins(origins)


def _materialize_corpus(
    spark: SparkSession, data_dir: str, settings: Settings, folder: str | None
) -> Corpus:
    corpus = Corpus(spark, folder or new_scratch_path(spark, "corpus"))
    corpus.replace(load(spark, data_dir, "news_articles"), settings.window_start)
    return corpus


def explode_mentions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explode the person and organisation lists in the news window into one row per raw mention."""
    return mentions.explode_mentions(load_corpus(spark, data_dir, settings))


def entity_mentions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every mention of a screenable name in the news window."""
    return load_mentions(spark, data_dir, settings)


def recent_samples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the three most recent articles for each news name."""
    return reports.recent_samples(load_mentions(spark, data_dir, settings))


def normalize_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each lookup request with its match key and whether it passes the name filter."""
    requests = _load_normalized_requests(spark, data_dir, settings)
    return requests.withColumn(
        "screenable", settings.names.is_screenable(col("name_key"))
    )


def filter_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the lookup requests that pass the name filter and can therefore match a news name."""
    requests = _load_normalized_requests(spark, data_dir, settings)
    return mentions.filter_names(requests, "name_key", settings.names)


def _load_normalized_requests(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    requests = load(spark, data_dir, "lookup_requests").select("request_id", "name")
    return mentions.normalize_names(requests, "name", "name_key", settings.names)


def lexicon_delta(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the news names missing from the existing lexicon."""
    lexicon = load(spark, data_dir, "entity_lexicon")
    return mentions.lexicon_delta(load_mentions(spark, data_dir, settings), lexicon)


def table_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create a table by appending the existing lexicon, append the new names, and read it back."""
    table = Table(spark, new_scratch_path(spark, "names"), LEXICON)
    table.append(load(spark, data_dir, "entity_lexicon"))
    table.append(lexicon_delta(spark, data_dir, settings))
    return table.read()


def lexicon_append(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Apply the same lexicon update twice, and return each name's row count and whether it is new."""
    lexicon = Lexicon(spark, folder or new_scratch_path(spark, "lexicon"))
    lexicon.adopt(load(spark, data_dir, "entity_lexicon"))
    news_mentions = load_mentions(spark, data_dir, settings)
    for _ in range(2):
        lexicon.grow(news_mentions, settings.run_date)
    is_new = col("added_on").eqNullSafe(settings.run_date)
    return (
        lexicon.table.read()
        .groupBy("entity_norm")
        .agg(bool_or(is_new).alias("is_new"), count("*").alias("stored_rows"))
    )
