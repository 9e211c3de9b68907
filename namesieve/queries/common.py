"""Shared defaults and input loaders for queries."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from namesieve.functions.vectors import format_sparse_counts
from namesieve.operators.changes import build_updated_watchlist
from namesieve.operators.dictionary import build_name_dictionary
from namesieve.operators.embedding import attach_embeddings, compact_vectors
from namesieve.operators.mentions import corpus_window, extract_entity_mentions
from namesieve.plans.refresh import ScreeningStore, refresh
from namesieve.plans.screening import Screening
from namesieve.runtime import new_scratch_path
from namesieve.settings import Settings
from namesieve.sources.inputs import load
from namesieve.sources.table import Table

# The run date is the as-of date of the input tables, unless a query overrides the settings.
DEFAULT_SETTINGS = Settings(run_date=date(2025, 9, 30))

# The dimension of the hosted model's vectors in ``entity_embeddings`` and ``watchlist_vectors``.
HOSTED_DIMENSION = 64

# The feed lines cover this many days after the run date.
FEED_DAYS = 3


def build_screening(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Screening:
    news = load(spark, data_dir, "news_articles")
    watchlist = load(spark, data_dir, "watchlist")
    return Screening(news, watchlist, settings)


def run_refresh(
    spark: SparkSession, data_dir: str, folder: str, settings: Settings
) -> ScreeningStore:
    news = load(spark, data_dir, "news_articles")
    watchlist = load(spark, data_dir, "watchlist")
    return refresh(spark, news, watchlist, folder, settings)


def build_monthly_run_inputs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> list[tuple[DataFrame, DataFrame, Settings]]:
    """Return the news, watchlist and settings for the previous month-end run and the current run.

    The current run uses the updated watchlist.
    """
    news = load(spark, data_dir, "news_articles")
    month_start = settings.run_date.replace(day=1)
    # Record ids are prefixed with the delivery timestamp.
    previous_news = news.filter(col("gkgrecordid") < f"{month_start:%Y%m%d}")
    previous_settings = replace(settings, run_date=month_start - timedelta(1))
    return [
        (previous_news, load(spark, data_dir, "watchlist"), previous_settings),
        (news, load_edited_watchlist(spark, data_dir), settings),
    ]


def load_corpus(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return corpus_window(load(spark, data_dir, "news_articles"), settings.window_start)


def load_mentions(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return extract_entity_mentions(
        load_corpus(spark, data_dir, settings), settings.names
    )


def load_dictionary(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return build_name_dictionary(load(spark, data_dir, "watchlist"), settings.names)


def load_edited_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = load(spark, data_dir, "watchlist_changes")
    return build_updated_watchlist(load(spark, data_dir, "watchlist"), changes)


def load_hosted_name_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one valid stored vector per news name."""
    compacted = compact_vectors(
        load(spark, data_dir, "entity_embeddings"), HOSTED_DIMENSION
    )
    return compacted.select("entity_norm", "embedding")


def load_hosted_dictionary_vectors(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the dictionary rows joined to their stored vectors, including invalid ones."""
    text_vectors = load(spark, data_dir, "watchlist_vectors")
    return attach_embeddings(load_dictionary(spark, data_dir, settings), text_vectors)


def replace_table(df: DataFrame, folder: str | None = None) -> Table:
    """Overwrite the table in ``folder`` with ``df``, defaulting to a new scratch folder."""
    table = Table(
        df.sparkSession, folder or new_scratch_path(df.sparkSession, "output")
    )
    table.replace(df)
    return table


def dims() -> Column:
    return size("embedding").alias("dims")


def counts() -> Column:
    return format_sparse_counts(col("embedding")).alias("counts")
