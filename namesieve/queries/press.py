"""Queries for news coverage of listed parties by volume, time and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators import coverage, reports, trends
from namesieve.operators.mentions import name_totals
from namesieve.plans import views
from namesieve.queries.common import DEFAULT_SETTINGS, replace_table, build_screening
from namesieve.runtime import checkpoint
from namesieve.settings import Settings


def mentions_top(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the 200 listed parties with the most news mentions."""
    return reports.mentions_top(
        build_screening(spark, data_dir, settings).matches.frame
    )


def mentions_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count hits per date."""
    return reports.mentions_daily(
        build_screening(spark, data_dir, settings).hits(keep=["d"])
    )


def sanity_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return row counts for the hits, the leaderboard and the daily series."""
    screening = build_screening(spark, data_dir, settings)
    hit_dates = checkpoint(screening.hits(keep=["d"]).select("d"))
    top_parties = reports.mentions_top(screening.matches.frame)
    return reports.sanity_counts(
        hit_dates, top_parties, reports.mentions_daily(hit_dates)
    )


def publish_views(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the seven SQL views and return the row count of each."""
    views.publish_views(build_screening(spark, data_dir, settings).relations())
    return views.view_sizes(spark)


def daily_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every date in the news window, flagging hit spikes relative to the previous week."""
    daily_counts = mentions_daily(spark, data_dir, settings)
    return trends.daily_spikes(daily_counts, settings.window_start, settings.run_date)


def party_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the dates on which a party's hit count spikes relative to its own previous week."""
    hits = build_screening(spark, data_dir, settings).hits(keep=["d"])
    return trends.party_spikes(hits, settings.window_start, settings.run_date)


def program_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the weekly news exposure of each sanctions programme."""
    hits = build_screening(spark, data_dir, settings).hits(keep=["gkgrecordid", "d"])
    return trends.program_exposure(hits)


def country_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of each country's articles that mention a listed party."""
    screening = build_screening(spark, data_dir, settings)
    return coverage.country_exposure(
        screening.corpus, screening.hits(keep=["gkgrecordid"])
    )


def party_media_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each listed party's media reach, tone and top theme."""
    screening = build_screening(spark, data_dir, settings)
    return coverage.party_media_profile(
        screening.corpus, screening.matches, settings.names
    )


def party_reach_approx(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Estimate distinct pages and publishers per party over 7, 30 and 90 days from stored sketches."""
    daily_sketches = trends.daily_reach(
        build_screening(spark, data_dir, settings).hits()
    )
    return trends.party_reach(
        replace_table(daily_sketches, folder).read(), settings.run_date
    )


def party_associates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ten unmatched names that co-occur with each listed party in the most articles."""
    screening = build_screening(spark, data_dir, settings)
    return coverage.find_party_associates(screening.mentions, screening.matches)


def frequent_unlisted_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the most frequently mentioned news names that are not on any watchlist."""
    screening = build_screening(spark, data_dir, settings)
    mention_counts = checkpoint(
        name_totals(screening.mentions).select("entity_norm", "mentions")
    )
    return coverage.find_frequent_unlisted_names(mention_counts, screening.dictionary)
