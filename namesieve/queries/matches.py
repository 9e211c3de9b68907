"""Matches between news names and the watchlist, and match quality checks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators import audits, matching, reports, tuning
from namesieve.queries.common import (
    DEFAULT_SETTINGS,
    load_corpus,
    load_dictionary,
    build_screening,
)
from namesieve.settings import Settings
from namesieve.sources.inputs import load
from namesieve.sources.schemas import MATCHES

SWEPT_CUTOFFS_PCT = (5, 10, 15, 20, 22, 30)


def match_exact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join news names to watchlist names and aliases on the normalized name."""
    return build_screening(spark, data_dir, settings).exact_matches()


def match_vector(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match news names to their nearest watchlist names and aliases within the distance cutoff."""
    return build_screening(spark, data_dir, settings).vector_matches()


def union_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all exact and vector matches, before deduplication by name and party."""
    screening = build_screening(spark, data_dir, settings)
    return matching.union_matches(screening.exact_matches(), screening.vector_matches())


def resolve_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the best match for each news name and party."""
    return build_screening(spark, data_dir, settings).matches.frame.select(
        *MATCHES.names
    )


def article_hits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one hit per mention and matched party, without storing any state."""
    return build_screening(spark, data_dir, settings).hits()


def closest_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the 20 vector matches with the smallest distance."""
    return reports.closest_matches(match_vector(spark, data_dir, settings))


def match_context(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the 20 closest vector matches, each with its three latest articles."""
    screening = build_screening(spark, data_dir, settings)
    return reports.match_context(screening.vector_matches(), screening.mentions)


def distance_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count vector matches and unfiltered neighbours by distance band."""
    neighbours = build_screening(spark, data_dir, settings).neighbours()
    return tuning.distance_histogram(neighbours, settings.max_distance)


def cutoff_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the alert volume at each candidate distance cutoff."""
    max_cutoff_settings = replace(settings, max_distance=max(SWEPT_CUTOFFS_PCT) / 100)
    screening = build_screening(spark, data_dir, max_cutoff_settings)
    return tuning.cutoff_sweep(
        screening.matches.frame, screening.mentions, SWEPT_CUTOFFS_PCT
    )


def cutoff_precision_recall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute precision and recall against analyst labels for each cutoff from 0 to 0.5."""
    dictionary = load_dictionary(spark, data_dir, settings)
    reviews = load(spark, data_dir, "match_reviews")
    return tuning.cutoff_precision_recall(reviews, dictionary, settings)


def match_type_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find likely false positives: people matched to companies or vessels, and vice versa."""
    hits = build_screening(spark, data_dir, settings).hits(keep=["entity_type"])
    return audits.find_type_conflicts(hits)


def match_unicode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match accented and non-Latin names using a join key that preserves letters in any script."""
    corpus = load_corpus(spark, data_dir, settings)
    return audits.match_unicode(corpus, load(spark, data_dir, "watchlist"))


def filter_missed_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find watchlist names that the name filter drops from the news."""
    screening = build_screening(spark, data_dir, settings)
    return audits.find_filtered_out_matches(
        screening.corpus, screening.dictionary, settings.names
    )


def text_mentions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find watchlist names in raw article text, including those missing from the entity lists."""
    screening = build_screening(spark, data_dir, settings)
    return audits.text_mentions(screening.corpus, screening.dictionary, settings.names)
