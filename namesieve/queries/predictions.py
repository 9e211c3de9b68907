"""Queries that train, save and apply the models.

Each query saves its model and holdout metrics to a folder, which must be new.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namesieve.learning.listing_risk import predict_listings
from namesieve.learning.match_classifier import classify_matches
from namesieve.learning.name_tagger import train_and_tag
from namesieve.learning.training import TrainingResult
from namesieve.operators.changes import find_new_listings
from namesieve.queries.common import DEFAULT_SETTINGS, load_dictionary
from namesieve.runtime import new_scratch_path
from namesieve.settings import Settings
from namesieve.sources.inputs import load

log = logging.getLogger(__name__)


def match_classifier(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Predict the probability that each candidate is a true match, holding out the run date's month."""
    result = classify_matches(
        load(spark, data_dir, "match_reviews"),
        load_dictionary(spark, data_dir, settings),
        settings,
        test_from=settings.run_date.replace(day=1),
        folder=folder or new_scratch_path(spark, "match-classifier"),
    )
    return _report_and_get_predictions("match classifier", result)


def listing_risk_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
    edits_from: date = date(2025, 8, 1),
) -> DataFrame:
    """Predict each unlisted name's probability of being listed, using news before ``edits_from``."""
    dictionary = load_dictionary(spark, data_dir, settings)
    result = predict_listings(
        load(spark, data_dir, "news_articles").filter(col("d") < edits_from),
        dictionary,
        find_new_listings(
            load(spark, data_dir, "watchlist_changes"), dictionary, settings.names
        ),
        folder or new_scratch_path(spark, "listing-risk"),
        settings.names,
    )
    return _report_and_get_predictions("listing risk model", result)


def name_tagger(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Train a tagger on articles before the run date's month and extract names from newer articles."""
    news = load(spark, data_dir, "news_articles")
    is_train = col("d") < settings.run_date.replace(day=1)
    folder = folder or new_scratch_path(spark, "name-tagger")
    result = train_and_tag(
        news.filter(is_train), news.filter(~is_train), folder, settings.names
    )
    return _report_and_get_predictions("name tagger", result)


def _report_and_get_predictions(model: str, outcome: TrainingResult) -> DataFrame:
    log.info("%s on held-out rows: %s", model, outcome.quality)
    return outcome.predictions
