"""Predict which unlisted names will be added to the watchlist, based on their news coverage."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    map_from_entries,
    md5,
    pmod,
    sequence,
    split,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
    zeroifnull,
)

from namesieve.functions.names import NameRule
from namesieve.learning.training import TrainingResult, train_and_score_classifier
from namesieve.operators.dictionary import listed_names
from namesieve.operators.joins import lookup_join
from namesieve.operators.mentions import extract_entity_mentions
from namesieve.runtime import checkpoint

# Themes are hashed into this many features, so the model needs no vocabulary.
_THEME_BUCKETS = 128

# Tone is scored from -100 to 100.
_MAX_TONE = 100.0


def build_news_features(
    news: DataFrame, dictionary: DataFrame, rule: NameRule = NameRule()
) -> tuple[DataFrame, list[str]]:
    """Return tone, theme and co-mention features per unlisted name, and the feature names."""
    mentions = extract_entity_mentions(
        news, rule, ("gkgrecordid", "avg_tone", "themes")
    )
    listed = listed_names(dictionary).withColumn("is_listed", lit(True))
    tone = when(F.abs("avg_tone") <= _MAX_TONE, col("avg_tone"))
    with_tone = mentions.withColumn("tone", tone).drop("avg_tone", "entity_raw")
    flagged_mentions = checkpoint(
        lookup_join(with_tone, listed, "entity_norm", "left").distinct()
    )
    listed_counts = flagged_mentions.filter("is_listed").groupBy("gkgrecordid").count()
    unlisted = flagged_mentions.filter(isnull("is_listed"))

    def smoothed_mean(value: Column) -> Column:
        # Smooth with one neutral pseudo-article so names seen once don't get extreme values.
        return zeroifnull(F.sum(value.cast("double"))) / (F.count("*") + 1)

    aggregates = {
        "log_articles": log(F.count("*")),
        "person_share": avg((col("entity_type") == "person").cast("double")),
        "mean_tone": smoothed_mean(col("tone")),
        "worst_tone": zeroifnull(F.min("tone")),
        "negative_share": smoothed_mean(col("tone") < 0),
        "listed_company_share": smoothed_mean(isnotnull("count")),
        "listed_company_size": smoothed_mean(log1p("count")),
    }
    entity_stats = (
        lookup_join(unlisted, listed_counts, "gkgrecordid", "left")
        .groupBy("entity_norm")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    shares = transform(
        sequence(lit(0), lit(_THEME_BUCKETS - 1)),
        lambda bucket: zeroifnull(try_element_at("theme_shares", bucket)),
    )
    joined = entity_stats.join(_theme_shares(unlisted), "entity_norm", "left")
    return joined.withColumn("theme_shares", array_to_vector(shares)), [
        *aggregates,
        "theme_shares",
    ]


def _theme_shares(mentions: DataFrame) -> DataFrame:
    """Return a map from theme bucket to smoothed relative frequency for each name."""
    theme = explode(array_distinct(array_remove(split("themes", ";"), "")))
    counts = (
        mentions.select("entity_norm", theme.alias("theme"))
        .groupBy("entity_norm", pmod(F.hash("theme"), _THEME_BUCKETS).alias("bucket"))
        .count()
        .groupBy("entity_norm")
        .agg(
            map_from_entries(collect_list(struct("bucket", "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
    )
    shares = transform_values("counts", lambda _, count: count / (col("total") + 1))
    return counts.select("entity_norm", shares.alias("theme_shares"))


def predict_listings(
    earlier_news: DataFrame,
    dictionary: DataFrame,
    later_listings: DataFrame,
    folder: str,
    rule: NameRule = NameRule(),
) -> TrainingResult:
    """Train on the unlisted names in ``earlier_news``, labelled by ``later_listings``; score all.

    A quarter of the names, chosen by hash, is held out as the ``test`` subset.
    """
    features_df, feature_cols = build_news_features(earlier_news, dictionary, rule)
    labelled = features_df.join(later_listings, "entity_norm", "left").withColumns(
        {
            "subset": when(md5("entity_norm") < "4", "test").otherwise("train"),
            "later_listed": isnotnull("listed_on"),
        }
    )
    result = train_and_score_classifier(labelled, feature_cols, "later_listed", folder)
    scored = result.predictions.select(
        "entity_norm", "subset", "later_listed", "probability"
    )
    return TrainingResult(scored, result.quality)
