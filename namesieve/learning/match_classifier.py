"""Train a classifier on analyst verdicts to predict which candidate matches are true matches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    bool_or,
    col,
    greatest,
    isnull,
    least,
    length,
    levenshtein,
    size,
    sort_array,
    to_date,
    try_divide,
    when,
)

from namesieve.functions.names import has_text, tokens
from namesieve.learning.training import TrainingResult, train_and_score_classifier
from namesieve.operators.joins import lookup_join
from namesieve.operators.mentions import normalize_names
from namesieve.operators.tuning import nearest_spellings
from namesieve.runtime import checkpoint, repartition_for_compute
from namesieve.settings import Settings


def _edits() -> Column:
    """Edit distance from ``entity_norm`` to ``norm_name``: the lower of unsorted/sorted tokens."""
    pair = [tokens(col("entity_norm")), tokens(col("norm_name"))]
    variants = (pair, map(sort_array, pair))
    return least(
        *(levenshtein(*(array_join(words, " ") for words in v)) for v in variants)
    )


def _name_similarity_features() -> dict[str, Column]:
    """Return similarity features for ``entity_norm`` and ``norm_name``; 0 means no similarity."""
    name = tokens(col("entity_norm"))
    spelling = tokens(col("norm_name"))
    edits = col("edits")
    max_length = greatest(length("entity_norm"), length("norm_name"))
    overlap = size(array_intersect(name, spelling))
    name_size = size(array_distinct(name))
    spelling_size = size(array_distinct(spelling))
    return {
        "edit_closeness": 1 - edits / max_length,
        **{f"within_{n}_edits": edits <= n for n in range(4)},
        "shared_words": try_divide(overlap, greatest(name_size, spelling_size)),
        "name_is_shortened": (overlap == name_size) & (overlap < spelling_size),
        "name_is_extended": (overlap == spelling_size) & (overlap < name_size),
        "word_counts_differ": name_size != spelling_size,
    }


def build_review_features(
    reviews: DataFrame, dictionary: DataFrame, settings: Settings
) -> tuple[DataFrame, list[str]]:
    """Return reviews with features built only from name, type and party, and the feature names."""
    join_keys = ["entity_norm", "sanction_id"]
    similarities = _name_similarity_features()
    normalized = normalize_names(reviews, "entity_raw", "entity_norm", settings.names)
    pairs = checkpoint(
        repartition_for_compute(normalized.select(*join_keys).distinct(), *join_keys)
    )
    spellings = dictionary.filter(has_text(col("norm_name"))).select(
        col("id").alias("sanction_id"), "norm_name"
    )
    # Take the maximum of each feature across all of the party's spellings.
    lexical_scores = (
        lookup_join(
            pairs.filter(has_text(col("entity_norm"))),
            spellings.distinct(),
            "sanction_id",
        )
        .withColumn("edits", _edits())
        .groupBy(*join_keys)
        .agg(
            *(
                F.max(expr.cast("double")).alias(name)
                for name, expr in similarities.items()
            )
        )
    )
    nearest = nearest_spellings(pairs, dictionary, settings)
    scores = lexical_scores.join(
        nearest.select(*join_keys, (1 - col("distance")).alias("cosine")),
        join_keys,
        "left",
    )
    party_types = dictionary.groupBy(col("id").alias("sanction_id")).agg(
        bool_or(col("schema") == "Person").alias("is_person"),
        bool_or(col("schema") != "Person").alias("is_org"),
    )
    entity_type = col("entity_type")
    types_match = when(entity_type == "person", col("is_person")).when(
        entity_type == "org", col("is_org")
    )
    type_features = {
        "types_agree": types_match.cast("double"),
        "types_clash": (~types_match).cast("double"),
    }
    joined = lookup_join(
        lookup_join(normalized, scores, join_keys, "left"),
        party_types,
        "sanction_id",
        "left",
    )
    feature_cols = ["cosine", *similarities, *type_features]
    filled = joined.withColumns(type_features).fillna(0.0, feature_cols)
    return filled.select(*reviews.columns, *feature_cols), feature_cols


def classify_matches(
    reviews: DataFrame,
    dictionary: DataFrame,
    settings: Settings,
    test_from: date,
    folder: str,
) -> TrainingResult:
    """Train on the labelled reviews opened before ``test_from``, and score every review.

    ``subset`` is ``train``, ``test``, or ``open`` for a review without a verdict.
    """
    subset = (
        when(isnull("is_match"), "open")
        .when(to_date("opened_at") < test_from, "train")
        .otherwise("test")
    )
    features_df, feature_cols = build_review_features(
        reviews.withColumn("subset", subset), dictionary, settings
    )
    result = train_and_score_classifier(features_df, feature_cols, "is_match", folder)
    scored = result.predictions.select("review_id", "subset", "probability")
    return TrainingResult(scored, result.quality)
