"""Tests for held-out model accuracy, sketch accuracy and train/test leakage."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, to_date

from namesieve.learning.listing_risk import predict_listings
from namesieve.learning.match_classifier import classify_matches, build_review_features
from namesieve.learning.name_tagger import (
    extract_candidate_spans,
    train_and_tag,
    tag_names,
)
from namesieve.operators import trends
from namesieve.operators.changes import find_new_listings
from namesieve.operators.dictionary import build_name_dictionary
from namesieve.operators.mentions import extract_entity_mentions
from namesieve.queries import predictions, press
from namesieve.queries.common import load_dictionary
from namesieve.sources.inputs import load
from tests import odd_tables
from tests.support import (
    RUN_DATE,
    SETTINGS,
    article,
    to_multiset,
    frame,
    news,
    run_sql,
    watchlist,
)

SEPTEMBER = date(2025, 9, 1)


def area_under_roc(scores_and_labels):
    positive = np.array([score for score, label in scores_and_labels if label])[:, None]
    negative = np.array([score for score, label in scores_and_labels if not label])
    return ((positive > negative) + (positive == negative) / 2).mean()


def get_probabilities(rows):
    return {row[0]: row.probability for row in rows}


def test_match_classifier_generalises_without_label_leakage(spark, data_root, folder):
    data_dir = f"{data_root}/sf0.01"
    reviews_df = load(spark, data_dir, "match_reviews")
    labels = dict(reviews_df.select("review_id", "is_match").collect())
    rows = predictions.match_classifier(spark, data_dir).collect()
    held_out = [row for row in rows if row.subset == "test"]
    auc = area_under_roc([(row.probability, labels[row.review_id]) for row in held_out])
    assert len(rows) == len(labels) and auc >= 0.84

    is_held_out = to_date("opened_at") >= SEPTEMBER
    flipped_df = reviews_df.withColumn("is_match", col("is_match") != is_held_out)
    dictionary = load_dictionary(spark, data_dir, SETTINGS)
    result = classify_matches(flipped_df, dictionary, SETTINGS, SEPTEMBER, folder)
    assert get_probabilities(result.predictions.collect()) == pytest.approx(
        get_probabilities(rows)
    )
    assert result.quality["area_under_roc"] == pytest.approx(1 - auc)


def test_review_features_use_all_party_aliases(spark):
    # The last alias has the largest trigram distance, but is the only one that the name extends.
    aliases = "Marko Antonn Velten;Markko Anton Velten"
    entries = [("three", None, "Marko Anton Veltenn", aliases)]
    entries.append(("four", None, "Marko Anton Veltenn", f"{aliases};Velten"))
    schema = "entity_raw string, entity_type string, sanction_id string"
    reviews_df = frame(
        spark, schema, [("Marko Anton Velten", None, party) for party, *_ in entries]
    )
    features_df, _ = build_review_features(
        reviews_df, build_name_dictionary(watchlist(spark, *entries)), SETTINGS
    )
    actual = to_multiset(
        features_df, "sanction_id", "name_is_extended", "edit_closeness"
    )
    assert actual == to_multiset([("three", 0.0, 18 / 19), ("four", 1.0, 18 / 19)])


def test_listing_model_generalises_without_label_leakage(spark, data_root, folder):
    data_dir = f"{data_root}/sf0.1"
    rows = predictions.listing_risk_model(spark, data_dir).collect()
    held_out = [row for row in rows if row.subset == "test"]
    assert (
        area_under_roc([(row.probability, row.later_listed) for row in held_out])
        >= 0.68
    )

    dictionary = load_dictionary(spark, data_dir, SETTINGS)
    listings_df = find_new_listings(
        load(spark, data_dir, "watchlist_changes"), dictionary
    )
    pre_cutoff_df = load(spark, data_dir, "news_articles").filter("d < '2025-08-01'")
    without_test_labels = predict_listings(
        pre_cutoff_df, dictionary, listings_df.filter("md5(entity_norm) >= '4'"), folder
    )
    assert get_probabilities(
        without_test_labels.predictions.collect()
    ) == pytest.approx(get_probabilities(rows))


@pytest.mark.parametrize(
    "query", [predictions.match_classifier, predictions.listing_risk_model]
)
def test_edge_case_rows_get_valid_probabilities(spark, odd_dir, query):
    rows = query(spark, odd_dir).collect()
    assert len(get_probabilities(rows)) == len(rows) > 0
    assert all(0 <= row.probability <= 1 for row in rows)


def test_candidate_spans_cover_the_whole_text(spark):
    suffix = "It needs Sean O'Keefe's and Anna-Lena  Dörsch\x1f's nod, Depot 2040"
    text = "Plain words. " * 3000 + suffix
    spans_df = extract_candidate_spans(
        frame(spark, "text_stub string", [(text,), ("",), (None,)])
    )
    assert to_multiset(spans_df, "entity_norm") == to_multiset(
        zip(["sean okeefe", "annalena drsch", "depot 2040"])
    )


def test_tagger_finds_names_in_unseen_text(spark, data_root, folder):
    articles_df = load(spark, f"{data_root}/sf0.01", "news_articles")
    held_out_df = articles_df.filter(col("d") >= SEPTEMBER)
    result = train_and_tag(
        articles_df.filter(col("d") < SEPTEMBER), held_out_df, folder
    )

    ground_truth = defaultdict(set)
    for row in extract_entity_mentions(
        held_out_df, keep=("gkgrecordid", "text_stub")
    ).collect():
        if row.entity_raw.strip() in (row.text_stub or ""):
            ground_truth[row.gkgrecordid, row.entity_norm].add(row.entity_type)
    tags = result.predictions.collect()
    true_positives = [tag for tag in tags if tag[:2] in ground_truth]
    assert result.quality["f1"] == pytest.approx(
        2 * len(true_positives) / (len(tags) + len(ground_truth))
    )
    assert result.quality["f1"] >= 0.9
    assert sum(
        tag.entity_type in ground_truth[tag[:2]] for tag in true_positives
    ) >= 0.9 * len(true_positives)

    unlabelled_df = held_out_df.select("gkgrecordid", "text_stub")
    assert to_multiset(
        tag_names(PipelineModel.load(f"{folder}/model"), unlabelled_df)
    ) == to_multiset(tags)


def test_tagger_query_trains_on_august_and_tags_september(spark, tmp_path):
    stub = {"text_stub": "Marko Velten spoke."}
    articles = [
        article("august", "2025-08-31", "Marko Velten", **stub),
        article("september", "2025-09-01", orgs="Marko Velten", **stub),
        article("undated", None, **stub),
    ]
    tags_df = predictions.name_tagger(
        spark, odd_tables.write(tmp_path, {"news_articles": articles})
    )
    assert to_multiset(tags_df) == {("september", "marko velten", "person"): 1}


@pytest.mark.parametrize(("persons", "found"), [(None, 0), ("Marko Velten", 1)])
def test_tagger_handles_single_class_training_data(spark, folder, persons, found):
    articles_df = news(
        spark, article("a", persons=persons, text_stub="Marko Velten spoke.")
    )
    assert train_and_tag(articles_df, articles_df, folder).predictions.count() == found


def test_reach_sketches_are_compact_and_accurate(spark):
    hits_df = spark.range(300_000).selectExpr(
        "'W1' AS sanction_id",
        "date_sub(DATE '2025-09-30', int(id % 40)) AS d",
        "string(id % 120000) AS url",
        "string(id % 1000) AS source_name",
    )
    sketches_df = trends.daily_reach(hits_df)
    assert sketches_df.agg(F.max(length("urls"))).first()[0] < 5000
    for row in trends.party_reach(sketches_df, RUN_DATE).collect():
        fraction = min(row.window_days + 1, 40) / 40
        assert row.hits == 300_000 * fraction
        assert (row.urls, row.sources) == pytest.approx(
            (120_000 * fraction, 1000 * fraction), rel=0.1
        )


def test_reach_counts_empty_but_not_null_values(spark, odd_dir):
    hits_by_window = defaultdict(list)
    for _, d, url, source, *_, party in (
        row[:8] for row in run_sql(odd_dir, "article_hits")[1]
    ):
        for days in (7, 30, 90):
            if (RUN_DATE - d).days <= days:
                hits_by_window[party, days].append((url, source))
    assert to_multiset(press.party_reach_approx(spark, odd_dir)) == to_multiset(
        (*key, len(hits), *(len(set(values) - {None}) for values in zip(*hits)))
        for key, hits in hits_by_window.items()
    )
