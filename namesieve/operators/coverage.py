"""Media coverage of listed parties: co-occurring names, tone, themes and countries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    split,
    split_part,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from namesieve.functions.names import NameRule
from namesieve.operators.dictionary import listed_names
from namesieve.operators.joins import lookup_join
from namesieve.operators.mentions import NAME_LIST_COLUMNS, extract_normalized_items
from namesieve.operators.pairs import fingerprint_article_sets, find_cooccurring_pairs
from namesieve.operators.ranking import top_per_group
from namesieve.runtime import SizedDataFrame, checkpoint, measure


def find_party_associates(
    mentions: DataFrame, matches: DataFrame | SizedDataFrame, n: int = 10
) -> DataFrame:
    """Return each party's top ``n`` unmatched names by number of shared articles (at least two)."""
    names = mentions.select("gkgrecordid", "entity_norm")
    tagged = lookup_join(
        names, matches.select("entity_norm", "sanction_id"), "entity_norm", "left"
    )
    members = checkpoint(
        tagged.select(
            col("gkgrecordid").alias("article"),
            coalesce("sanction_id", "entity_norm").alias("member"),
            isnotnull("sanction_id").alias("is_party"),
        ).distinct()
    )
    unmatched = members.filter(~col("is_party"))
    # Among names with identical article sets, only the first n can rank in the top n.
    candidates = measure(
        top_per_group(fingerprint_article_sets(unmatched), ["articles"], ["member"], n)
    )
    unmatched = checkpoint(
        lookup_join(unmatched, candidates.select("member"), "member", "left_semi")
    )
    pairs = find_cooccurring_pairs(
        members.filter("is_party"), unmatched
    ).withColumnsRenamed(
        {"left": "sanction_id", "right": "entity_norm", "shared": "shared_articles"}
    )
    order = [desc("shared_articles"), "entity_norm"]
    top_associates = top_per_group(pairs, ["sanction_id"], order, n, "associate_rank")
    article_counts = candidates.frame.select("member", "articles.number").toDF(
        "entity_norm", "name_articles"
    )
    return top_associates.join(article_counts, "entity_norm").select(
        "sanction_id",
        "entity_norm",
        "associate_rank",
        "shared_articles",
        "name_articles",
    )


def party_media_profile(
    corpus: DataFrame, matches: DataFrame | SizedDataFrame, rule: NameRule = NameRule()
) -> DataFrame:
    """Aggregate each party's coverage, tone and top theme. An article row counts once per party."""
    party_articles = checkpoint(_distinct_party_articles(corpus, matches, rule))
    copies, tone = col("copies"), col("avg_tone")
    tone_weight = when(F.abs(tone) < math.inf, copies)
    profiles = party_articles.groupBy("sanction_id").agg(
        F.sum(copies).alias("article_rows"),
        count_distinct("source_name").alias("sources"),
        F.round(F.sum(tone_weight * tone) / F.sum(tone_weight), 9).alias("mean_tone"),
        zeroifnull(F.sum(when(tone < 0, tone_weight))).alias("negative_rows"),
    )
    theme_counts = (
        party_articles.withColumn(
            "top_theme", explode(array_distinct(split("themes", ";")))
        )
        .filter(col("top_theme") != "")
        .groupBy("sanction_id", "top_theme")
        .agg(F.sum(copies).alias("themed_rows"))
    )
    top_themes = top_per_group(
        theme_counts, ["sanction_id"], [desc("themed_rows"), "top_theme"]
    )
    return profiles.join(top_themes.drop("themed_rows"), "sanction_id", "left")


def _distinct_party_articles(
    corpus: DataFrame, matches: DataFrame | SizedDataFrame, rule: NameRule
) -> DataFrame:
    """Return one row per party and distinct article content, with its row count as ``copies``.

    Article rows have no unique key, and a generated one could change when a task is retried. Each
    list position occurs once per row, so the hit count for a position gives the row count.
    """
    name_lists = [coalesce(column, lit("")) for column in NAME_LIST_COLUMNS.values()]
    content_cols = ["gkgrecordid", "lists_hash", "source_name", "avg_tone", "themes"]
    items = extract_normalized_items(
        corpus.withColumn("lists_hash", xxhash64(*name_lists)), rule, content_cols
    )
    hits = lookup_join(
        items, matches.select("entity_norm", "sanction_id"), "entity_norm"
    )
    per_position = hits.groupBy(
        "sanction_id", *content_cols, "entity_type", "item_no"
    ).count()
    return per_position.groupBy("sanction_id", *content_cols).agg(
        F.max("count").alias("copies")
    )


def country_exposure(corpus: DataFrame, hits: DataFrame) -> DataFrame:
    """Count the articles that mention a listed party, for each country in the article locations."""
    locations = corpus.select(
        "gkgrecordid", explode(split("locations", ";")).alias("place")
    )
    country_code = upper(split_part("place", lit("#"), lit(3)))
    countries = locations.select("gkgrecordid", country_code.alias("country_code"))
    countries = checkpoint(countries.filter(col("country_code") != "").distinct())
    article_parties = hits.select("gkgrecordid", "sanction_id").distinct()
    hit_counts = (
        lookup_join(countries, article_parties, "gkgrecordid")
        .groupBy("country_code")
        .agg(
            count_distinct("gkgrecordid").alias("hit_articles"),
            count_distinct("sanction_id").alias("parties"),
        )
    )
    totals = countries.groupBy("country_code").agg(count("*").alias("articles"))
    joined = totals.join(hit_counts, "country_code", "left").fillna(0)
    return joined.withColumn("hit_share", col("hit_articles") / col("articles"))


def find_frequent_unlisted_names(
    name_counts: DataFrame, dictionary: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find heavy hitters: unlisted names with over ``1 / inverse_support`` of unlisted mentions.

    ``name_counts`` holds the ``mentions`` per name, which screening already computes, so the result
    is exact and needs no approximate sketch.
    """
    unlisted = name_counts.join(listed_names(dictionary), "entity_norm", "left_anti")
    total = unlisted.agg(F.sum("mentions")).first()[0] or 0
    return unlisted.filter(col("mentions") * inverse_support > total).select(
        "entity_norm", "mentions", lit(total).cast("long").alias("total_mentions")
    )
