"""Audits of the standard screening: false negatives, false positives and input data quality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    exists,
    lit,
    posexplode,
    size,
    split,
    substring,
    when,
)

from namesieve.functions.dates import parse_compact_date
from namesieve.functions.names import NameRule, has_text, tokens
from namesieve.operators.dictionary import (
    listed_names,
    get_listed_parties,
    build_name_dictionary,
)
from namesieve.operators.joins import lookup_join
from namesieve.operators.mentions import (
    NAME_LIST_COLUMNS,
    extract_entity_mentions,
    explode_mentions,
    filter_names,
    is_single_line,
    extract_normalized_items,
    normalize_names,
    extract_raw_name,
)
from namesieve.runtime import measure


def text_mentions(
    corpus: DataFrame, dictionary: DataFrame, rule: NameRule = NameRule()
) -> DataFrame:
    """Find listed names in article text and flag those that are also in the article's name lists."""
    names = measure(filter_names(listed_names(dictionary), "entity_norm", rule))
    text_ngrams = _find_candidate_ngrams(corpus, names.frame, rule)
    list_mentions = extract_entity_mentions(corpus, rule).select(
        "gkgrecordid", "entity_norm"
    )
    candidates = text_ngrams.withColumn("listed", lit(False)).union(
        list_mentions.withColumn("listed", lit(True))
    )
    matched = (
        lookup_join(candidates, names, "entity_norm", "left_semi")
        .groupBy("gkgrecordid", "entity_norm")
        .agg(
            count_if(~col("listed")).alias("occurrences"),
            bool_or("listed").alias("in_lists"),
        )
        .filter(col("occurrences") > 0)
    )
    return lookup_join(matched, get_listed_parties(dictionary), "entity_norm").select(
        "gkgrecordid",
        col("entity_norm").alias("norm_name"),
        "sanction_id",
        "occurrences",
        "in_lists",
    )


def _find_candidate_ngrams(
    corpus: DataFrame, names: DataFrame, rule: NameRule
) -> DataFrame:
    """Return the word n-grams that share their first token and token count with some name."""
    name_tokens = tokens(col("entity_norm"))
    prefixes = measure(
        names.select(
            name_tokens[0].alias("word"), size(name_tokens).alias("length")
        ).distinct()
    )
    max_length = prefixes.frame.agg(F.max("length")).first()[0] or 0
    tokenized = corpus.select(
        "gkgrecordid", tokens(rule.key(col("text_stub"))).alias("words")
    )
    windows = tokenized.select("*", posexplode("words").alias("at", "word")).select(
        "gkgrecordid",
        "word",
        F.slice("words", col("at") + 1, max_length).alias("ahead"),
    )
    ngrams = lookup_join(windows, prefixes, "word").filter(
        size("ahead") >= col("length")
    )
    return ngrams.select(
        "gkgrecordid",
        array_join(F.slice("ahead", 1, "length"), " ").alias("entity_norm"),
    )


def match_unicode(corpus: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find exact matches on a key that folds accents and preserves non-Latin letters."""
    rule = NameRule(keep_scripts=True)
    items = normalize_names(explode_mentions(corpus), "entity_raw", "entity_norm", rule)
    matched = _count_listed_items(items, build_name_dictionary(watchlist, rule))
    return matched.withColumnRenamed("entity_norm", "unicode_key")


def find_filtered_out_matches(
    corpus: DataFrame, dictionary: DataFrame, rule: NameRule = NameRule()
) -> DataFrame:
    """Return listed names that appear in the news but fail the name filter, with the ``reason``."""
    key = col("entity_norm")
    dropped = extract_normalized_items(corpus, rule).filter(~rule.is_screenable(key))
    reason = when(key.contains(" "), "short_token").otherwise("one_token")
    return _count_listed_items(dropped, dictionary).select(
        key, "sanction_id", reason.alias("reason"), "mentions", "articles"
    )


def _count_listed_items(items: DataFrame, dictionary: DataFrame) -> DataFrame:
    parties = measure(
        get_listed_parties(dictionary).filter(has_text(col("entity_norm")))
    )
    counts = (
        lookup_join(items, parties.select("entity_norm"), "entity_norm", "left_semi")
        .groupBy("entity_norm")
        .agg(
            count("*").alias("mentions"),
            count_distinct("gkgrecordid").alias("articles"),
        )
    )
    return parties.frame.join(counts, "entity_norm")


def find_type_conflicts(hits: DataFrame) -> DataFrame:
    """Find matches that pair a person with a firm or vessel, or an organisation with a person."""
    is_conflict = (col("entity_type") == "person") != (col("schema") == "Person")
    return (
        hits.groupBy("entity_norm", "sanction_id", "schema", "match_type")
        .agg(count_if(is_conflict).alias("conflicting_hits"), count("*").alias("hits"))
        .filter(col("conflicting_hits") > 0)
    )


def feed_quality(
    news: DataFrame, run_date: date, rule: NameRule = NameRule(), late_days: int = 2
) -> DataFrame:
    """Count duplicate, undated, future-dated, late and nameless records per publisher."""

    def has_screenable_name(item: Column) -> Column:
        name = extract_raw_name(item)
        return is_single_line(name) & exists(array(rule.key(name)), rule.is_screenable)

    items = split(concat_ws(";", *NAME_LIST_COLUMNS.values()), ";")
    # A record id starts with its delivery timestamp.
    delay_days = datediff(parse_compact_date(substring("gkgrecordid", 1, 8)), "d")
    quality_flags = {
        "undated": col("d").isNull(),
        "future_dated": col("d") > run_date,
        "late_rows": delay_days >= late_days,
        "nameless": ~exists(items, has_screenable_name),
    }
    return (
        news.withColumns(quality_flags)
        .groupBy("source_name")
        .agg(
            count("*").alias("row_count"),
            (count("*") - count_distinct("gkgrecordid")).alias("repeated_ids"),
            *(count_if(flag).alias(flag) for flag in quality_flags),
        )
    )
