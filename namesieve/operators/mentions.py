"""Extract entity mentions from articles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    posexplode,
    split,
    stack,
    substring_index,
)

from namesieve.functions.names import NameRule

# Maps each entity type to the article column that lists its names as ``name,offset;name,offset``.
NAME_LIST_COLUMNS = {"person": "persons", "org": "orgs"}

# Article columns retained on each mention by default.
CITATION_COLUMNS = ("gkgrecordid", "d", "url", "source_name")


def corpus_window(news: DataFrame, start_date: date | Column) -> DataFrame:
    """Keep articles dated ``start_date`` or later, including future dates. Drops null dates."""
    return news.filter(col("d") >= start_date)


def extract_raw_name(item: Column) -> Column:
    """Return the text before a list item's first comma, without trimming it."""
    return substring_index(item, ",", 1)


def is_single_line(name: Column) -> Column:
    """Return false if the name contains a line feed, which is treated as an extraction error."""
    return ~name.contains("\n")


def explode_mentions(
    news: DataFrame,
    keep: Sequence[str] = CITATION_COLUMNS,
    list_cols: Mapping[str, str] = NAME_LIST_COLUMNS,
) -> DataFrame:
    """Explode the name lists into one row per item, in a single scan.

    Each row has the ``keep`` columns, ``entity_type``, ``item_no`` and ``entity_raw``.
    """
    stack_args = [
        arg
        for entity_type, column in list_cols.items()
        for arg in (lit(entity_type), column)
    ]
    return (
        news.select(
            *keep, stack(lit(len(list_cols)), *stack_args).alias("entity_type", "items")
        )
        .select(
            *keep,
            "entity_type",
            posexplode(split("items", ";")).alias("item_no", "item"),
        )
        .select(
            *keep,
            "entity_type",
            "item_no",
            extract_raw_name(col("item")).alias("entity_raw"),
        )
    )


def normalize_names(
    df: DataFrame, input_col: str, output_col: str, rule: NameRule = NameRule()
) -> DataFrame:
    """Add the normalized match key of ``input_col`` as ``output_col``.

    Exploding a single-element array ensures the key is computed once. A plain projection would be
    inlined into every downstream filter and recomputed for each.
    """
    return df.withColumn(output_col, explode(array(rule.key(col(input_col)))))


def filter_names(df: DataFrame, key_col: str, rule: NameRule = NameRule()) -> DataFrame:
    """Keep the rows whose match key in ``key_col`` is specific enough to screen."""
    return df.filter(rule.is_screenable(col(key_col)))


def extract_normalized_items(
    news: DataFrame, rule: NameRule = NameRule(), keep: Sequence[str] = CITATION_COLUMNS
) -> DataFrame:
    """Return all well-formed list items with their ``entity_norm`` key, before name filtering."""
    items = explode_mentions(news, keep).filter(is_single_line(col("entity_raw")))
    return normalize_names(items, "entity_raw", "entity_norm", rule)


def extract_entity_mentions(
    news: DataFrame, rule: NameRule = NameRule(), keep: Sequence[str] = CITATION_COLUMNS
) -> DataFrame:
    """Return one row per occurrence of a screenable name, without shuffling or deduplicating."""
    return filter_names(
        extract_normalized_items(news, rule, keep), "entity_norm", rule
    ).drop("item_no")


def name_totals(mentions: DataFrame) -> DataFrame:
    """Aggregate to one row per name, with ``mentions``, ``first_seen`` and ``last_seen``."""
    return mentions.groupBy("entity_norm").agg(*coverage_aggregates())


def coverage_aggregates() -> list[Column]:
    """Return the count and date range aggregates for a group of mentions or hits."""
    return [
        count("*").alias("mentions"),
        F.min("d").alias("first_seen"),
        F.max("d").alias("last_seen"),
    ]


def lexicon_delta(mentions: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the distinct names in ``mentions`` that are missing from ``lexicon``."""
    names = (
        mentions.select("entity_norm").filter(col("entity_norm").isNotNull()).distinct()
    )
    return names.join(
        lexicon.select("entity_norm").distinct(), "entity_norm", "left_anti"
    )
