"""Standard reports produced by a refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from namesieve.operators.joins import lookup_join, union_all
from namesieve.operators.matching import MATCH_COLUMNS, PARTY_COLUMNS
from namesieve.operators.mentions import coverage_aggregates
from namesieve.operators.ranking import top_per_group, top_rows
from namesieve.runtime import measure
from namesieve.sources.schemas import MATCHES
from namesieve.sources.table import Table

# Article columns included in each sample, in sort key order.
SAMPLE_COLUMNS = ("d", "source_name", "url")

# Column holding the number of source rows that a pre-aggregated row represents.
ROW_COUNT_COLUMN = "_repeats"

_DISTANCE_ORDER = ("distance", "entity_norm", *PARTY_COLUMNS)


def match_totals(hits: DataFrame) -> DataFrame:
    """Aggregate to one row per match, with ``mentions``, ``first_seen`` and ``last_seen``."""
    return hits.groupBy(*MATCHES.names).agg(*coverage_aggregates())


def combined_coverage_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up rows from :func:`match_totals`."""
    return [
        F.sum("mentions").alias("mentions"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def mentions_top(totals: DataFrame, n: int = 200) -> DataFrame:
    """Return the ``n`` parties with the most hits, counting occurrences rather than articles."""
    party_attributes = [F.min(name).alias(name) for name in PARTY_COLUMNS[1:]]
    parties = totals.groupBy("sanction_id").agg(
        *party_attributes, *combined_coverage_aggregates()
    )
    return parties.orderBy(desc("mentions"), "sanction_id").limit(n)


def mentions_daily(hits: DataFrame) -> DataFrame:
    """Count ``hits`` per date, in date order. Dates without hits are omitted."""
    return hits.groupBy("d").agg(count("*").alias("hits")).orderBy("d")


def closest_matches(matches: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` matches with the smallest distance."""
    return matches.select(*MATCH_COLUMNS).orderBy(*_DISTANCE_ORDER).limit(n)


def recent_samples(
    mentions: DataFrame, n: int = 3, keys: Sequence[str] = ("entity_norm",)
) -> DataFrame:
    """Return the ``n`` latest mentions of each name, ranked in ``sample_rank``."""
    latest = top_per_group(
        mentions, keys, [*map(desc, SAMPLE_COLUMNS)], n, "sample_rank"
    )
    return latest.select(*keys, "sample_rank", *SAMPLE_COLUMNS)


def match_context(
    matches: DataFrame, mentions: DataFrame, n: int = 20, num_samples: int = 3
) -> DataFrame:
    """Join the closest matches to their latest articles, with one row per match and article.

    The closest ``n`` matches are deduplicated, and names without mentions are dropped. Stored hits
    can be passed as ``mentions`` to avoid scanning the corpus.
    """
    join_keys = [
        name for name in ("entity_norm", "sanction_id") if name in mentions.columns
    ]
    closest = closest_matches(matches, n).distinct()
    top_matches = measure(top_rows(closest, _DISTANCE_ORDER, n, "match_rank"))
    matched_mentions = lookup_join(
        mentions, top_matches.select(*join_keys), join_keys, "left_semi"
    )
    context = lookup_join(
        recent_samples(matched_mentions, num_samples, join_keys), top_matches, join_keys
    )
    return context.select("match_rank", *MATCH_COLUMNS, "sample_rank", *SAMPLE_COLUMNS)


def nest_samples(context: DataFrame) -> DataFrame:
    """Group :func:`match_context` output into one row per match with a ``sample_articles`` array."""
    sorted_samples = sort_array(collect_list(struct("sample_rank", *SAMPLE_COLUMNS)))
    articles = transform(
        sorted_samples, lambda sample: sample.dropFields("sample_rank")
    )
    return context.groupBy("match_rank", *MATCH_COLUMNS).agg(
        articles.alias("sample_articles")
    )


def sanity_counts(
    hits: DataFrame | Table,
    top_entities: DataFrame | Table,
    daily_hits: DataFrame | Table,
) -> DataFrame:
    """Return row counts to verify a refresh produced output, using stored counts for tables."""
    outputs = {
        "matches_rows": hits,
        "top_entities_rows": top_entities,
        "daily_rows": daily_hits,
    }
    return union_all(
        _row_count(dataset).select(lit(metric).alias("metric"), "val")
        for metric, dataset in outputs.items()
    )


def _row_count(dataset: DataFrame | Table) -> DataFrame:
    if isinstance(dataset, Table):
        return dataset.spark.sql(
            "SELECT bigint(:rows) AS val", args={"rows": dataset.row_count}
        )
    return dataset.agg(count("*").alias("val"))


def count_rows_per_name(**tables: DataFrame) -> DataFrame:
    """Count rows per ``entity_norm`` in each table, with one output column per keyword argument.

    Pre-aggregated totals with a ``ROW_COUNT_COLUMN`` column can replace their source rows.
    """

    def label_rows(label: str, df: DataFrame) -> DataFrame:
        row_count = col(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in df.columns else lit(1)
        return df.select(
            "entity_norm", lit(label).alias("table"), row_count.alias(ROW_COUNT_COLUMN)
        )

    def sum_row_counts(label: str) -> Column:
        return F.sum(
            when(col("table") == label, col(ROW_COUNT_COLUMN)).otherwise(0)
        ).alias(label)

    combined = union_all(label_rows(label, df) for label, df in tables.items())
    return combined.groupBy("entity_norm").agg(*map(sum_row_counts, tables))
