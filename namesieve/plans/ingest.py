"""Ingestion of raw feed lines into typed tables, with a quarantine for rejected lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from namesieve.operators.ranking import top_per_group
from namesieve.runtime import run_concurrently
from namesieve.sources import schemas
from namesieve.sources.feeds import (
    CSV_ENTRY,
    is_accepted,
    parse_news_lines,
    parse_watchlist_lines,
)
from namesieve.sources.schemas import DATE, LONG, TEXT, TIME, columns, enforce_schema
from namesieve.sources.table import Table

FEED_ARTICLES_SCHEMA = columns(
    schemas.NEWS, line_id=LONG, received_at=TIME, file_name=TEXT
)
REJECTED_NEWS_LINES_SCHEMA = columns(schemas.NEWS_FEED_LINES, status=TEXT)
LIST_ENTRIES = columns(CSV_ENTRY, dataset=TEXT, published_on=DATE, line_id=LONG)
REJECTED_LIST_LINES = columns(schemas.WATCHLIST_FEED_LINES, status=TEXT)

# Composite key of a news line, in order of sort precedence. The line with the highest key is an
# article's latest version.
LINE_KEY = ("received_at", "line_id", "file_name")


@dataclass(frozen=True)
class IngestResult:
    accepted: Table
    quarantine: Table


def read_news_quarantine(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected news lines, with file name, raw text and rejection reason."""
    return Table(spark, path, REJECTED_NEWS_LINES_SCHEMA)


def ingest_news(lines: DataFrame, folder: str) -> IngestResult:
    """Append feed lines to a date-partitioned article table, or to the quarantine.

    ``lines`` comes from a table or from ``read_news_files``. Reloading a line is a no-op.
    """
    spark = lines.sparkSession
    parsed = parse_news_lines(
        enforce_schema(lines, schemas.NEWS_FEED_LINES, "news feed")
    )
    articles = Table(
        spark, f"{folder}/articles", FEED_ARTICLES_SCHEMA, partition_by="d"
    )
    quarantine = read_news_quarantine(spark, f"{folder}/quarantine")
    run_concurrently(
        spark,
        lambda: append_new_lines(articles, parsed.filter(is_accepted())),
        lambda: append_new_lines(quarantine, parsed.filter(~is_accepted())),
    )
    return IngestResult(articles, quarantine)


def append_new_lines(table: Table, lines: DataFrame) -> int:
    """Append the news lines that are not already in the table."""
    if table.version:
        # Filter on the time range so Parquet statistics can skip the files of other loads.
        min_ts, max_ts = lines.agg(F.min("received_at"), F.max("received_at")).first()
        bounds = (lit(ts and ts.isoformat()).cast(TIME) for ts in (min_ts, max_ts))
        existing = table.read().filter(col("received_at").between(*bounds))
        lines = lines.join(existing, list(LINE_KEY), "left_anti")
    return table.append(lines)


def latest_lines(articles: DataFrame) -> DataFrame:
    """Return the most recently received version of each record."""
    return top_per_group(articles, ["gkgrecordid"], [*map(desc, LINE_KEY)])


def ingest_watchlists(lines: DataFrame, folder: str) -> IngestResult:
    """Overwrite the table of all watchlist entries and its quarantine table.

    ``lines`` comes from a table or from ``read_watchlist_files``.
    """
    spark = lines.sparkSession
    parsed = parse_watchlist_lines(
        enforce_schema(lines, schemas.WATCHLIST_FEED_LINES, "watchlist feed")
    )
    entries = Table(spark, f"{folder}/entries", LIST_ENTRIES)
    quarantine = Table(spark, f"{folder}/quarantine", REJECTED_LIST_LINES)
    run_concurrently(
        spark,
        lambda: entries.replace(parsed.filter(is_accepted())),
        lambda: quarantine.replace(parsed.filter(~is_accepted())),
    )
    return IngestResult(entries, quarantine)


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest published entry per dataset and party, as a watchlist for screening."""
    latest_first = map(desc, ("published_on", "line_id", *CSV_ENTRY.names[1:]))
    latest = top_per_group(entries, ["dataset", "id"], list(latest_first))
    return latest.select(*schemas.WATCHLIST.names, "published_on")
