"""The stored news corpus: a rolling window of articles, partitioned by date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64

from namesieve.operators.joins import lookup_join, union_all
from namesieve.operators.mentions import corpus_window
from namesieve.plans.ingest import FEED_ARTICLES_SCHEMA, append_new_lines, latest_lines
from namesieve.runtime import checkpoint, measure, run_concurrently
from namesieve.sources.feeds import is_accepted, parse_news_lines
from namesieve.sources.schemas import NEWS, enforce_schema
from namesieve.sources.table import Table


class Corpus:
    """An article table partitioned by date and clustered by URL and source."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, NEWS, partition_by="d", cluster_by=("url", "source_name")
        )

    def replace(self, news: DataFrame, start: date) -> int:
        """Overwrite the whole corpus with the articles dated ``start`` or later."""
        return self.table.replace(
            corpus_window(enforce_schema(news, NEWS, "news"), start)
        )

    def holds(self, news: DataFrame, start: date) -> bool:
        """Check whether :meth:`replace` would store the same articles, without shuffling them."""
        incoming = _fingerprint(
            corpus_window(enforce_schema(news, NEWS, "news"), start)
        )
        return incoming.rows == self.table.row_count and incoming == _fingerprint(
            self.table.read()
        )

    def read(self, start: date, end: date | None = None) -> DataFrame:
        """Read articles from ``start`` to ``end`` inclusive, without listing other partitions."""
        if start is None:
            raise ValueError(
                "a corpus read needs a start date, to avoid scanning it by accident"
            )
        return self.table.read_partitions(
            d for d in self._dates() if start <= d <= (end or d)
        )

    def upsert(self, lines: DataFrame, start: date, quarantine: Table) -> DataFrame:
        """Upsert the latest accepted line of each record, and expire partitions before ``start``.

        Only partitions containing a superseded row are rewritten, all in a single commit.
        Returns each upserted ``gkgrecordid`` with its ``d`` and ``origin``: ``inserted`` or
        ``updated``.
        """
        parsed = parse_news_lines(lines)
        accepted = parsed.filter(is_accepted()).select(*FEED_ARTICLES_SCHEMA.names)
        latest, _ = run_concurrently(
            self.table.spark,
            lambda: measure(
                latest_lines(accepted).select(*NEWS.names), as_table=True
            ).frame,
            lambda: append_new_lines(quarantine, parsed.filter(~is_accepted())),
        )
        ids = measure(latest.select("gkgrecordid"))
        existing = self.table.read().select("gkgrecordid", "d")
        superseded = checkpoint(
            lookup_join(existing, ids, "gkgrecordid", "left_semi").distinct()
        )

        stale_dates = [
            d for (d,) in superseded.select("d").distinct().collect() if d >= start
        ]
        expired_dates = [d for d in self._dates() if d < start]
        rows_to_rewrite = self.table.read_partitions(stale_dates)
        unchanged = lookup_join(rows_to_rewrite, ids, "gkgrecordid", "left_anti")
        self.table.replace_partitions(
            stale_dates + expired_dates,
            unchanged.unionByName(corpus_window(latest, start)),
        )

        updated = superseded.select(
            "gkgrecordid", lit("updated").alias("origin")
        ).distinct()
        upserted = latest.select("gkgrecordid", "d").join(
            updated, "gkgrecordid", "left"
        )
        return upserted.fillna({"origin": "inserted"})

    def read_with_origins(self, upserted: DataFrame) -> DataFrame:
        """Read all articles with the ``origin`` returned by an upsert, defaulting to ``kept``.

        Partitions with no upserted rows skip the join.
        """
        origins = measure(upserted)
        dates = set(self._dates())
        upsert_dates = dates & {
            d for (d,) in origins.frame.select("d").distinct().collect()
        }
        affected, unaffected = map(
            self.table.read_partitions, (upsert_dates, dates - upsert_dates)
        )
        labelled = lookup_join(
            affected, origins.select("gkgrecordid", "origin"), "gkgrecordid", "left"
        )
        return union_all([labelled, unaffected]).fillna({"origin": "kept"})

    def _dates(self) -> list[date]:
        return [date.fromisoformat(partition) for partition in self.table.partitions()]


def _fingerprint(articles: DataFrame) -> Row:
    """Return the number of ``rows`` and an order-independent ``digest`` of their contents."""
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent column.
    digest = xxhash64(*NEWS.names, *map(isnull, NEWS.names)).cast("decimal(38, 0)")
    return articles.agg(count("*").alias("rows"), F.sum(digest).alias("digest")).first()
