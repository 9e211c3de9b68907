"""Streaming jobs that update the article table and name dictionary from their feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from namesieve.functions.names import NameRule
from namesieve.operators.changes import is_removal, latest_changes
from namesieve.operators.dictionary import build_name_dictionary
from namesieve.operators.joins import lookup_join
from namesieve.plans.ingest import (
    FEED_ARTICLES_SCHEMA,
    latest_lines,
    read_news_quarantine,
)
from namesieve.runtime import measure, run_concurrently
from namesieve.sources.feeds import is_accepted, parse_news_lines
from namesieve.sources.schemas import DICTIONARY, WATCHLIST_CHANGES
from namesieve.streaming.job import (
    StreamJob,
    UpsertTable,
    append_idempotent,
    hash_bucket,
)


class ArticleFeedStream(StreamJob):
    """Upserts the latest version of each article from the feed and quarantines rejected lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # Record IDs are prefixed with their delivery date, so the new articles in a batch share a
        # bucket.
        date_bucket = hash_bucket(substring("gkgrecordid", 1, 8), 4096)
        self.articles = UpsertTable(
            spark, f"{folder}/articles", FEED_ARTICLES_SCHEMA, date_bucket
        )
        self.quarantine = read_news_quarantine(spark, f"{folder}/quarantine")

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_news_lines(lines)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = batch_df.filter(is_accepted()).select(*FEED_ARTICLES_SCHEMA.names)
        run_concurrently(
            self.spark,
            lambda: append_idempotent(
                self.quarantine, batch_df.filter(~is_accepted()), batch_id
            ),
            lambda: self.articles.upsert(accepted_df, latest_lines, batch_id),
        )

    def result(self) -> DataFrame:
        return self.articles.read().drop("file_name")


class DictionaryStream(StreamJob):
    """Applies incoming watchlist changes to a name dictionary initialised from ``watchlist``.

    A second table stores each party's latest change, including tombstones, so a late-arriving
    change cannot restore a deleted party.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watchlist: DataFrame,
        rule: NameRule = NameRule(),
    ):
        super().__init__(spark, folder)
        self._rule = rule
        party_bucket = hash_bucket(col("id"), 16)
        self.edits = UpsertTable(
            spark, f"{folder}/latest_edits", WATCHLIST_CHANGES, party_bucket
        )
        self.spellings = UpsertTable(
            spark, f"{folder}/dictionary", DICTIONARY, party_bucket
        )
        if not self.spellings.table.version:
            self.spellings.fill(build_name_dictionary(watchlist, rule))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.edits.upsert(latest_changes(batch_df), latest_changes, batch_id)
        self.spellings.update(
            batch_df.select("id").distinct(), self._spell_out_again, batch_id
        )

    def result(self) -> DataFrame:
        return self.spellings.read()

    def _spell_out_again(
        self, dictionary_df: DataFrame, party_ids_df: DataFrame
    ) -> DataFrame:
        changed_ids = measure(party_ids_df)
        upserts_df = lookup_join(
            self.edits.read().filter(~is_removal()), changed_ids, "id", "left_semi"
        )
        unchanged_df = lookup_join(dictionary_df, changed_ids, "id", "left_anti")
        return unchanged_df.unionByName(build_name_dictionary(upserts_df, self._rule))
