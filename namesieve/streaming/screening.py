"""Streaming jobs that screen incoming articles against a watchlist."""

from __future__ import annotations

import logging
from abc import abstractmethod
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_sub,
    floor,
    lit,
    localtimestamp,
    to_date,
    unix_date,
)

from namesieve.functions.scores import is_exact
from namesieve.operators import matching, trends
from namesieve.operators.dictionary import watchlist_fingerprint, build_name_dictionary
from namesieve.operators.joins import lookup_join
from namesieve.operators.mentions import (
    CITATION_COLUMNS,
    corpus_window,
    extract_entity_mentions,
    lexicon_delta,
)
from namesieve.plans.lexicon import Lexicon, NameVectors
from namesieve.runtime import SizedDataFrame, measure
from namesieve.settings import Settings
from namesieve.sources import schemas
from namesieve.sources.schemas import DATE, DOUBLE, LONG, TEXT, TIME, columns
from namesieve.sources.table import Table
from namesieve.streaming.job import (
    StreamJob,
    UpsertTable,
    append_idempotent,
    is_batch_committed,
    hash_bucket,
)

log = logging.getLogger(__name__)

DAILY_TOTALS = columns(
    d=DATE, sanction_id=TEXT, hits=LONG, exact_hits=LONG, risk_score=DOUBLE
)
BURSTS = columns(
    sanction_id=TEXT, first_at=TIME, last_at=TIME, hits=LONG, risk_score=DOUBLE
)


class _ArticleStreamJob(StreamJob):
    """Base class for jobs that process the entity mentions in an article stream.

    If ``follows_clock`` is set, each batch computes its lookback window from the current UTC date.
    """

    article_columns: tuple[str, ...] = ()
    follows_clock = False

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        super().__init__(spark, folder)
        self.settings = settings

    @property
    def run_date(self) -> date:
        return (
            datetime.now(UTC).date() if self.follows_clock else self.settings.run_date
        )

    def prepare(self, articles: DataFrame) -> DataFrame:
        window_start = self.settings.window_start
        if self.follows_clock:
            today = to_date(convert_timezone(None, lit("UTC"), localtimestamp()))
            window_start = date_sub(today, self.settings.window_days)
        recent_articles = corpus_window(articles, window_start)
        return extract_entity_mentions(
            recent_articles, self.settings.names, self.article_columns
        )


class LexiconStream(_ArticleStreamJob):
    """Appends each new name to the lexicon and embeds it once.

    Names that fail to embed are recorded in ``failed`` and retried with every batch.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        super().__init__(spark, folder, settings)
        self.lexicon = Lexicon(spark, f"{folder}/lexicon")
        self.vectors = NameVectors(spark, f"{folder}/name_vectors", settings.model)
        self.failed = Table(spark, f"{folder}/failed_names", schemas.LEXICON)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._learn_names(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.vectors.table.read()

    def _learn_names(self, mentions: DataFrame, batch_id: int) -> SizedDataFrame:
        """Embed and store new names, retry failed ones and return the batch's distinct names."""
        names = measure(mentions.select("entity_norm").distinct())
        # Filter the lexicon to this batch's names to avoid shuffling it on every batch.
        known = lookup_join(
            self.lexicon.table.read(), names, "entity_norm", "left_semi"
        )
        pending = new = measure(lexicon_delta(names.frame, known))
        if not self.failed.is_empty:
            pending = measure(new.frame.union(self.failed.read()).distinct())
        if pending.rows:
            vectors = self.vectors.run_once(pending.frame, batch_id + 1)
            self._take_in(new, pending, vectors, batch_id)
            self._note_failures(
                measure(lexicon_delta(pending.frame, vectors)), batch_id
            )
        if new.rows:
            # Write the lexicon last, so a name only counts as seen once its other writes succeed.
            self.lexicon.append(new.frame, self.run_date)
        return names

    def _take_in(
        self,
        new: SizedDataFrame,
        pending: SizedDataFrame,
        vectors: DataFrame,
        batch_id: int,
    ) -> None:
        """Hook to write data derived from the ``vectors`` of ``pending`` (new or retried) names."""

    def _note_failures(self, failed: SizedDataFrame, batch_id: int) -> None:
        if failed.rows:
            log.warning(
                "the model failed on %d names; see %s", failed.rows, self.failed.path
            )
        if (failed.rows or not self.failed.is_empty) and not is_batch_committed(
            self.failed, batch_id
        ):
            self.failed.replace(failed.frame, batch=batch_id)


class _ScreeningStream(LexiconStream):
    """Finds watchlist hits in incoming articles. Only unseen names are embedded and matched.

    Mentions of a name with no embedding are buffered in ``held``, and their vector hits are emitted
    once it is embedded. If the job restarts with a different watchlist, known names are rematched
    using their stored vectors. Previously written hit output is left unchanged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, watchlist: DataFrame, settings: Settings
    ):
        super().__init__(spark, folder, settings)
        self.matches = Table(spark, f"{folder}/matches", schemas.MATCHES)
        self.held = Table(
            spark, f"{folder}/held_mentions", schemas.mentions(self.article_columns)
        )
        dictionary = build_name_dictionary(watchlist, settings.names)
        self._matcher = matching.Matcher(dictionary, settings)
        self._basis = f"{watchlist_fingerprint(watchlist)}/{settings.neighbours}/{settings.max_distance}"
        if self.matches.properties.get("basis", self._basis) != self._basis:
            self._rematch_known_names()

    @abstractmethod
    def store(self, hits: DataFrame, batch_id: int) -> None:
        """Write a batch's hits to the job's output, unless the batch is already committed."""

    def _rematch_known_names(self) -> None:
        names = self.lexicon.names()
        embedded_names = lexicon_delta(names, self.failed.read())
        vectors = self.vectors.table.read().join(
            embedded_names, "entity_norm", "left_semi"
        )
        # Reset the batch ID so an unfinished batch, whose names aren't known yet, can add matches.
        self.matches.replace(
            self._matcher.matches(names, vectors), basis=self._basis, batch=-1
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        names = self._learn_names(batch_df, batch_id)
        matches = self.matches.read()
        buffered = self.held.read()
        hits = matching.article_hits(
            batch_df, lookup_join(matches, names, "entity_norm", "left_semi")
        )
        if not self.held.is_empty:
            hits = hits.unionByName(
                matching.article_hits(buffered, matches.filter(~is_exact()))
            )
        self.store(hits, batch_id)
        if not (self.held.is_empty and self.failed.is_empty) and not is_batch_committed(
            self.held, batch_id
        ):
            mentions = buffered.unionByName(batch_df)
            pending_mentions = lookup_join(
                mentions, self.failed.read(), "entity_norm", "left_semi"
            )
            self.held.replace(pending_mentions, batch=batch_id)

    def _take_in(
        self,
        new: SizedDataFrame,
        pending: SizedDataFrame,
        vectors: DataFrame,
        batch_id: int,
    ) -> None:
        vectors = lookup_join(vectors, pending, "entity_norm", "left_semi")
        matches = self._matcher.matches(pending.frame, vectors)
        if pending.rows > new.rows:
            # Exact matches for retried names were already written when they were first seen.
            new_flags = new.select("entity_norm", lit(True).alias("is_new"))
            matches = lookup_join(matches, new_flags, "entity_norm", "left")
            matches = matches.filter(col("is_new") | ~is_exact())
        append_idempotent(self.matches, matches, batch_id, basis=self._basis)


class HitStream(_ScreeningStream):
    """Appends each hit from incoming articles exactly once."""

    article_columns = CITATION_COLUMNS

    @cached_property
    def hits(self) -> Table:
        return Table(self.spark, f"{self.folder}/hits", schemas.HITS)

    def store(self, hits: DataFrame, batch_id: int) -> None:
        append_idempotent(self.hits, hits, batch_id)

    def result(self) -> DataFrame:
        return self.hits.read()


class _HitSummaryStream(_ScreeningStream):
    """Upserts a summary of each batch's hits without storing the individual hits."""

    summaries: UpsertTable

    @abstractmethod
    def summarise(self, hits: DataFrame) -> DataFrame:
        """Aggregate a batch's hits into summary rows."""

    @abstractmethod
    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge existing and new summary rows."""

    def store(self, hits: DataFrame, batch_id: int) -> None:
        self.summaries.upsert(self.summarise(hits), self.merge, batch_id)

    def result(self) -> DataFrame:
        return self.summaries.read()


class DailyHitStream(_HitSummaryStream):
    """Maintains hit and risk totals per date and party. Late articles update their event date."""

    article_columns = ("d",)

    @cached_property
    def summaries(self) -> UpsertTable:
        week_bucket = floor(unix_date("d") / 7)
        return UpsertTable(
            self.spark, f"{self.folder}/daily_totals", DAILY_TOTALS, week_bucket
        )

    def summarise(self, hits: DataFrame) -> DataFrame:
        return trends.daily_party_hits(hits)

    def merge(self, summaries: DataFrame) -> DataFrame:
        return trends.merge_daily_party_hits(summaries)


class BurstStream(_HitSummaryStream):
    """Maintains each party's bursts of news coverage. A late article may merge two bursts."""

    article_columns = ("dt",)

    @cached_property
    def summaries(self) -> UpsertTable:
        party_bucket = hash_bucket(col("sanction_id"), 32)
        return UpsertTable(self.spark, f"{self.folder}/bursts", BURSTS, party_bucket)

    def summarise(self, hits: DataFrame) -> DataFrame:
        return trends.daily_burst_spans(hits)

    def merge(self, summaries: DataFrame) -> DataFrame:
        return trends.merge_bursts(summaries)
