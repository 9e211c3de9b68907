"""Stateless screening for ad hoc reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from namesieve.operators import matching, reports
from namesieve.operators.dictionary import build_name_dictionary
from namesieve.operators.mentions import (
    corpus_window,
    extract_entity_mentions,
    name_totals,
)
from namesieve.operators.neighbours import ANY_DISTANCE
from namesieve.plans.views import ScreeningRelations
from namesieve.runtime import (
    SizedDataFrame,
    checkpoint,
    measure,
    repartition_for_compute,
    run_concurrently,
)
from namesieve.settings import Settings


class Screening:
    """The pipeline from news and a watchlist to hits, with each stage computed lazily and once.

    The news is scanned once to aggregate mentions by name. Reports that only need those aggregates
    use :attr:`matches`; :meth:`hits` scans the news a second time.
    """

    def __init__(self, news: DataFrame, watchlist: DataFrame, settings: Settings):
        self.settings = settings
        self.corpus = corpus_window(news, settings.window_start)
        self.mentions = extract_entity_mentions(self.corpus, settings.names)
        self.dictionary = build_name_dictionary(watchlist, settings.names)

    @cached_property
    def _sides(self) -> tuple[DataFrame, matching.Matcher]:
        names, matcher = run_concurrently(
            self.corpus.sparkSession,
            lambda: checkpoint(
                repartition_for_compute(name_totals(self.mentions), "entity_norm")
            ),
            lambda: matching.Matcher(self.dictionary, self.settings),
        )
        return names, matcher

    def exact_matches(self) -> DataFrame:
        names = self.mentions.select("entity_norm").distinct()
        return matching.match_exact(names, self.dictionary)

    def neighbours(self) -> DataFrame:
        """Return each name's nearest dictionary rows, without applying the distance cutoff."""
        names, matcher = self._sides
        return matcher.neighbours(names.select("entity_norm"), ANY_DISTANCE)

    def vector_matches(self) -> DataFrame:
        names, matcher = self._sides
        return matcher.vector_matches(names.select("entity_norm"))

    @cached_property
    def matches(self) -> SizedDataFrame:
        """The resolved matches with their names' ``mentions``, ``first_seen`` and ``last_seen``."""
        names, matcher = self._sides
        return measure(matcher.matches(names))

    def hits(self, keep: Sequence[str] | None = None) -> DataFrame:
        """Return one row per mention and matched party. ``keep`` limits the mention columns."""
        mentions = (
            self.mentions
            if keep is None
            else self.mentions.select(*keep, "entity_norm")
        )
        return matching.article_hits(mentions, self.matches)

    def relations(self) -> ScreeningRelations:
        hits = self.hits()
        return ScreeningRelations(
            mentions=self.mentions,
            dictionary=self.dictionary,
            vector_matches=self.vector_matches(),
            exact_matches=self.exact_matches(),
            hits=hits,
            leaderboard=reports.mentions_top(self.matches.frame),
            daily=reports.mentions_daily(hits),
        )
