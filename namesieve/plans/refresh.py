"""The scheduled refresh: from news and a watchlist to stored state, hits and reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from namesieve.functions.names import has_text
from namesieve.operators import embedding, matching, reports
from namesieve.operators.changes import diff_matches
from namesieve.operators.dictionary import watchlist_fingerprint, build_name_dictionary
from namesieve.operators.index import knn_ivf
from namesieve.operators.mentions import extract_entity_mentions
from namesieve.operators.tuning import BAND_EDGES, distance_histogram
from namesieve.plans.corpus import Corpus
from namesieve.plans.lexicon import EmbeddingReport, Lexicon, NameVectors
from namesieve.plans.vector_stores import StoredIndex
from namesieve.plans.views import ScreeningRelations, publish_in_catalog
from namesieve.plans.watchlist import StoredWatchlist
from namesieve.runtime import measure, run_concurrently
from namesieve.settings import Settings
from namesieve.sources import schemas
from namesieve.sources.inputs import Source, news_scan, watchlist_scan
from namesieve.sources.table import Table
from namesieve.vectors.block_search import Ranking


class QuotaExhaustedError(RuntimeError):
    """A refresh exhausted its quota of embedding runs. Progress is saved; rerun it to resume."""

    def __init__(self, report: EmbeddingReport):
        super().__init__(f"{report.backlog} names are still waiting to be embedded")
        self.report = report


class NoCompletedRefreshError(FileNotFoundError):
    """The folder contains no published results from a completed refresh."""


class ScreeningStore:
    """The screening tables under one folder, and the steps that update them.

    Every step is idempotent and reads the stored output of earlier steps. A table records its
    ``basis``, a fingerprint of its inputs and settings, and is only rebuilt when that changes.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.corpus = Corpus(spark, f"{folder}/corpus")
        self.lexicon = Lexicon(spark, f"{folder}/lexicon")
        self.name_vectors = NameVectors(spark, f"{folder}/name_vectors", settings.model)
        self.watchlist = StoredWatchlist(spark, f"{folder}/watchlist")
        self.dictionary = Table(spark, f"{folder}/dictionary", schemas.DICTIONARY)
        self.watchlist_vectors = Table(spark, f"{folder}/watchlist_vectors")
        self.index = StoredIndex(spark, f"{folder}/index")
        self.neighbours = Table(spark, f"{folder}/neighbours")
        self.exact = Table(spark, f"{folder}/exact_matches")
        self.close = Table(spark, f"{folder}/vector_matches")
        self.matches = Table(spark, f"{folder}/matches", schemas.MATCHES)
        self.hits = Table(spark, f"{folder}/hits", schemas.HITS)
        self.totals = Table(spark, f"{folder}/totals")
        self.leaderboard = Table(spark, f"{folder}/leaderboard")
        self.daily = Table(spark, f"{folder}/daily")
        self.histogram = Table(spark, f"{folder}/histogram")
        self.preview = Table(spark, f"{folder}/preview")
        self.counts = Table(spark, f"{folder}/counts")

    @property
    def namespace(self) -> str | None:
        """The namespace where the catalog views were last published, if any."""
        return self.counts.properties.get("namespace")

    def mentions(self) -> DataFrame:
        return extract_entity_mentions(
            self.corpus.read(self.settings.window_start), self.settings.names
        )

    @property
    def _mention_basis(self) -> str:
        return f"{self.corpus.table.version}/{self.settings.window_start}/{self.settings.names}"

    def exact_matches(self) -> DataFrame:
        if not _is_stale(self.exact, self._match_basis):
            return self.exact.read()
        return matching.match_exact(self.lexicon.names(), self.dictionary.read())

    def vector_matches(self) -> DataFrame:
        if not _is_stale(self.close, self._match_basis):
            return self.close.read()
        return matching.filter_vector_matches(
            self.neighbours.read(), self.settings.max_distance
        )

    @property
    def _match_basis(self) -> str:
        # The lexicon is append-only, so use its row count. Its version changes even when the
        # ingested news adds no names.
        input_state = f"{self.lexicon.table.row_count}/{self.dictionary.version}"
        return f"{input_state}/{self.neighbours.version}/{self.settings.max_distance}"

    def relations(self) -> ScreeningRelations:
        return ScreeningRelations(
            mentions=self.mentions(),
            dictionary=self.dictionary.read(),
            vector_matches=self.vector_matches(),
            exact_matches=self.exact_matches(),
            hits=self.hits.read(),
            leaderboard=self.leaderboard.read(),
            daily=self.daily.read(),
        )

    def take_news(self, news: DataFrame) -> None:
        """Overwrite the corpus with the current window and ingest its names.

        If the window was already ingested and is unchanged, only embed any remaining names.
        """
        start = self.settings.window_start
        if _is_stale(self.lexicon.table, self._mention_basis) or not self.corpus.holds(
            news, start
        ):
            self.corpus.replace(news, start)
            self.take_names(self.mentions(), self._mention_basis)
        else:
            self._embed_names(since=self._embedded_version())

    def take_names(self, mentions: DataFrame, basis: str | None = None) -> None:
        """Add new names to the lexicon and embed those that lack a vector."""
        embedded_version = self._embedded_version()
        self.lexicon.grow(mentions, self.settings.run_date, basis=basis)
        self._embed_names(since=embedded_version)

    def _embedded_version(self) -> int | None:
        """Return the lexicon version if every name has a vector, otherwise None."""
        # Only lexicon names are embedded, once each, so equal row counts mean none is missing.
        lexicon_table = self.lexicon.table
        return (
            lexicon_table.version
            if lexicon_table.row_count == self.name_vectors.table.row_count
            else None
        )

    def _embed_names(self, since: int | None) -> None:
        """Embed names added ``since`` a fully embedded version, or backfill all missing vectors."""
        table = self.lexicon.table
        all_new = since is not None
        names = table.read_since(since) if all_new else table.read()
        report = self.name_vectors.fill(
            names.select("entity_norm"), self.settings.quota, all_new
        )
        if report.backlog:
            raise QuotaExhaustedError(report)

    def take_watchlist(self, watchlist: DataFrame) -> None:
        """Load a full watchlist snapshot. An unchanged watchlist is not re-embedded."""
        basis = self._list_basis(watchlist)
        if _is_stale(self.watchlist.table, basis):
            self.watchlist.replace(watchlist, basis)
        self._follow_watchlist(basis)

    def take_edits(self, changes: DataFrame | None) -> None:
        """Merge any inserts, updates and deletes into the stored watchlist."""
        if changes is not None:
            self.watchlist.merge(changes)
        self._follow_watchlist(self._list_basis(self.watchlist.read()))

    def _list_basis(self, watchlist: DataFrame) -> str:
        return f"{watchlist_fingerprint(watchlist)}/{self.settings.names}"

    def _follow_watchlist(self, basis: str) -> None:
        """Update the dictionary and its vectors, and the index if one is used or exists."""
        settings = self.settings
        dimension = self.settings.model.dimension
        if _is_stale(self.dictionary, basis):
            dictionary = build_name_dictionary(self.watchlist.read(), settings.names)
            self.dictionary.replace(dictionary, basis=basis)
        self._embed_dictionary()
        basis = f"{self.watchlist_vectors.version}/{settings.neighbours}/{settings.index_lists}"
        members = self.index.members
        if (settings.probe_fraction or members.version) and _is_stale(members, basis):
            candidates = matching.select_search_candidates(
                self.watchlist_vectors.read(), dimension, settings.neighbours
            )
            self.index.rebuild(candidates, dimension, settings.index_lists, basis=basis)

    def _embed_dictionary(self) -> None:
        """Embed new dictionary texts and retry those that previously failed."""
        table = self.watchlist_vectors
        model = self.settings.model
        dictionary = self.dictionary.read()
        basis = str(self.dictionary.version)
        model_id = f"{model.name}/{model.dimension}"
        write_vectors = partial(table.replace, basis=basis, model=model_id)
        if table.properties.get("model") != model_id:
            write_vectors(embedding.embed_dictionary(dictionary, model))
            return
        has_vector = size("embedding") > 0
        is_stale = _is_stale(table, basis)
        existing_vectors = (
            table.read()
            .selectExpr("norm_name AS content", "embedding")
            .filter(has_vector)
        )
        texts = embedding.distinct_texts(dictionary, "norm_name")
        missing_texts = texts.join(existing_vectors, "content", "left_anti")
        texts_to_embed = (
            missing_texts
            if is_stale
            else missing_texts.filter(has_text(col("content")))
        )
        new_vectors = measure(embedding.embed_text(texts_to_embed, model))
        if is_stale or (
            new_vectors.rows and not new_vectors.frame.filter(has_vector).isEmpty()
        ):
            vectors = existing_vectors.dropDuplicates(["content"]).unionByName(
                new_vectors.frame
            )
            write_vectors(embedding.attach_embeddings(dictionary, vectors))

    def rematch(self, for_views: bool = False) -> None:
        """Match new names incrementally, or all names if the watchlist or search settings changed.

        ``for_views`` also materializes the exact and vector matches for the catalog views.
        """
        settings = self.settings
        runs = self.name_vectors.runs
        index_basis = settings.probe_fraction and (
            settings.probe_fraction,
            self.index.members.version,
        )
        basis = f"{self.watchlist_vectors.version}/{settings.neighbours}/{index_basis}/{self._reach}"
        names = self.name_vectors.table.read()
        if _is_stale(self.neighbours, basis):
            total = self._neighbour_count()
            self.neighbours.replace(
                self._nearest(names), basis=basis, runs=runs, total=total
            )
        elif (last_searched_run := self.neighbours.properties["runs"]) < runs:
            new_names = names.filter(col("run_no") > last_searched_run)
            total = self._neighbour_count()
            self.neighbours.append(self._nearest(new_names), runs=runs, total=total)

        if for_views:
            self._store_match_kinds()
        basis = self._match_basis
        if _is_stale(self.matches, basis):
            all_matches = matching.union_matches(
                self.exact_matches(), self.vector_matches()
            )
            self.matches.replace(matching.resolve_matches(all_matches), basis=basis)

    def _store_match_kinds(self) -> None:
        basis = self._match_basis
        run_concurrently(
            self.spark,
            lambda: _rebuild_if_stale(self.exact, basis, self.exact_matches),
            lambda: _rebuild_if_stale(self.close, basis, self.vector_matches),
        )

    def _nearest(self, name_vectors: DataFrame) -> DataFrame:
        k = self.settings.neighbours
        probe_fraction = self.settings.probe_fraction
        names = name_vectors.select("entity_norm", "embedding")
        if probe_fraction:
            return knn_ivf(
                names,
                self.index.load(),
                Ranking(k, matching.PARTY_COLUMNS),
                probe_fraction,
            )
        watchlist_vectors = self.watchlist_vectors.read()
        dimension = self.settings.model.dimension
        return matching.build_exact_search(watchlist_vectors, dimension, k).nearest(
            names, self._reach
        )

    @property
    def _reach(self) -> float:
        """The search radius. Neighbours beyond it never match and fall in the last histogram band."""
        return max(self.settings.max_distance, BAND_EDGES[-2])

    def _neighbour_count(self) -> int | None:
        """Count neighbours at any distance. Return None for index search, which stores them all."""
        if self.settings.probe_fraction:
            return None
        watchlist_vectors = self.watchlist_vectors.read()
        dimension = self.settings.model.dimension
        capped_candidates = embedding.filter_valid_vectors(
            watchlist_vectors, dimension
        ).limit(self.settings.neighbours)
        return self.name_vectors.table.row_count * capped_candidates.count()

    def rescreen(self, watchlist: DataFrame) -> DataFrame:
        """Load an updated watchlist and return the added, removed and changed matches."""
        previous_matches = self.matches.read()
        self.take_watchlist(watchlist)
        self.rematch()
        return diff_matches(previous_matches, self.matches.read())

    def publish(self, namespace: str | None = None) -> None:
        """Update the hits, their reports and the match quality checks.

        Also refresh the catalog views in ``namespace``, which defaults to the last published
        namespace, if any.
        """
        basis = f"{self._mention_basis}/{self.matches.version}"
        if _is_stale(self.hits, basis):
            hits = matching.article_hits(self.mentions(), self.matches.read())
            self.hits.replace(hits, basis=basis)
        self._update_reports()
        namespace = namespace or self.namespace
        # Write the counts last, as a commit marker with the table versions of a completed refresh.
        counted_tables = (self.hits, self.leaderboard, self.daily)
        basis = (
            f"{[table.version for table in (*counted_tables, self.totals)]}/{namespace}"
        )
        if _is_stale(self.counts, basis):
            self.counts.replace(
                reports.sanity_counts(*counted_tables),
                basis=basis,
                hits=self.hits.version,
                totals=self.totals.version,
                rule=asdict(self.settings.names),
                namespace=namespace,
            )
        if namespace:
            self._publish_views(namespace)

    def _update_reports(self) -> None:
        basis = f"{self.hits.version}/{self._match_basis}"
        hits = self.hits.read()
        cutoff = self.settings.max_distance
        neighbours = self.neighbours.read()
        total = self.neighbours.properties.get("total")

        def update_totals_and_leaderboard() -> None:
            _rebuild_if_stale(self.totals, basis, lambda: reports.match_totals(hits))
            _rebuild_if_stale(
                self.leaderboard,
                basis,
                lambda: reports.mentions_top(self.totals.read()),
            )

        def build_histogram() -> DataFrame:
            return distance_histogram(neighbours, cutoff, total=total)

        def build_preview() -> DataFrame:
            return reports.nest_samples(
                reports.match_context(self.vector_matches(), hits)
            )

        run_concurrently(
            self.spark,
            update_totals_and_leaderboard,
            lambda: _rebuild_if_stale(
                self.daily, basis, lambda: reports.mentions_daily(hits)
            ),
            lambda: _rebuild_if_stale(self.histogram, basis, build_histogram),
            lambda: _rebuild_if_stale(self.preview, basis, build_preview),
        )

    def _publish_views(self, namespace: str) -> None:
        self._store_match_kinds()
        mentions = Table(self.spark, f"{self.folder}/mentions")
        _rebuild_if_stale(
            mentions, self._mention_basis, lambda: self.relations().mentions
        )
        tables = {
            "mentions": mentions,
            "exact_matches": self.exact,
            "vector_matches": self.close,
        }
        tables |= {
            name: getattr(self, name)
            for name in ("dictionary", "hits", "leaderboard", "daily")
        }
        publish_in_catalog(tables, namespace, f"{self.folder}/catalog")


def _is_stale(table: Table, basis: str) -> bool:
    return table.properties.get("basis") != basis


def _rebuild_if_stale(
    table: Table, basis: str, build_df: Callable[[], DataFrame]
) -> None:
    """Overwrite the table if stale. ``build_df`` is called lazily as it may trigger Spark jobs."""
    if _is_stale(table, basis):
        table.replace(build_df(), basis=basis)


def refresh(
    spark: SparkSession,
    news: Source,
    watchlist: Source,
    folder: str,
    settings: Settings,
    namespace: str | None = None,
) -> ScreeningStore:
    """Incrementally refresh the screening under ``folder`` from its stored state.

    ``news`` and ``watchlist`` are DataFrames, paths or table names. Both are validated before
    anything is written, and the previous hits stay in place until the new ones are complete. Once a
    ``namespace`` is given, this and every later refresh update the seven catalog views in that
    namespace.
    """
    news, watchlist = news_scan(spark, news), watchlist_scan(spark, watchlist)
    store = ScreeningStore(spark, folder, settings)
    run_concurrently(
        spark, lambda: store.take_news(news), lambda: store.take_watchlist(watchlist)
    )
    store.rematch(for_views=bool(namespace or store.namespace))
    store.publish(namespace)
    return store
