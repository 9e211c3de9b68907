"""Migration of stored name and watchlist vectors from one embedding model to another."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, when

from namesieve.operators.dictionary import listed_names
from namesieve.operators.embedding import attach_embeddings, compact_vectors
from namesieve.operators.matching import build_exact_search
from namesieve.plans.lexicon import EmbeddingReport, Lexicon, NameVectors
from namesieve.plans.refresh import QuotaExhaustedError
from namesieve.runtime import repartition_for_compute, run_concurrently
from namesieve.settings import Settings
from namesieve.sources.schemas import DICTIONARY
from namesieve.sources.table import Table


@dataclass(frozen=True)
class ModelVectorStores:
    """One model's vector tables for news names and watchlist texts, keyed by ``entity_norm``."""

    model: str
    dimension: int
    names: Table
    texts: Table


@dataclass(frozen=True)
class MigrationResult:
    """Embedding reports for names and texts, and the matches ``kept``, ``lost`` or ``gained``."""

    names: EmbeddingReport
    texts: EmbeddingReport
    comparison: DataFrame


class VectorState:
    """A lexicon and a dictionary with a pair of vector stores per model; one pair is active."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self._folder = spark, folder
        self.lexicon = Lexicon(spark, f"{folder}/lexicon")
        self.dictionary = Table(spark, f"{folder}/dictionary", DICTIONARY)
        self.comparison = Table(spark, f"{folder}/model_comparison")
        self._in_use = Table(spark, f"{folder}/model_in_use")

    def stores_of(self, model: str, dimension: int) -> ModelVectorStores:
        path = f"{self._folder}/models/{sha256(model.encode()).hexdigest()[:16]}-{dimension}"
        tables = (
            Table(self.spark, f"{path}/{table_name}")
            for table_name in ("names", "texts")
        )
        return ModelVectorStores(model, dimension, *tables)

    def in_use(self) -> ModelVectorStores:
        return self.stores_of(*self._in_use.read().first())

    def switch_to(self, stores: ModelVectorStores) -> None:
        """Activate both stores in a single commit."""
        model_columns = {"model": lit(stores.model), "dimension": lit(stores.dimension)}
        self._in_use.replace(
            self.spark.range(1, numPartitions=1).withColumns(model_columns).drop("id")
        )

    def adopt(
        self,
        stores: ModelVectorStores,
        lexicon: DataFrame,
        name_vectors: DataFrame,
        dictionary: DataFrame,
        text_vectors: DataFrame,
    ) -> None:
        """Bootstrap from externally built tables, unless a model is already active."""
        if self._in_use.version:
            return
        model_id = f"{stores.model}/{stores.dimension}"
        texts = text_vectors.withColumnRenamed("content", "entity_norm")
        run_concurrently(
            self.spark,
            lambda: self.lexicon.adopt(lexicon),
            lambda: self.dictionary.replace(dictionary),
            lambda: stores.names.replace(name_vectors, model=model_id),
            lambda: stores.texts.replace(texts, model=model_id),
        )
        self.switch_to(stores)

    def vector_matches(
        self, stores: ModelVectorStores, k: int, max_distance: float
    ) -> DataFrame:
        """Return the minimum ``distance`` per name and party matched by one model's vectors."""
        texts = stores.texts.read().withColumnRenamed("entity_norm", "content")
        search = build_exact_search(
            attach_embeddings(self.dictionary.read(), texts), stores.dimension, k
        )
        names = stores.names.read()
        if "run_no" not in names.columns:
            # Imported vectors may be duplicated or invalid; those from an embedding run never are.
            names = repartition_for_compute(
                compact_vectors(names, stores.dimension), "entity_norm"
            )
        matches = search.nearest(names.select("entity_norm", "embedding"), max_distance)
        return matches.groupBy("entity_norm", "sanction_id").agg(
            F.min("distance").alias("distance")
        )


def migrate(
    spark: SparkSession,
    folder: str,
    settings: Settings,
    old_max_distance: float | None = None,
) -> MigrationResult:
    """Re-embed names and texts with ``settings.model``, store the match diff, and switch models.

    The old stores stay active until the final step, and a restarted job resumes from the vectors
    already stored. ``old_max_distance`` is the old model's cutoff, if it differs from the new one.
    """
    state = VectorState(spark, folder)
    model = settings.model
    old = state.in_use()
    new = state.stores_of(model.name, model.dimension)
    news_names = state.lexicon.names().union(old.names.read().select("entity_norm"))
    watchlist_names = listed_names(state.dictionary.read())
    names_report, texts_report = run_concurrently(
        spark,
        lambda: NameVectors(spark, new.names.path, model)
        .create()
        .fill(news_names, settings.quota),
        lambda: NameVectors(spark, new.texts.path, model)
        .create()
        .fill(watchlist_names),
    )
    if names_report.backlog:
        raise QuotaExhaustedError(names_report)

    if old.names.path != new.names.path:
        old_cutoff = (
            settings.max_distance if old_max_distance is None else old_max_distance
        )
        old_matches, new_matches = run_concurrently(
            spark,
            lambda: state.vector_matches(old, settings.neighbours, old_cutoff),
            lambda: state.vector_matches(
                new, settings.neighbours, settings.max_distance
            ),
        )
        state.comparison.replace(
            _compare_matches(old_matches, new_matches),
            old_model=old.model,
            new_model=new.model,
        )
        state.switch_to(new)
    return MigrationResult(names_report, texts_report, state.comparison.read())


def _compare_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    keys = ["entity_norm", "sanction_id"]
    joined = old.toDF(*keys, "old_distance").join(
        new.toDF(*keys, "new_distance"), keys, "full"
    )
    outcome = (
        when(isnull("new_distance"), "lost")
        .when(isnull("old_distance"), "gained")
        .otherwise("kept")
    )
    return joined.select(
        *keys, outcome.alias("outcome"), "old_distance", "new_distance"
    )
