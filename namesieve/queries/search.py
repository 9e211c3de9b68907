"""Nearest-neighbour search queries over the vectors stored by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from namesieve.operators import index, matching, tuning
from namesieve.operators.embedding import filter_valid_vectors
from namesieve.operators.joins import lookup_join
from namesieve.operators.neighbours import ANY_DISTANCE, nearest_among_many
from namesieve.plans.vector_stores import StoredIndex
from namesieve.queries.common import (
    DEFAULT_SETTINGS,
    HOSTED_DIMENSION,
    load_dictionary,
    load_hosted_dictionary_vectors,
    load_hosted_name_vectors,
    load_mentions,
)
from namesieve.runtime import new_scratch_path, repartition_for_compute
from namesieve.settings import Settings
from namesieve.sources.inputs import load
from namesieve.vectors.block_search import Ranking


def knn_exact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the nearest watchlist rows for each stored name using exact k-NN search."""
    return _find_nearest_rows(spark, data_dir, settings, ANY_DISTANCE)


def knn_distinct_parties(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each stored name's nearest distinct parties within the distance threshold."""
    candidates = load_hosted_dictionary_vectors(spark, data_dir, settings)
    search = matching.build_party_search(
        candidates, HOSTED_DIMENSION, settings.neighbours
    )
    neighbours = search.nearest(
        _load_query_vectors(spark, data_dir), settings.max_distance
    )
    return neighbours.withColumnRenamed("neighbour_rank", "party_rank")


def knn_reverse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the nearest news names for each watchlist text."""
    vectors = filter_valid_vectors(
        load(spark, data_dir, "watchlist_vectors"), HOSTED_DIMENSION
    )
    return nearest_among_many(
        vectors,
        _load_query_vectors(spark, data_dir),
        settings.neighbours,
        "entity_norm",
    )


def distance_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute neighbour distance percentiles for tuning the hosted model's distance threshold."""
    return tuning.distance_quantiles(knn_exact(spark, data_dir, settings))


def stored_state_hits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the current hits from the stored lexicon and vectors, without generating embeddings."""
    lexicon = load(spark, data_dir, "entity_lexicon").distinct()
    exact_matches = matching.match_exact(
        lexicon, load_dictionary(spark, data_dir, settings)
    )
    neighbours = _find_nearest_rows(spark, data_dir, settings, settings.max_distance)
    vector_matches = matching.filter_vector_matches(neighbours, settings.max_distance)
    matches = matching.resolve_matches(
        matching.union_matches(exact_matches, vector_matches)
    )
    return matching.article_hits(load_mentions(spark, data_dir, settings), matches)


def vector_index_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Build and store an IVF index of watchlist texts, and return each text's list ID and list size."""
    members = _build_stored_index(
        load(spark, data_dir, "watchlist_vectors"), settings, folder
    ).members
    list_sizes = members.groupBy("list_id").agg(count("*").alias("list_size"))
    return lookup_join(members, list_sizes, "list_id").select(
        "content", "list_id", "list_size"
    )


def knn_ivf(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Find each stored name's nearest watchlist rows, probing part of the IVF index (10% by default)."""
    return index.knn_ivf(
        _load_query_vectors(spark, data_dir),
        _build_stored_index(_candidates(spark, data_dir, settings), settings, folder),
        Ranking(settings.neighbours, matching.PARTY_COLUMNS),
        settings.probe_fraction or index.DEFAULT_PROBE_FRACTION,
    )


def index_recall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate IVF index recall as the number of probed lists increases."""
    return index.evaluate_index_recall(
        _load_query_vectors(spark, data_dir),
        index.build_ivf(_candidates(spark, data_dir, settings), settings.index_lists),
        Ranking(settings.neighbours, matching.PARTY_COLUMNS),
        settings.max_distance,
    )


def _load_query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_compute(
        load_hosted_name_vectors(spark, data_dir), "entity_norm"
    )


def _find_nearest_rows(
    spark: SparkSession, data_dir: str, settings: Settings, max_distance: float
) -> DataFrame:
    candidates = load_hosted_dictionary_vectors(spark, data_dir, settings)
    search = matching.build_exact_search(
        candidates, HOSTED_DIMENSION, settings.neighbours
    )
    return search.nearest(_load_query_vectors(spark, data_dir), max_distance)


def _candidates(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    dictionary_vectors = load_hosted_dictionary_vectors(spark, data_dir, settings)
    return matching.select_search_candidates(
        dictionary_vectors, HOSTED_DIMENSION, settings.neighbours
    )


def _build_stored_index(
    vectors: DataFrame, settings: Settings, folder: str | None
) -> index.VectorIndex:
    spark = vectors.sparkSession
    stored_index = StoredIndex(spark, folder or new_scratch_path(spark, "index"))
    stored_index.rebuild(vectors, HOSTED_DIMENSION, settings.index_lists)
    return stored_index.load()
