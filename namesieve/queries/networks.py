"""Clustering of parties and name variants, and exposure analysis on the co-mention network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.graph import communities, exposure, parties, variants
from namesieve.operators.dictionary import build_name_dictionary
from namesieve.queries.common import (
    DEFAULT_SETTINGS,
    load_dictionary,
    load_edited_watchlist,
    load_hosted_name_vectors,
    load_mentions,
)
from namesieve.settings import Settings


def party_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster the updated watchlist's ids into connected components linked by shared names."""
    updated_dictionary = build_name_dictionary(
        load_edited_watchlist(spark, data_dir), settings.names
    )
    return parties.cluster_parties(updated_dictionary, settings.names)


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored news names into connected components linked by near-duplicate vectors."""
    return variants.cluster_name_variants(load_hosted_name_vectors(spark, data_dir))


def exposure_hops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the number of co-mention hops from each news name to a watchlist party."""
    return exposure.compute_exposure_hops(
        _build_co_mention_network(spark, data_dir, settings)
    )


def risk_propagation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each news name by propagating risk from watchlist names along co-mention edges."""
    return exposure.propagate_risk(_build_co_mention_network(spark, data_dir, settings))


def co_mention_communities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect communities of co-mentioned names and count the watchlist names in each."""
    return communities.co_mention_communities(
        _build_co_mention_network(spark, data_dir, settings)
    )


def _build_co_mention_network(
    spark: SparkSession, data_dir: str, settings: Settings
) -> exposure.CoMentionNetwork:
    mentions = load_mentions(spark, data_dir, settings)
    return exposure.CoMentionNetwork(
        mentions, load_dictionary(spark, data_dir, settings)
    )
