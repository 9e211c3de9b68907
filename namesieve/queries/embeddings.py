"""Embedding generation and vector store maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from namesieve.functions.vectors import is_valid_vector, vector_checksum
from namesieve.operators import embedding
from namesieve.operators.dictionary import build_name_dictionary
from namesieve.operators.mentions import normalize_names
from namesieve.plans.lexicon import NameVectors
from namesieve.plans.vector_stores import compact_vector_table, validate_vectors
from namesieve.queries.common import (
    DEFAULT_SETTINGS,
    HOSTED_DIMENSION,
    counts,
    load_dictionary,
    dims,
    load_edited_watchlist,
    load_hosted_dictionary_vectors,
    replace_table,
)
from namesieve.runtime import new_scratch_path, run_concurrently
from namesieve.settings import Quota, Settings
from namesieve.sources.inputs import load


def embed_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Embed each distinct normalized name in the lookup requests."""
    normalized = normalize_names(
        load(spark, data_dir, "lookup_requests"), "name", "key", settings.names
    )
    embedded = embedding.embed_text(
        embedding.distinct_texts(normalized, "key"), settings.model
    )
    return embedded.select("content", dims(), counts())


def distinct_texts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct watchlist texts to send to the embedding model."""
    return embedding.distinct_texts(
        load_dictionary(spark, data_dir, settings), "norm_name"
    )


def table_replace(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage the watchlist texts, overwrite them from the updated watchlist, and read them back."""
    staging_table = replace_table(distinct_texts(spark, data_dir, settings))
    updated_dictionary = build_name_dictionary(
        load_edited_watchlist(spark, data_dir), settings.names
    )
    staging_table.replace(embedding.distinct_texts(updated_dictionary, "norm_name"))
    return staging_table.read()


def watchlist_embed(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Embed and store every watchlist name and alias."""
    vectors = embedding.embed_dictionary(
        load_dictionary(spark, data_dir, settings), settings.model
    )
    stored_vectors = replace_table(vectors, folder).read()
    return stored_vectors.select("*", dims(), counts()).drop("embedding")


def lexicon_embed(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Embed and store the whole lexicon, in as many quota-limited runs as needed."""
    quota = _get_quota(settings)
    vectors = NameVectors(
        spark, folder or new_scratch_path(spark, "name-vectors"), settings.model
    )
    vectors.fill(load(spark, data_dir, "entity_lexicon"), quota)
    sharded = embedding.assign_shards(vectors.table.read(), quota.shards)
    return sharded.select("doc_id", "entity_norm", "shard", "run_no", counts())


def assign_shards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each lexicon name to an embedding shard."""
    names = load(spark, data_dir, "entity_lexicon").distinct()
    return embedding.assign_shards(names, _get_quota(settings).shards)


def shard_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the lexicon names in each shard."""
    return embedding.shard_sizes(assign_shards(spark, data_dir, settings))


def embedding_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the lexicon names without a valid vector, each with its shard and scheduled run."""
    pending_names = embedding.find_names_without_vector(
        load(spark, data_dir, "entity_lexicon"),
        load(spark, data_dir, "entity_embeddings"),
        HOSTED_DIMENSION,
    )
    return embedding.queue_names(pending_names, _get_quota(settings))


def cap_shards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the backlog names that fit within the next embedding run's quota."""
    return embedding.cap_shards(embedding_backlog(spark, data_dir, settings))


def _get_quota(settings: Settings) -> Quota:
    return settings.quota or Quota()


def valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and checksum of each valid stored name vector."""
    valid = embedding.filter_valid_vectors(
        load(spark, data_dir, "entity_embeddings"), HOSTED_DIMENSION
    )
    return valid.select(
        "entity_norm", vector_checksum(col("embedding")).alias("checksum")
    )


def vector_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Split both vector stores into valid and quarantined rows, counted by text and status."""
    folder = folder or new_scratch_path(spark, "validation")

    def validate_store(store_name: str, text_col: str) -> DataFrame:
        vectors = load(spark, data_dir, store_name)
        result = validate_vectors(vectors, HOSTED_DIMENSION, f"{folder}/{store_name}")
        valid = result.accepted.read().withColumn("status", lit("valid"))
        with_status = valid.unionByName(result.quarantine.read())
        return with_status.select(
            lit(store_name).alias("store"), col(text_col).alias("content"), "status"
        )

    entity_statuses, watchlist_statuses = run_concurrently(
        spark,
        lambda: validate_store("entity_embeddings", "entity_norm"),
        lambda: validate_store("watchlist_vectors", "content"),
    )
    return (
        entity_statuses.union(watchlist_statuses)
        .groupBy(*entity_statuses.columns)
        .agg(count("*").alias("row_count"))
    )


def embedding_store_compact(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate a stored copy of the name vectors, keeping one valid vector per name."""
    table = replace_table(load(spark, data_dir, "entity_embeddings"), folder)
    compact_vector_table(table, HOSTED_DIMENSION)
    checksum = vector_checksum(col("embedding")).alias("checksum")
    return table.read().select("entity_norm", "stored_rows", "valid_rows", checksum)


def attach_embeddings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Store each dictionary row with the hosted model's vector for its text."""
    dictionary_vectors = load_hosted_dictionary_vectors(spark, data_dir, settings)
    vector = col("embedding")
    return (
        replace_table(dictionary_vectors, folder)
        .read()
        .withColumn("is_valid", is_valid_vector(vector, HOSTED_DIMENSION))
        .withColumn("checksum", when(col("is_valid"), vector_checksum(vector)))
        .drop("embedding")
    )


def watchlist_vector_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report where the stored watchlist vectors are out of sync with the updated watchlist."""
    updated_dictionary = build_name_dictionary(
        load_edited_watchlist(spark, data_dir), settings.names
    )
    stored_vectors = load(spark, data_dir, "watchlist_vectors")
    return embedding.detect_vector_drift(
        updated_dictionary, stored_vectors, HOSTED_DIMENSION
    )
