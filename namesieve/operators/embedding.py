"""Embed texts, validate stored vectors and schedule the embedding backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    size,
    when,
    zeroifnull,
)

from namesieve.functions.names import compute_shard_id
from namesieve.functions.vectors import is_valid_vector
from namesieve.operators.joins import lookup_join
from namesieve.operators.ranking import distributed_row_number
from namesieve.runtime import repartition_for_compute
from namesieve.settings import Quota
from namesieve.sources.schemas import DICTIONARY_VECTORS, VECTOR, columns
from namesieve.vectors.models import TextModel, embed_batches


def distinct_texts(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values as ``content``, so each is embedded only once."""
    return df.select(col(column).alias("content")).dropna().distinct()


def embed_text(df: DataFrame, model: TextModel, column: str = "content") -> DataFrame:
    """Add the ``embedding`` of a column of mostly distinct texts; a failed text gets ``[]``."""
    schema = columns(df.schema, embedding=VECTOR)
    return repartition_for_compute(df, column).mapInArrow(
        lambda batches: embed_batches(batches, model, column), schema
    )


def embed_names(names: DataFrame, model: TextModel) -> DataFrame:
    """Build rows for the name vector table, omitting failed names so a later run retries them."""
    embedded = embed_text(names.select("entity_norm"), model, "entity_norm")
    return embedded.filter(size("embedding") > 0).select(
        col("entity_norm").alias("doc_id"), "entity_norm", "embedding"
    )


def attach_embeddings(dictionary: DataFrame, text_vectors: DataFrame) -> DataFrame:
    """Join text vectors to dictionary rows on ``norm_name``, dropping unmatched rows."""
    vectors = text_vectors.select(col("content").alias("norm_name"), "embedding")
    joined = lookup_join(
        dictionary.withColumnRenamed("id", "doc_id"), vectors, "norm_name"
    )
    return joined.select(*DICTIONARY_VECTORS.names)


def embed_dictionary(dictionary: DataFrame, model: TextModel) -> DataFrame:
    """Return the dictionary rows with their vectors, embedding each distinct text once."""
    return attach_embeddings(
        dictionary, embed_text(distinct_texts(dictionary, "norm_name"), model)
    )


def filter_valid_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Keep the rows whose ``embedding`` is valid for vector search."""
    return df.filter(is_valid_vector(col("embedding"), dimension))


def compact_vectors(name_vectors: DataFrame, dimension: int) -> DataFrame:
    """Deduplicate to one valid vector per name, with ``stored_rows`` and ``valid_rows`` counts.

    The minimum vector is kept, so the result does not depend on row order.
    """
    vector = col("embedding")
    vector_or_null = when(is_valid_vector(vector, dimension), vector)
    validated = name_vectors.withColumn("embedding", vector_or_null)
    per_name = validated.groupBy("entity_norm").agg(
        F.min(vector).alias("embedding"),
        count("*").alias("stored_rows"),
        count(vector).alias("valid_rows"),
    )
    return per_name.filter(col("valid_rows") > 0)


def assign_shards(names: DataFrame, num_shards: int = Quota.shards) -> DataFrame:
    """Add a deterministic ``shard`` for each ``entity_norm``."""
    return names.withColumn("shard", compute_shard_id(col("entity_norm"), num_shards))


def shard_sizes(sharded: DataFrame) -> DataFrame:
    """Count the ``names`` in each non-empty shard."""
    return sharded.groupBy("shard").agg(count("*").alias("names"))


def queue_names(names: DataFrame, quota: Quota = Quota()) -> DataFrame:
    """Schedule distinct names, adding ``shard``, ``shard_size``, ``queue_no`` and ``run_no``."""
    sharded = assign_shards(names, quota.shards)
    queued = distributed_row_number(
        sharded, ["shard"], ["entity_norm"], "queue_no", "shard_size"
    )
    return queued.withColumn(
        "run_no", ceil(col("queue_no") / quota.per_shard).cast("int")
    )


def cap_shards(queued: DataFrame) -> DataFrame:
    """Return the queued names that fit within the next run's quota."""
    return queued.filter(col("run_no") == 1).drop("run_no")


def find_names_without_vector(
    lexicon: DataFrame, name_vectors: DataFrame, dimension: int
) -> DataFrame:
    """Return the lexicon names that lack a valid vector, with ``reason`` ``failed`` or ``new``."""
    attempted = name_vectors.groupBy("entity_norm").agg(
        bool_or(is_valid_vector(col("embedding"), dimension)).alias("embedded")
    )
    names = (
        lexicon.select("entity_norm").distinct().join(attempted, "entity_norm", "left")
    )
    reason = when(col("embedded").isNull(), "new").when(~col("embedded"), "failed")
    return names.select("entity_norm", reason.alias("reason")).dropna()


def detect_vector_drift(
    dictionary: DataFrame, text_vectors: DataFrame, dimension: int
) -> DataFrame:
    """Classify each required or stored text as ``current``, ``failed``, ``missing`` or ``orphaned``."""
    required = (
        dictionary.filter(col("norm_name").isNotNull())
        .groupBy(col("norm_name").alias("content"))
        .agg(count_distinct("id").alias("parties"))
    )
    stored = text_vectors.select(
        "content", is_valid_vector(col("embedding"), dimension).alias("valid")
    )
    status = (
        when(col("parties").isNull(), "orphaned")
        .when(col("valid").isNull(), "missing")
        .when(col("valid"), "current")
        .otherwise("failed")
    )
    return required.join(stored, "content", "full").select(
        "content", status.alias("status"), zeroifnull("parties").alias("parties")
    )
