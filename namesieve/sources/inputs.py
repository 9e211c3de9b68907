"""Readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from namesieve.sources import schemas
from namesieve.sources.table import Table

Source = DataFrame | str


def scan(
    spark: SparkSession, source: Source, schema: StructType, source_name: str
) -> DataFrame:
    """Read an input and validate it against its declared schema.

    ``source`` is a DataFrame, a path to Parquet data or a :class:`Table`, or, if it contains no
    slash, the name of a catalog table.
    """
    if isinstance(source, DataFrame):
        df = source
    elif source.endswith(".parquet"):
        df = spark.read.parquet(source)
    elif "/" not in source:
        df = spark.table(source)
    else:
        table = Table(spark, source)
        df = table.read() if table.version else spark.read.parquet(source)
    return schemas.enforce_schema(df, schema, source_name)


def news_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Read the article feed and enforce its 13-column schema."""
    return scan(spark, source, schemas.NEWS, "news")


def watchlist_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Read the watchlist and enforce its 6-column schema."""
    return scan(spark, source, schemas.WATCHLIST, "watchlist")


INPUT_SCHEMAS = {
    "news_articles": schemas.NEWS,
    "news_feed_lines": schemas.NEWS_FEED_LINES,
    "watchlist": schemas.WATCHLIST,
    "watchlist_changes": schemas.WATCHLIST_CHANGES,
    "watchlist_feed_lines": schemas.WATCHLIST_FEED_LINES,
    "entity_lexicon": schemas.LEXICON,
    "entity_embeddings": schemas.NAME_VECTORS,
    "watchlist_vectors": schemas.TEXT_VECTORS,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "match_reviews": schemas.MATCH_REVIEWS,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, one of the tables in ``INPUT_SCHEMAS``."""
    return scan(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name], name)
