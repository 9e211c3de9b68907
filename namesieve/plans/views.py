"""Publish screening results as SQL views."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators.joins import union_all
from namesieve.sources.table import Table


@dataclass(frozen=True)
class ScreeningRelations:
    """The seven relations that a screening derives from news and a watchlist."""

    mentions: DataFrame
    dictionary: DataFrame
    vector_matches: DataFrame
    exact_matches: DataFrame
    hits: DataFrame
    leaderboard: DataFrame
    daily: DataFrame


# The public SQL view name for each relation.
VIEW_NAMES = {
    "mentions": "v_gkg_entities_rows",
    "dictionary": "v_sanction_names",
    "vector_matches": "v_matches_vector",
    "exact_matches": "v_matches_exact",
    "hits": "v_gkg_sanctions_hits",
    "leaderboard": "v_sanction_mentions_top",
    "daily": "v_sanction_mentions_daily",
}


def publish_views(relations: ScreeningRelations) -> list[str]:
    """Create or replace a temporary view for each relation, and return the view names."""
    for relation, view in VIEW_NAMES.items():
        getattr(relations, relation).createOrReplaceTempView(view)
    return list(VIEW_NAMES.values())


def publish_in_catalog(
    tables: Mapping[str, Table], namespace: str, location: str
) -> None:
    """Create or replace catalog views that other sessions can query without this library.

    ``tables`` maps each relation to an unpartitioned table. Each view is pinned to its table's
    current version. The namespace is created at ``location`` if it does not exist.
    """
    spark = tables["hits"].spark
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {{at}}",
        at=location,
    )
    for relation, view in VIEW_NAMES.items():
        table = tables[relation]
        null_columns = (
            f"CAST(NULL AS {dtype}) AS {_quote_identifier(name)}"
            for name, dtype in table.read().dtypes
        )
        selects = [
            f"SELECT * FROM parquet.{_quote_identifier(folder)}"
            for folder in table.locations()
        ]
        view_query = (
            " UNION ALL ".join(selects)
            or f"SELECT {', '.join(null_columns)} WHERE false"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(namespace)}.{view} AS {view_query}"
        )


def view_sizes(spark: SparkSession, namespace: str | None = None) -> DataFrame:
    """Return the ``row_count`` for each ``view_name`` in a namespace or the current session."""
    count_query = (
        "SELECT :view AS view_name, count(*) AS row_count FROM IDENTIFIER(:name)"
    )
    prefix = f"{_quote_identifier(namespace)}." if namespace else ""
    query_args = ({"view": view, "name": prefix + view} for view in VIEW_NAMES.values())
    return union_all(spark.sql(count_query, args=args) for args in query_args)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
