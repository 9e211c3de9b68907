"""Helpers for passing input rows through an operator without column name collisions.

Operators pack each input row into the ``row`` struct, add their intermediate columns alongside it,
and unpack it at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from namesieve.operators.ranking import top_per_group

ROW_COLUMN = "row"
# Composite key used to identify and sort documents.
KEY_COLUMNS = ("id", "digest")

_MAX_ID = 2**63 - 1


def column(name: str) -> Column:
    """Reference a column by its literal ``name``, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def row_digest(rows: DataFrame) -> Column:
    """Hash all columns to get a deterministic tie-breaker that is independent of partitioning."""
    values = [column(name) for name in rows.columns]
    return xxhash64(
        *(part for value in values for part in (value.isNull(), value.cast("string")))
    )


def pack_rows(rows: DataFrame, **derived_cols: Column) -> DataFrame:
    """Pack each row into the ``row`` struct and add ``derived_cols`` alongside it."""
    row_struct = struct(*map(column, rows.columns)).alias(ROW_COLUMN)
    return rows.select(
        row_struct, *(value.alias(name) for name, value in derived_cols.items())
    )


def pack_documents(docs: DataFrame, **derived_cols: Column) -> DataFrame:
    """Pack documents with ``pack_rows``, adding non-null ``KEY_COLUMNS`` and non-null ``text``.

    Only rows that are equal in every column share a key. Rows with a null ``doc_id`` sort last.
    """
    sort_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return pack_rows(
        docs,
        id=sort_id,
        digest=row_digest(docs),
        text=text_or_empty("text"),
        **derived_cols,
    )


def deduplicate_by_key(packed: DataFrame) -> DataFrame:
    """Drop duplicate rows by key, with map-side deduplication before the shuffle."""
    return top_per_group(packed, KEY_COLUMNS, KEY_COLUMNS)


def unpack_rows(packed: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the input columns and append ``result_cols``, replacing any with the same name."""
    names = packed.schema[ROW_COLUMN].dataType.names
    columns = {
        name.lower(): col(ROW_COLUMN).getField(name).alias(name) for name in names
    }
    columns.update(
        {name.lower(): value.alias(name) for name, value in result_cols.items()}
    )
    return packed.select(*columns.values())
