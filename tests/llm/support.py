"""Helpers for building small test corpora. All texts in this directory are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"

# Output and intermediate column names used by the operators, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "row id digest size Position range shard slot score count value group line token first removed"
    " queue lot verdict pii token_ids decoded vector part a.b c`d"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``DOCUMENTS_SCHEMA``, padding short rows with nulls."""
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*", *extra_columns, create_map(lit("k"), lit(1)).alias("attributes")
    )


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_plan_text(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as db:
        for table in ("documents", "embeddings"):
            db.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return db.sql(statement).fetchall()
