"""Test data builders and pure-Python reference implementations."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namesieve import Settings
from namesieve.queries.sql import build_statement
from namesieve.sources import schemas
from namesieve.sources.inputs import INPUT_SCHEMAS
from namesieve.vectors.models import FunctionModel, TrigramModel

RUN_DATE = date(2025, 9, 30)
SETTINGS = Settings(run_date=RUN_DATE)


def make_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def article(
    record_id: str, day: str | None = "2025-09-30", persons=None, orgs=None, **fields
) -> dict:
    article_date = day and date.fromisoformat(day)
    return {
        "gkgrecordid": record_id,
        "d": article_date,
        "persons": persons,
        "orgs": orgs,
        **fields,
    }


def news(spark: SparkSession, *articles: dict) -> DataFrame:
    return frame(spark, schemas.NEWS, articles)


def watchlist(spark: SparkSession, *entries: tuple) -> DataFrame:
    return frame(spark, schemas.WATCHLIST, entries)


def make_feed_line(record_id: str = "r1", d: str = "2025-10-01", **fields: str) -> str:
    values = {"gkgrecordid": record_id, "d": d, **fields}
    return "\t".join(values.get(name, "") for name in schemas.NEWS.names)


def make_counting_model(spark: SparkSession) -> tuple[FunctionModel, Accumulator]:
    """Return a wrapper around the default model and an accumulator counting its input texts."""
    text_count = spark.sparkContext.accumulator(0)
    encode = TrigramModel().load()

    def count_and_encode(texts: list[str]):
        text_count.add(len(texts))
        return encode(texts)

    return (
        FunctionModel("counting", TrigramModel.dimension, count_and_encode),
        text_count,
    )


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Return rows as a multiset with normalized floats, for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if not isinstance(value, float):
        return value
    return round(value, 10) if math.isfinite(value) else repr(value)


def run_sql(data_dir: str, query_name: str) -> tuple[list[str], list[tuple]]:
    """Run one of the library's SQL queries in DuckDB and return its column names and rows."""
    with duckdb.connect() as db:
        for table in INPUT_SCHEMAS:
            db.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = db.sql(build_statement(query_name))
        return list(result.columns), result.fetchall()


@contextmanager
def configured(spark: SparkSession, conf: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def reference_key(name: str) -> str:
    trim_chars = (
        "".join(c for c in name if c.isspace() and c not in "\x1c\x1d\x1e\x1f") + " "
    )
    return re.sub(
        "[^a-z0-9 ]", "", re.sub("[ \t\n\f\r]+", " ", name).strip(trim_chars).lower()
    )


def reference_unicode_key(name: str) -> str:
    base_chars = (
        c
        for c in unicodedata.normalize("NFKD", name)
        if unicodedata.category(c)[0] != "M"
    )
    key_chars = (
        c if unicodedata.category(c)[0] in "LN" else " "
        for c in "".join(base_chars).lower()
    )
    return " ".join("".join(key_chars).split())


def reference_distance(left: list[float], right: list[float]) -> float:
    left_norm = math.hypot(*left)
    right_norm = math.hypot(*right)
    cosine = math.fsum((a / left_norm) * (b / right_norm) for a, b in zip(left, right))
    return round(min(max(1 - cosine, 0.0), 2.0), 9)


def reference_components(nodes: Iterable, links: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in links:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
