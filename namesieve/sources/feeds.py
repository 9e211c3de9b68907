"""Raw feed parsers. Bad lines never fail a job: ``status`` is ``ok`` or a rejection reason."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_csv,
    from_json,
    get,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    schema_of_variant,
    size,
    split,
    struct,
    to_date,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType

from namesieve.functions.dates import parse_compact_timestamp, parse_iso_date
from namesieve.functions.names import has_text
from namesieve.operators.joins import union_all
from namesieve.operators.ranking import distributed_row_number
from namesieve.sources import schemas
from namesieve.sources.schemas import NEWS, TEXT, columns, enforce_schema

STATUS_OK = "ok"

CSV_ENTRY = columns(id=TEXT, schema=TEXT, name=TEXT, aliases=TEXT, program_ids=TEXT)
JSON_ENTRY = columns(
    id=TEXT,
    schema=TEXT,
    name=TEXT,
    aliases=ArrayType(TEXT),
    program_ids=ArrayType(TEXT),
)

_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# An RFC 4180 field: either quoted with inner quotes doubled, or free of commas and quotes.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(CSV_ENTRY) - 1}}}\z"


def is_accepted() -> Column:
    return col("status") == STATUS_OK


def parse_news_lines(lines_df: DataFrame) -> DataFrame:
    """Parse tab-separated lines, adding ``status`` and the 13 typed article columns.

    Rejection reasons, in order of precedence: ``bad_shape``, ``header``, ``no_id``, ``bad_value``.
    """
    raw_cols = {
        name: nullif(get("fields", i), lit("")) for i, name in enumerate(NEWS.names)
    }
    typed_cols = {
        "d": parse_iso_date(raw_cols["d"]),
        "dt": parse_compact_timestamp(raw_cols["dt"]),
        "avg_tone": when(
            raw_cols["avg_tone"].rlike(_DECIMAL),
            raw_cols["avg_tone"].try_cast("double"),
        ),
    }
    parse_failures = [raw_cols[name].isNotNull() & isnull(name) for name in typed_cols]
    status = (
        when(size("fields") != len(NEWS), "bad_shape")
        .when(col("gkgrecordid") == "gkgrecordid", "header")
        .when(~has_text(col("gkgrecordid")), "no_id")
        .when(reduce(or_, parse_failures), "bad_value")
        .otherwise(STATUS_OK)
    )
    df = lines_df.withColumn("fields", split("line", "\t")).withColumns(
        {**raw_cols, **typed_cols}
    )
    return _with_parse_status(df, lines_df.columns, status, NEWS.names)


def parse_watchlist_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CSV and JSON lines, adding ``status`` and the five watchlist entry columns.

    Rejection reasons, in order of precedence: ``bad_shape``, ``header``, ``no_id``. Spark's parsers
    repair malformed quotes and coerce mistyped fields, so each line is validated before parsing.
    """
    line = col("line")
    file_format = col("file_format")
    csv_line = when((file_format == "csv") & line.rlike(_CSV_LINE), line)
    # Wrap the object in an array so trailing content becomes a syntax error or an extra element.
    wrapped_json = when(file_format == "json", concat(lit("["), line, lit(",0]")))
    json_line = when(_is_json_entry(col("document")), line)
    df = lines_df.withColumn("document", try_parse_json(wrapped_json)).withColumns(
        {
            "csv": from_csv(csv_line, CSV_ENTRY.toDDL(), {"escape": '"'}),
            "json": from_json(json_line, JSON_ENTRY),
        }
    )
    entry_cols = {}
    for field in JSON_ENTRY:
        json_col = col("json")[field.name]
        json_col = json_col if field.dataType == TEXT else array_join(json_col, ";")
        entry_cols[field.name] = nullif(
            coalesce(col("csv")[field.name], json_col), lit("")
        )
    status = (
        when(isnull("csv") & isnull("json"), "bad_shape")
        .when(col("csv.id") == "id", "header")
        .when(~has_text(col("id")), "no_id")
        .otherwise(STATUS_OK)
    )
    return _with_parse_status(
        df.withColumns(entry_cols), lines_df.columns, status, CSV_ENTRY.names
    )


def _is_json_entry(document: Column) -> Column:
    """Check that the document is ``[entry, 0]`` and the entry's field types match the schema."""

    def get_type(path: str) -> Column:
        variant_type = schema_of_variant(try_variant_get(document, path, "variant"))
        return coalesce(variant_type, lit("ABSENT"))

    checks = [
        get_type("$[0]").startswith("OBJECT"),
        get_type("$[1]") == "BIGINT",
        get_type("$[2]") == "ABSENT",
    ]
    for field in JSON_ENTRY:
        allowed_types = (
            ["STRING"] if field.dataType == TEXT else ["ARRAY<STRING>", "ARRAY<VOID>"]
        )
        checks.append(
            get_type(f"$[0].{field.name}").isin("ABSENT", "VOID", *allowed_types)
        )
    return reduce(and_, checks)


def _with_parse_status(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    status: Column,
    parsed_cols: Sequence[str],
) -> DataFrame:
    """Add ``status`` and set the parsed columns of rejected lines to null.

    The result is emitted through a single-element generator. This stops the optimiser from inlining
    the whole parser into downstream ``status`` filters, which would parse each line dozens of times.
    """
    masked_cols = [when(is_accepted(), col(name)).alias(name) for name in parsed_cols]
    parse_result = inline(array(struct("status", *masked_cols)))
    return df.withColumn("status", status).select(*passthrough_cols, parse_result)


def read_news_files(spark: SparkSession, path: str) -> DataFrame:
    """Read news feed lines with per-file line numbers and file modification timestamps."""
    lines_df = _read_numbered_lines(spark, path).withColumnRenamed(
        "modified_at", "received_at"
    )
    return enforce_schema(lines_df, schemas.NEWS_FEED_LINES, path)


@dataclass(frozen=True)
class WatchlistFiles:
    """One publisher's watchlist files. ``published_on`` defaults to a file's modification date."""

    folder: str
    file_format: str
    published_on: date | None = None


def read_watchlist_files(
    spark: SparkSession, sources: Mapping[str, WatchlistFiles]
) -> DataFrame:
    """Read and union the lines of several watchlists; ``sources`` is keyed by dataset name."""
    return union_all(
        _read_numbered_lines(spark, source.folder).select(
            "line_id",
            lit(dataset).alias("dataset"),
            lit(source.file_format).alias("file_format"),
            coalesce(lit(source.published_on), to_date("modified_at")).alias(
                "published_on"
            ),
            "line",
        )
        for dataset, source in sources.items()
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
    )
    return distributed_row_number(
        lines_df, ["file_name"], ["block", "position"], "line_id", "file_lines"
    )
