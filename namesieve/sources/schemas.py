"""Input schema definitions and schema validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_add, unix_micros
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
VECTOR = ArrayType(DOUBLE)


def columns(*parts: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by the named columns."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in types.items()]
    )


NEWS = columns(
    gkgrecordid=TEXT,
    doc_id=TEXT,
    d=DATE,
    dt=TIME,
    source_name=TEXT,
    tone=TEXT,
    persons=TEXT,
    orgs=TEXT,
    locations=TEXT,
    themes=TEXT,
    text_stub=TEXT,
    avg_tone=DOUBLE,
    url=TEXT,
)
NEWS_FEED_LINES = columns(line_id=LONG, file_name=TEXT, received_at=TIME, line=TEXT)

WATCHLIST = columns(
    id=TEXT, schema=TEXT, name=TEXT, aliases=TEXT, program_ids=TEXT, dataset=TEXT
)
CHANGE_STAMP = columns(change_id=LONG, changed_at=TIME, op=TEXT)
WATCHLIST_CHANGES = columns(CHANGE_STAMP, WATCHLIST)
WATCHLIST_FEED_LINES = columns(
    line_id=LONG, dataset=TEXT, file_format=TEXT, published_on=DATE, line=TEXT
)

NAME_VARIANT = columns(
    schema=TEXT, program_ids=TEXT, dataset=TEXT, original_name=TEXT, norm_name=TEXT
)
DICTIONARY = columns(columns(id=TEXT), NAME_VARIANT)

LEXICON = columns(entity_norm=TEXT)
NAME_VECTORS = columns(doc_id=TEXT, entity_norm=TEXT, embedding=VECTOR)
TEXT_VECTORS = columns(content=TEXT, embedding=VECTOR)
DICTIONARY_VECTORS = columns(columns(doc_id=TEXT), NAME_VARIANT, embedding=VECTOR)

MATCHES = columns(
    entity_norm=TEXT,
    sanction_id=TEXT,
    sanction_name=TEXT,
    schema=TEXT,
    program_ids=TEXT,
    match_type=TEXT,
    distance=DOUBLE,
)
_RAW_ENTITY = columns(entity_type=TEXT, entity_raw=TEXT)
HITS = columns(
    columns(gkgrecordid=TEXT, d=DATE, url=TEXT, source_name=TEXT), _RAW_ENTITY, MATCHES
)

LOOKUP_REQUESTS = columns(request_id=LONG, requested_at=TIME, desk=TEXT, name=TEXT)
MATCH_REVIEWS = columns(
    review_id=LONG,
    opened_at=TIME,
    entity_raw=TEXT,
    entity_type=TEXT,
    sanction_id=TEXT,
    is_match=BooleanType(),
)

# Maps a declared type to an alternative that other writers commonly use and that casts losslessly.
_COMPATIBLE_TYPES = {
    "bigint": "int",
    "double": "float",
    "array<double>": "array<float>",
    "timestamp_ntz": "timestamp",
}


def mentions(article_columns: Sequence[str]) -> StructType:
    """Return the mentions schema, including the given article columns."""
    return columns(
        StructType([NEWS[name] for name in article_columns]), _RAW_ENTITY, LEXICON
    )


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def enforce_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the declared columns in order; raise ``SchemaError`` if any is missing or mistyped.

    Column names are matched case-insensitively. Timezone-aware timestamps are converted to
    ``timestamp_ntz`` in UTC.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    select_cols, errors = [], []
    for field in schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual == expected:
            select_cols.append(field.name)
        elif actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != _COMPATIBLE_TYPES.get(expected):
            errors.append(f"{field.name} is {actual}, not {expected}")
        elif actual == "timestamp":
            epoch = lit("1970-01-01").cast(TIME)
            utc_timestamp = timestamp_add("MICROSECOND", unix_micros(field.name), epoch)
            select_cols.append(utc_timestamp.alias(field.name))
        else:
            select_cols.append(col(field.name).cast(field.dataType).alias(field.name))
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    return df.select(*select_cols)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)
