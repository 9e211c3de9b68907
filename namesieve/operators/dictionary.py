"""Build a name dictionary from watchlist entries, with one row per name variant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    lit,
    split,
    struct,
    to_json,
    transform,
    xxhash64,
)

from namesieve.functions.names import NameRule, trim_white_space
from namesieve.operators.mentions import normalize_names
from namesieve.sources.schemas import WATCHLIST

ALIAS_SEPARATORS = "[;|]"

# Watchlist columns carried over to every name variant by default.
ENTRY_COLUMNS = ("id", "schema", "program_ids", "dataset")


def _parse_aliases() -> Column:
    aliases = split(coalesce("aliases", lit("")), ALIAS_SEPARATORS)
    return array_remove(transform(aliases, trim_white_space), "")


def explode_aliases(watchlist: DataFrame) -> DataFrame:
    """Return one row per trimmed, non-empty ``alias``. Commas are not treated as separators."""
    return watchlist.select(*ENTRY_COLUMNS, explode(_parse_aliases()).alias("alias"))


def build_name_dictionary(
    watchlist: DataFrame,
    rule: NameRule = NameRule(),
    keep_cols: Sequence[str] = ENTRY_COLUMNS,
) -> DataFrame:
    """Return one row per primary name and alias, as ``original_name`` and its key ``norm_name``.

    Null, short and duplicate names are all retained, because the watchlist is used as published.
    """
    name_variants = concat(array("name"), _parse_aliases())
    exploded = watchlist.select(
        *keep_cols, explode(name_variants).alias("original_name")
    )
    return normalize_names(exploded, "original_name", "norm_name", rule)


def listed_names(dictionary: DataFrame) -> DataFrame:
    """Return the dictionary's distinct normalized names as ``entity_norm``."""
    return dictionary.select(col("norm_name").alias("entity_norm")).dropna().distinct()


def get_listed_parties(dictionary: DataFrame) -> DataFrame:
    """Return the distinct (normalized name, party) pairs as ``entity_norm`` and ``sanction_id``."""
    pairs = dictionary.select(
        col("norm_name").alias("entity_norm"), col("id").alias("sanction_id")
    )
    return pairs.dropna().distinct()


def watchlist_fingerprint(watchlist: DataFrame) -> str:
    """Compute an order-independent digest of the watchlist's rows."""
    row_hash = xxhash64(to_json(struct(*sorted(WATCHLIST.names)))).cast(
        "decimal(38, 0)"
    )
    return str(watchlist.agg(F.sum(row_hash)).first()[0])
