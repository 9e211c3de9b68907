"""Column expressions that normalise raw names into match keys."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    btrim,
    conv,
    length,
    lit,
    lower,
    md5,
    octet_length,
    regexp_replace,
    split,
    substring,
    trim,
    when,
)

# The characters that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Patterns for the whitespace that name_key collapses and the characters it removes. \p{Alnum}
# covers ASCII letters and digits; the JVM matches it several times faster than equivalent ranges.
WHITESPACE_PATTERN = r"[ \t\n\f\r]+"
NON_KEY_CHAR_PATTERN = r"[^\p{Alnum} ]"

# Possessive quantifiers keep the regex engine from recursing on very long strings.
_ALNUM_WORDS_PATTERN = r"\A\p{Alnum}++(?: \p{Alnum}++)*+\z"


def trim_white_space(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` strips plain spaces only."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Return true unless the text is null, empty or all spaces."""
    return text.isNotNull() & (trim(text) != "")


def name_key(name: Column) -> Column:
    """Collapse and trim whitespace, lowercase, then keep only ``a-z``, digits and spaces.

    Characters are removed last, so ``Stone & River`` keeps two spaces. Accented letters are
    dropped. Most names are plain alphanumeric words and take a fast path that only lowercases.
    """
    trimmed = trim_white_space(regexp_replace(name, WHITESPACE_PATTERN, " "))
    normalised = regexp_replace(lower(trimmed), NON_KEY_CHAR_PATTERN, "")
    return when(name.rlike(_ALNUM_WORDS_PATTERN), lower(name)).otherwise(normalised)


def unicode_key(name: Column) -> Column:
    """Build a key that folds accents, keeps every script and turns punctuation into single spaces.

    Spark has no Unicode decomposition, so a Python UDF is used, but only for non-ASCII names.
    """
    is_ascii = octet_length(name) == length(name)
    fold_udf = arrow_udf(_fold_accents_and_case, "string")
    folded = when(is_ascii, lower(name)).otherwise(fold_udf(when(~is_ascii, name)))
    return trim(regexp_replace(folded, r"[^\p{L}\p{N}]+", " "))


def _fold_accents_and_case(names: pa.Array) -> pa.Array:
    def fold_name(name: str) -> str:
        decomposed = unicodedata.normalize("NFKD", name)
        return "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        ).lower()

    return pa.array(
        [name and fold_name(name) for name in names.to_pylist()], pa.string()
    )


def tokens(key: Column) -> Column:
    """Split a key into its non-empty tokens."""
    return array_remove(split(key, " "), "")


def compute_shard_id(name: Column, num_shards: int) -> Column:
    """Return a stable shard id: the first 8 hex digits of the name's MD5, modulo ``num_shards``."""
    return (conv(substring(md5(name), 1, 8), 16, 10).cast("long") % num_shards).cast(
        "int"
    )


@dataclass(frozen=True)
class NameRule:
    """Rules for building match keys and deciding which news names are specific enough to screen.

    One short token (``al``, ``of``, ``ltd``, an initial) disqualifies a whole name. This reduces
    noise at the cost of some true matches, which the ``find_filtered_out_matches`` report lists.
    """

    min_tokens: int = 2
    min_token_length: int = 4
    keep_scripts: bool = False

    def __post_init__(self) -> None:
        if self.min_tokens < 1 or self.min_token_length < 1:
            raise ValueError("min_tokens and min_token_length must be at least 1")

    def key(self, name: Column) -> Column:
        return unicode_key(name) if self.keep_scripts else name_key(name)

    def is_screenable(self, key: Column) -> Column:
        """Return true if the key has enough tokens and all are long enough; false for null."""
        token_pattern = f"[^ ]{{{self.min_token_length},}}+"
        pattern = rf"\A{token_pattern}(?: {token_pattern}){{{self.min_tokens - 1},}}+\z"
        return key.isNotNull() & key.rlike(pattern)
