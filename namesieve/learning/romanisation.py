"""Learn a character-level transliteration to Latin script from a watchlist's aliases."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_distinct,
    desc,
    inline,
    regexp_replace,
    split,
)

from namesieve.functions.names import NameRule
from namesieve.operators.dictionary import build_name_dictionary
from namesieve.operators.mentions import normalize_names
from namesieve.operators.ranking import top_per_group
from namesieve.vectors.models import Encoder, TrigramModel

# Minimum number of distinct spellings required to accept a character mapping.
_MIN_SUPPORT = 2


@dataclass(frozen=True)
class RomanisingModel:
    """Trigram count model that first maps ``foreign`` characters to their ``latin`` equivalents.

    Spellings of a name in different scripts get similar vectors. Semantics are not captured.
    """

    foreign: str
    latin: str
    dimension = TrigramModel.dimension

    @property
    def name(self) -> str:
        digest = hashlib.sha256((self.foreign + self.latin).encode()).hexdigest()
        return f"romanised-trigrams-{digest[:16]}"

    def load(self) -> Encoder:
        table = str.maketrans(self.foreign, self.latin)
        encode = TrigramModel().load()
        return lambda texts: encode([text.translate(table) for text in texts])


def train_romanisation_model(watchlist: DataFrame) -> RomanisingModel:
    """Map each non-ASCII character to the Latin letter it most often aligns with.

    Aliases are aligned with primary names that have the same word lengths. The result has at most
    one entry per Unicode letter, regardless of the size of the watchlist.
    """
    rule = NameRule(keep_scripts=True)
    spellings = normalize_names(
        build_name_dictionary(watchlist, rule, ["name"]), "name", "primary", rule
    )

    def word_shape(col_name: str) -> Column:
        return regexp_replace(col_name, "[^ ]", "x")

    char_pairs = arrays_zip(split("norm_name", ""), split("primary", ""))
    pair_counts = (
        spellings.filter(word_shape("norm_name") == word_shape("primary"))
        .select("norm_name", inline(char_pairs).alias("foreign", "latin"))
        .filter(col("foreign").rlike(r"\P{ASCII}") & col("latin").rlike("[a-z]"))
        .groupBy("foreign", "latin")
        .agg(count_distinct("norm_name").alias("evidence"))
        .filter(col("evidence") >= _MIN_SUPPORT)
    )
    table = sorted(
        top_per_group(pair_counts, ["foreign"], [desc("evidence"), "latin"]).collect()
    )
    return RomanisingModel(
        "".join(r.foreign for r in table), "".join(r.latin for r in table)
    )
