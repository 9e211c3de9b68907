"""Tests for match keys and the name filter, using deliberately messy synthetic names."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from namesieve import NameRule, Quota, Settings
from namesieve.functions.names import (
    WHITE_SPACE,
    name_key,
    compute_shard_id,
    unicode_key,
)
from namesieve.operators.audits import match_unicode
from namesieve.operators.dictionary import build_name_dictionary
from namesieve.operators.mentions import (
    extract_entity_mentions,
    extract_normalized_items,
)
from tests.support import (
    article,
    to_multiset,
    frame,
    news,
    reference_key,
    reference_unicode_key,
    watchlist,
)

NORMALIZATION_CASES = [
    ("Marko Velten,10", "marko velten", True),
    ("  MARCO \t VELTEN\xa0", "marco velten", True),
    ("Anna-Lena Dorsch,3", "annalena dorsch", True),
    ("Jürgen Möller", "jrgen mller", True),
    ("Depot 2040", "depot 2040", True),
    ("İlker \N{KELVIN SIGN}aran", "ilker karan", True),
    ("José Velten", "jos velten", False),
    ("Stone & River,30", "stone  river", False),
    ("Norvik Shipping .", "norvik shipping ", False),
    ("Norvik\xa0Shipping", "norvikshipping", False),
    ("Bank of Norvik", "bank of norvik", False),
    ("Velten, Marko,10", "velten", False),
    ("Анна Дорш", " ", False),
    (",9", "", False),
]

RAW_NAMES = st.lists(
    st.text(
        WHITE_SPACE + "aZ09 -&.'éßİΣДم²ﬁ\x1f\N{COMBINING ACUTE ACCENT}😀", max_size=12
    ),
    min_size=50,
    max_size=100,
)


def test_list_items_are_normalized_and_filtered(spark):
    articles_df = news(
        spark,
        article("a", persons=";".join(item for item, _, _ in NORMALIZATION_CASES)),
    )
    assert to_multiset(
        extract_normalized_items(articles_df), "entity_norm"
    ) == to_multiset((key,) for _, key, _ in NORMALIZATION_CASES)
    valid_keys = [(key,) for _, key, is_valid in NORMALIZATION_CASES if is_valid]
    assert to_multiset(
        extract_entity_mentions(articles_df), "entity_norm"
    ) == to_multiset(valid_keys)


def test_newline_drops_an_item_only_if_it_precedes_the_comma(spark):
    articles_df = news(spark, article("a", orgs="Norvik\nShipping,1;Olsen Freight,\n2"))
    (mention,) = extract_entity_mentions(articles_df).collect()
    assert (mention.entity_type, mention.entity_raw) == ("org", "Olsen Freight")


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(names=RAW_NAMES)
def test_keys_match_reference_implementations(spark, names):
    names_df = frame(spark, "name string", zip(names))
    keys_df = names_df.select(name_key(col("name")), unicode_key(col("name")))
    assert to_multiset(keys_df) == to_multiset(
        (reference_key(name), reference_unicode_key(name)) for name in names
    )


def test_very_long_name_is_not_truncated(spark):
    name = " ".join(["Word"] * 200_000)
    (mention,) = extract_entity_mentions(
        news(spark, article("a", persons=name))
    ).collect()
    assert mention.entity_norm == name.lower()


def test_relaxed_name_rule_accepts_short_and_non_latin_names(spark):
    articles_df = news(
        spark, article("a", persons="Li Wen;Tarvel;Анна Дорш;José Velten;X")
    )
    rule = NameRule(min_tokens=1, min_token_length=2, keep_scripts=True)
    keys = {
        row.entity_norm for row in extract_entity_mentions(articles_df, rule).collect()
    }
    assert keys == {"li wen", "tarvel", "анна дорш", "jose velten"}


def test_dictionary_keeps_null_blank_and_duplicate_names(spark):
    watchlist_df = watchlist(
        spark, ("W1", None, None, "A, B|\xa0A, B ;;| "), ("W2", None, " ", None)
    )
    assert to_multiset(
        build_name_dictionary(watchlist_df), "id", "original_name", "norm_name"
    ) == {
        ("W1", None, None): 1,
        ("W1", "A, B", "a b"): 2,
        ("W2", " ", ""): 1,
    }


def test_unicode_matches_fold_accents_but_do_not_transliterate(spark):
    articles_df = news(
        spark,
        article(
            "a",
            persons="JÜRGEN\nMÖLLER,1;Ju\N{COMBINING DIAERESIS}rgen-Moller;.;Anna Dorsh",
        ),
        article("a", orgs="анна  дорш"),
        article("b", persons="Jurgen Moller;"),
    )
    watchlist_df = watchlist(
        spark,
        ("W1", None, "Jürgen Möller", "Jurgen Moller;&"),
        ("W2", None, None, "Анна Дорш"),
    )
    assert to_multiset(match_unicode(articles_df, watchlist_df)) == to_multiset(
        [("jurgen moller", "W1", 3, 2), ("анна дорш", "W2", 1, 1)]
    )


def test_shard_is_the_md5_prefix_modulo_the_shard_count(spark):
    names = ["", "marko velten", "анна"]
    shards_df = frame(spark, "name string", zip(names)).select(
        compute_shard_id(col("name"), 40)
    )
    prefixes = [hashlib.md5(name.encode()).hexdigest()[:8] for name in names]
    assert to_multiset(shards_df) == to_multiset(
        (int(prefix, 16) % 40,) for prefix in prefixes
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (Settings, {"window_days": -1}),
        (Settings, {"neighbours": 0}),
        (Settings, {"max_distance": 2.5}),
        (Settings, {"probe_fraction": 0.0}),
        (Quota, {"per_shard": 0}),
        (NameRule, {"min_tokens": 0}),
    ],
)
def test_invalid_settings_are_rejected(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
