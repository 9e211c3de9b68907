"""Tests for the operators that mitigate data skew by spreading hot keys across tasks."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, count_distinct, expr, lead, row_number

from namesieve.operators.joins import SALT_COLUMN, HotKeys, lookup_join
from namesieve.operators.pairs import MAX_NARROW_ARTICLE_WIDTH, find_cooccurring_pairs
from namesieve.operators.ranking import distributed_lead, distributed_row_number
from tests.support import to_multiset, frame


@pytest.fixture(scope="module")
def skewed(spark):
    key = expr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 50) END"
    )
    return spark.range(600, numPartitions=8).withColumn("key", key)


def members(spark, articles):
    rows = [(f"a{i}", member) for i, names in enumerate(articles) for member in names]
    return frame(spark, "article string, member string", rows)


def generate_articles(seed):
    rng = random.Random(seed)
    names = [f"n{i}" for i in range(90)]
    widths = [
        1,
        2,
        3,
        3,
        5,
        8,
        8,
        MAX_NARROW_ARTICLE_WIDTH,
        MAX_NARROW_ARTICLE_WIDTH + 1,
        40,
        40,
        55,
        70,
    ]
    articles = [rng.sample(names, width) for width in widths]
    return articles + articles[-4:-3] * 3 + articles[-1:]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, how, any_size):
    lookup_df = frame(
        spark, "key string, value int", [("hot", 1), ("hot", 2), ("2", 3), (None, 4)]
    )
    assert to_multiset(lookup_join(skewed, lookup_df, "key", how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_salts_only_hot_keys_even_with_duplicate_rows(skewed, as_if_large):
    keys_df = skewed.select("key")
    salted_df = HotKeys(keys_df, ["key"]).scatter(keys_df)
    salt_counts = dict(
        salted_df.groupBy("key").agg(count_distinct(SALT_COLUMN)).collect()
    )
    assert salt_counts.pop("hot") == salt_counts.pop(None) == 8
    assert set(salt_counts.values()) == {1}


def test_distributed_row_number_and_lead_match_window_functions(skewed, any_size):
    df = skewed.dropna()
    window = Window.partitionBy("key").orderBy("id")
    group_size = count("*").over(Window.partitionBy("key"))
    row_number_df = df.select("*", group_size, row_number().over(window))
    assert to_multiset(
        distributed_row_number(df, ["key"], ["id"], "number", "size")
    ) == to_multiset(row_number_df)
    lead_df = df.select("*", lead("id").over(window))
    assert to_multiset(
        distributed_lead(df, ["key"], ["id"], "id", "next")
    ) == to_multiset(lead_df)


def test_cooccurring_pairs_match_brute_force(spark, any_size):
    articles = generate_articles(1)
    pair_counts = Counter()
    weights = Counter()
    for names in articles:
        for pair in combinations(sorted(names), 2):
            pair_counts[pair] += 1
            weights[pair] += len(names)
    width = count("*").over(Window.partitionBy("article"))
    members_df = members(spark, articles).withColumn("n", width)
    pairs_df = find_cooccurring_pairs(members_df, weight=col("n"))
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, n, weights[pair]) for pair, n in pair_counts.items() if n >= 2
    )


def test_bipartite_pairs_match_brute_force(spark):
    left = [names[:4] for names in generate_articles(2)]
    right = generate_articles(3)
    pair_counts = Counter(
        pair for sides in zip(left, right) for pair in product(*sides)
    )
    pairs_df = find_cooccurring_pairs(members(spark, left), members(spark, right))
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, n, n) for pair, n in pair_counts.items() if n >= 2
    )


def test_avoids_pair_explosion_on_wide_and_syndicated_articles(spark):
    # A naive self-join on these would produce 5 billion and 100 million pairs, respectively.
    wide_df = spark.range(100_000).selectExpr(
        "'giant' AS article", "string(id) AS member"
    )
    syndicated_df = spark.range(2_000_000).selectExpr(
        "string(id DIV 100)", "concat('guest', id % 100)"
    )
    narrow_df = members(spark, [["1", "2"], ["3", "elsewhere"]])
    pairs_df = find_cooccurring_pairs(wide_df.union(syndicated_df).union(narrow_df))
    assert to_multiset(pairs_df, "shared") == {(2,): 1, (20_000,): 4950}
