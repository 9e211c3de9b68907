"""Find members that co-occur in at least two articles, avoiding join explosion on wide articles.

An article's width is its member count. An article can name hundreds of people or be syndicated many
times, and a reused record ID can group any number of names. These wide articles are pruned before
the join, without losing any pairs:

1. Wide articles with identical members are deduplicated to two, weighted to cover all copies.
2. Each member's widest article is deferred (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE
   2006). Two members that share two articles still join on the narrower of the two.
3. A wide article now contains only members that also appear in a wider one. The widest article
   overall becomes empty, regardless of its size, and the rest are split by salting the join key.
4. A pair can share only the narrower of its two deferred articles, which one lookup join checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from namesieve.operators.joins import lookup_join
from namesieve.runtime import ROWS_PER_TASK, SizedDataFrame, checkpoint, measure

# Articles with up to this many members are joined directly, at a bounded cost per member.
MAX_NARROW_ARTICLE_WIDTH = 32

_MEMBERSHIP_COLUMNS = ("article", "member", "side")


def find_cooccurring_pairs(
    left: DataFrame, right: DataFrame | None = None, weight: Column | None = None
) -> DataFrame:
    """Find pairs of members that share at least two articles.

    Returns ``left``, ``right``, the ``shared`` article count and those articles' total ``weight``.

    Both inputs must be unique by ``article`` and ``member``. If ``right`` is omitted, ``left`` is
    self-joined and each pair appears once, with the smaller member on the left. ``weight`` defaults
    to 1 per article; articles with the same members must have the same weight.
    """
    weight = (lit(1.0) if weight is None else weight).alias("weight")
    members = left.select("article", "member", weight, lit("left").alias("side"))
    if right is not None:
        members = members.union(right.select("article", "member", weight, lit("right")))
    other_side = "left" if right is None else "right"

    members = _deduplicate_wide_articles(members)
    wide_members = measure(members.filter(isnotnull("width")))
    widest_article = F.max(struct("width", "article")).alias("aside")
    deferred = measure(wide_members.frame.groupBy("side", "member").agg(widest_article))
    pairs = _count_direct_pairs(members, wide_members, deferred, other_side)
    return _add_deferred_counts(pairs, wide_members, deferred, other_side).filter(
        col("shared") >= 2
    )


def fingerprint_article_sets(members: DataFrame) -> DataFrame:
    """Fingerprint each member's article set with its size and a 128-bit digest.

    Returns ``member`` and an ``articles`` struct, whose ``number`` field holds the size. Members
    with the same fingerprint form the same pairs, so callers can process one representative.
    """
    digests = (
        bit_xor(xxhash64(lit(half), "article")).alias(half) for half in ("low", "high")
    )
    fingerprint = struct(count("*").alias("number"), *digests)
    return members.groupBy("member").agg(fingerprint.alias("articles"))


def _deduplicate_wide_articles(members: DataFrame) -> DataFrame:
    """Keep at most two wide articles per distinct member set.

    Adds ``copies``, the number of articles each one represents, and scales ``weight`` by it. Also
    adds ``width``, which is null for narrow articles.
    """
    fingerprint_aggs = {
        "width": count("*"),
        "digest": bit_xor(xxhash64("side", "member")),
        "second_digest": bit_xor(xxhash64("member", "side")),
    }
    articles = members.groupBy("article").agg(
        *(expr.alias(name) for name, expr in fingerprint_aggs.items())
    )
    wide_articles = checkpoint(articles.filter(col("width") > MAX_NARROW_ARTICLE_WIDTH))
    duplicate_groups = wide_articles.groupBy(*fingerprint_aggs).agg(
        F.min("article").alias("first"),
        F.max("article").alias("last"),
        count("*").alias("all"),
    )
    copies = (
        when(col("article") == col("first"), 1)
        .when(col("article") == col("last"), col("all") - 1)
        .otherwise(0)
    )
    copy_counts = lookup_join(
        wide_articles, duplicate_groups, list(fingerprint_aggs)
    ).withColumn("copies", copies)
    joined = lookup_join(
        members, copy_counts.select("article", "width", "copies"), "article", "left"
    )
    deduplicated = joined.fillna({"copies": 1}).filter(col("copies") > 0)
    return deduplicated.withColumn("weight", col("weight") * col("copies"))


def _count_direct_pairs(
    members: DataFrame,
    wide_members: SizedDataFrame,
    deferred: SizedDataFrame,
    other_side: str,
) -> DataFrame:
    deferred_keys = deferred.select("side", "member", "aside.article")
    remaining = lookup_join(
        wide_members.frame, deferred_keys, _MEMBERSHIP_COLUMNS, "left_anti"
    )
    num_salts = ceil(F.pow(count("*"), 2) / ROWS_PER_TASK.of(members.sparkSession))
    salt_counts = remaining.groupBy("article").agg(
        least(num_salts, count("*")).alias("slices")
    )
    pruned = lookup_join(members, deferred_keys, _MEMBERSHIP_COLUMNS, "left_anti")
    pruned = lookup_join(
        pruned, salt_counts.filter(col("slices") > 1), "article", "left"
    )
    pruned = pruned.fillna({"slices": 1})

    left = pruned.filter(col("side") == "left").select(
        "article",
        "copies",
        "weight",
        col("member").alias("left"),
        pmod(xxhash64("member"), "slices").alias("slice"),
    )
    right = pruned.filter(col("side") == other_side).select(
        "article",
        col("member").alias("right"),
        explode(sequence(lit(0).cast("long"), col("slices") - 1)).alias("slice"),
    )
    pairs = left.join(right.hint("merge"), ["article", "slice"])
    if other_side == "left":
        pairs = pairs.filter(col("left") < col("right"))
    return pairs.groupBy("left", "right").agg(
        F.sum("copies").alias("direct_copies"), F.sum("weight").alias("direct_weight")
    )


def _add_deferred_counts(
    pairs: DataFrame,
    wide_members: SizedDataFrame,
    deferred: SizedDataFrame,
    other_side: str,
) -> DataFrame:
    for member_col, side in (("left", "left"), ("right", other_side)):
        deferred_article = col("aside").alias(f"{member_col}_aside")
        lookup = deferred.select(
            "side", col("member").alias(member_col), deferred_article
        )
        pairs = lookup_join(
            pairs.withColumn("side", lit(side)), lookup, ["side", member_col], "left"
        )

    # The member that deferred the narrower article is known to be in it, so look up the other one.
    left_is_narrower = col("left_aside") <= col("right_aside")
    keyed_pairs = pairs.withColumns(
        {
            "article": least("left_aside", "right_aside")["article"],
            "member": when(left_is_narrower, col("right")).when(
                ~left_is_narrower, col("left")
            ),
            "side": when(left_is_narrower, other_side).otherwise("left"),
        }
    )
    return lookup_join(keyed_pairs, wide_members, _MEMBERSHIP_COLUMNS, "left").select(
        "left",
        "right",
        (col("direct_copies") + zeroifnull("copies")).alias("shared"),
        (col("direct_weight") + zeroifnull("weight")).alias("weight"),
    )
