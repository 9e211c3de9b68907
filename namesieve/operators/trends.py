"""Trends in news coverage of watchlist parties over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    split,
    to_date,
    transform,
    trim,
    trunc,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from namesieve.functions.scores import is_exact, risk_score

# Sketches of 2^12 buckets take about 2 KB and have a standard error of 1.6%.
_SKETCH_BITS = 12

# A gap longer than this between a party's hits starts a new burst.
BURST_GAP = "INTERVAL 24 HOURS"


def daily_spikes(
    daily_hits: DataFrame, start: date, end: date, days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Compare daily hits from ``start`` to ``end`` with the mean of the prior ``days`` days."""
    calendar = daily_hits.sparkSession.range(1, numPartitions=1).select(
        explode(sequence(lit(start), lit(end))).alias("d")
    )
    filled = calendar.join(daily_hits, "d", "left").select(
        "d", zeroifnull("hits").alias("hits")
    )
    # One row per calendar date, so the single window partition is small at any data size.
    trailing_sum = F.sum("hits").over(Window.orderBy("d").rowsBetween(-days, -1))
    rolling = filled.withColumn(
        "before", when(col("d") >= start + timedelta(days), trailing_sum)
    )
    return rolling.select(
        "d",
        "hits",
        (col("before") / days).alias("baseline"),
        coalesce(_exceeds_baseline(days, factor), lit(False)).alias("is_spike"),
    )


def party_spikes(
    hits: DataFrame,
    start: date,
    end: date,
    days: int = 7,
    factor: float = 2.0,
    min_hits: int = 5,
) -> DataFrame:
    """Return the dates when a party's hits spike above its mean over the prior ``days`` days."""
    daily_hits = hits.groupBy("sanction_id", "d").agg(count("*").alias("hits"))
    lookback = (
        Window.partitionBy("sanction_id")
        .orderBy(unix_date("d"))
        .rangeBetween(-days, -1)
    )
    return (
        daily_hits.withColumn("before", zeroifnull(F.sum("hits").over(lookback)))
        .filter(col("d").between(start + timedelta(days), end))
        .filter((col("hits") >= min_hits) & _exceeds_baseline(days, factor))
        .select("sanction_id", "d", "hits", (col("before") / days).alias("baseline"))
    )


def _exceeds_baseline(days: int, factor: float) -> Column:
    # Multiply instead of dividing to avoid rounding errors for counts exactly on the threshold.
    return col("hits") * days > col("before") * factor


def program_exposure(hits: DataFrame) -> DataFrame:
    """Aggregate hits, parties, articles and total risk per sanctions programme and week."""
    program_ids = array_distinct(
        transform(split("program_ids", ";"), lambda x: trim(x))
    )
    # Scores have nine decimal places. Summing them as decimals makes the total order-independent.
    score = risk_score().cast("decimal(10, 9)")
    return (
        hits.withColumn("program_id", explode(array_remove(program_ids, "")))
        .groupBy("program_id", trunc("d", "week").alias("week_start"))
        .agg(
            count("*").alias("hits"),
            count_if(is_exact()).alias("exact_hits"),
            count_distinct("sanction_id").alias("parties"),
            count_distinct("gkgrecordid").alias("articles"),
            F.sum(score).cast("double").alias("risk_sum"),
        )
    )


def daily_party_hits(hits: DataFrame) -> DataFrame:
    """Aggregate ``hits``, ``exact_hits`` and the maximum ``risk_score`` per date and party."""
    return hits.groupBy("d", "sanction_id").agg(
        count("*").alias("hits"),
        count_if(is_exact()).alias("exact_hits"),
        F.max(risk_score()).alias("risk_score"),
    )


def merge_daily_party_hits(partial_counts: DataFrame) -> DataFrame:
    """Merge partial :func:`daily_party_hits` aggregates computed from disjoint sets of articles."""
    return partial_counts.groupBy("d", "sanction_id").agg(
        F.sum("hits").alias("hits"),
        F.sum("exact_hits").alias("exact_hits"),
        F.max("risk_score").alias("risk_score"),
    )


def daily_burst_spans(hits: DataFrame) -> DataFrame:
    """Return the time span of each party's hits for each calendar day of ``dt``.

    A gap within one day cannot end a burst, so even a heavily skewed party can be pre-aggregated
    to one row per day before sorting.
    """
    timestamped_hits = hits.filter(col("dt").isNotNull())
    spans = timestamped_hits.groupBy("sanction_id", to_date("dt").alias("day")).agg(
        F.min("dt").alias("first_at"),
        F.max("dt").alias("last_at"),
        count("*").alias("hits"),
        F.max(risk_score()).alias("risk_score"),
    )
    return spans.drop("day")


def merge_bursts(spans: DataFrame) -> DataFrame:
    """Merge each party's spans, or existing bursts, that overlap or lie within ``BURST_GAP``."""
    window = Window.partitionBy("sanction_id").orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "after_pause", col("first_at") > prev_max_end + expr(BURST_GAP)
    )
    numbered = flagged.withColumn("burst_no", count_if("after_pause").over(window))
    bursts = numbered.groupBy("sanction_id", "burst_no").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("hits").alias("hits"),
        F.max("risk_score").alias("risk_score"),
    )
    return bursts.drop("burst_no")


def daily_reach(hits: DataFrame) -> DataFrame:
    """Return ``hits`` and HyperLogLog sketches of ``urls`` and ``sources`` per party and date."""

    def build_sketch(column: str) -> Column:
        # Sketches ignore empty strings, so hash the values first to count them.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, _SKETCH_BITS)

    return hits.groupBy("sanction_id", "d").agg(
        count("*").alias("hits"),
        build_sketch("url").alias("urls"),
        build_sketch("source_name").alias("sources"),
    )


def party_reach(
    summaries: DataFrame, run_date: date, windows: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Return each party's hits and approximate distinct URLs and sources over trailing windows."""
    return (
        summaries.withColumn("window_days", explode(lit(list(windows))))
        .filter(col("d") >= date_sub(lit(run_date), "window_days"))
        .groupBy("sanction_id", "window_days")
        .agg(
            F.sum("hits").alias("hits"),
            hll_sketch_estimate(hll_union_agg("urls")).alias("urls"),
            hll_sketch_estimate(hll_union_agg("sources")).alias("sources"),
        )
    )
