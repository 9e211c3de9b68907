"""Metrics for tuning a model's distance cutoff."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from namesieve.functions.names import has_text
from namesieve.functions.scores import is_exact
from namesieve.operators.embedding import embed_text
from namesieve.operators.joins import lookup_join, union_all
from namesieve.operators.mentions import normalize_names
from namesieve.operators.neighbours import NeighbourSearch, QuerySteps
from namesieve.runtime import checkpoint, repartition_for_compute
from namesieve.settings import Settings
from namesieve.vectors.block_search import CELL, CELLS, Ranking

# Bin edges of the distance histogram.
BAND_EDGES = (0.0, 0.05, 0.10, 0.15, 0.20, 0.22, 0.30, math.inf)


def distance_histogram(
    neighbours: DataFrame,
    max_distance: float,
    edges: Sequence[float] = BAND_EDGES,
    total: int | None = None,
) -> DataFrame:
    """Count the ``neighbours``, and the ``matches`` among them, in each half-open distance bin.

    Matches are limited by the cutoff; neighbours show what a higher cutoff would include. If the
    ``total`` neighbour count is given, non-matches in the last bin may be omitted from the input.
    """
    distance, bins = col("distance"), []
    omitted_count = 0 if total is None else total - F.count("*")
    for bin_no, (low, high) in enumerate(pairwise(edges), 1):
        in_bin = (distance >= low) & (distance < high)
        upper = "+∞" if math.isinf(high) else f"{high:.2f}"
        count = count_if(in_bin) + (omitted_count if high == edges[-1] else 0)
        bins.append(
            struct(
                lit(bin_no).alias("bin_no"),
                lit(f"[{low:.2f},{upper})").alias("label"),
                count_if(in_bin & (distance <= max_distance)).alias("matches"),
                count.alias("neighbours"),
            )
        )
    return neighbours.agg(array(*bins).alias("bands")).select(inline("bands"))


def distance_quantiles(
    neighbours: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate distance percentiles per neighbour rank, to within 1/10,000 of the rows."""
    estimates = percentile_approx(
        "distance", [pct / 100 for pct in percentiles], 10_000
    )
    rank_stats = neighbours.groupBy("neighbour_rank").agg(
        lit(list(percentiles)).alias("pct"),
        F.count("*").alias("row_count"),
        estimates.alias("distance"),
    )
    exploded = inline(arrays_zip("pct", "distance"))
    return rank_stats.select("neighbour_rank", "row_count", exploded).select(
        *rank_stats.columns
    )


def cutoff_sweep(
    totals: DataFrame, mentions: DataFrame, cutoffs_pct: Sequence[int]
) -> DataFrame:
    """Return the alert volume at each cutoff, given match totals computed at the largest one.

    Each hit, name, party and article is counted once, at the smallest cutoff that includes it, and
    the counts are then summed cumulatively. The cost does not grow with the number of cutoffs.
    """
    matches = totals.withColumn("cutoff_pct", _min_cutoff_pct())

    def get_min_cutoffs(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.min("cutoff_pct").alias("cutoff_pct"))

    names = get_min_cutoffs(matches, "entity_norm")
    min_cutoffs = {
        "matched_names": names,
        "parties": get_min_cutoffs(matches, "sanction_id"),
        "articles": get_min_cutoffs(
            lookup_join(mentions, names, "entity_norm"), "gkgrecordid"
        ),
    }
    hits = matches.select(
        "cutoff_pct",
        col("mentions").alias("hits"),
        when(~is_exact(), col("mentions")).alias("vector_hits"),
    )
    indicators = [
        df.select("cutoff_pct", lit(1).alias(name)) for name, df in min_cutoffs.items()
    ]
    return _cumulative_sums_by_cutoff([hits, *indicators], cutoffs_pct)


def nearest_spellings(
    pairs: DataFrame, dictionary: DataFrame, settings: Settings
) -> DataFrame:
    """Find the party's closest spelling for distinct (``entity_norm``, ``sanction_id``) pairs."""
    spellings = dictionary.filter(has_text(col("norm_name"))).select(
        col("id").alias(CELL), "norm_name"
    )
    embedded = embed_text(spellings.distinct(), settings.model, "norm_name")
    search = NeighbourSearch(
        embedded.filter(size("embedding") > 0), Ranking(1, ("norm_name",))
    )
    queries = pairs.filter(has_text(col("entity_norm"))).withColumn(
        CELLS, array("sanction_id")
    )
    return search.nearest(queries, steps=QuerySteps(settings.model))


def cutoff_precision_recall(
    reviews: DataFrame,
    dictionary: DataFrame,
    settings: Settings,
    cutoffs_pct: Sequence[int] = range(51),
) -> DataFrame:
    """Compute precision and recall at each cutoff, using analyst verdicts as ground truth."""
    verdict = col("is_match")
    normalized = normalize_names(
        reviews.filter(verdict.isNotNull()), "entity_raw", "entity_norm", settings.names
    )
    pairs = normalized.groupBy("entity_norm", "sanction_id").agg(
        count_if(verdict).alias("confirmed"), count_if(~verdict).alias("dismissed")
    )
    pairs = checkpoint(repartition_for_compute(pairs, "entity_norm", "sanction_id"))
    predicted_positives = nearest_spellings(pairs, dictionary, settings).select(
        _min_cutoff_pct().alias("cutoff_pct"),
        col("confirmed").alias("true_pos"),
        col("dismissed").alias("false_pos"),
    )
    verdict_counts = pairs.select(lit(0).alias("cutoff_pct"), "confirmed", "dismissed")
    true_pos = col("true_pos")
    false_pos = col("false_pos")
    return _cumulative_sums_by_cutoff(
        [predicted_positives, verdict_counts], cutoffs_pct
    ).select(
        "cutoff_pct",
        true_pos,
        false_pos,
        (col("confirmed") - true_pos).alias("false_neg"),
        (col("dismissed") - false_pos).alias("true_neg"),
        try_divide(true_pos, true_pos + false_pos).alias("match_precision"),
        try_divide(true_pos, "confirmed").alias("match_recall"),
    )


def _min_cutoff_pct() -> Column:
    return ceil(col("distance").cast("decimal(10, 9)") * 100).cast("int")


def _cumulative_sums_by_cutoff(
    dfs: Sequence[DataFrame], cutoffs_pct: Sequence[int]
) -> DataFrame:
    """Return running totals of the other columns of ``dfs`` at each given ``cutoff_pct``."""
    cutoffs_df = dfs[0].sparkSession.range(1, numPartitions=1)
    cutoffs_df = cutoffs_df.select(explode(lit(list(cutoffs_pct))).alias("cutoff_pct"))
    combined = union_all([cutoffs_df, *dfs])
    # The maximum distance is 2, so the unpartitioned window has at most 201 rows.
    window = Window.orderBy("cutoff_pct")
    count_columns = combined.columns[1:]
    sums = [
        zeroifnull(F.sum(F.sum(name)).over(window)).alias(name)
        for name in count_columns
    ]
    return (
        combined.groupBy("cutoff_pct")
        .agg(*sums)
        .filter(col("cutoff_pct").isin(*cutoffs_pct))
    )
