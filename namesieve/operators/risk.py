"""Risk scores for hits, names and parties, and the lookups that analysts run against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    struct,
    zeroifnull,
)

from namesieve.functions.names import NameRule, has_text, trim_white_space
from namesieve.functions.scores import is_exact, risk_score
from namesieve.operators.joins import lookup_join
from namesieve.operators.matching import Matcher
from namesieve.operators.mentions import normalize_names
from namesieve.operators.ranking import top_rows
from namesieve.operators.reports import combined_coverage_aggregates
from namesieve.runtime import (
    checkpoint,
    measure,
    repartition_for_compute,
    run_concurrently,
)
from namesieve.settings import Settings

_DRILLDOWN_COLUMNS = (
    "risk_rank",
    "entity_norm",
    "match_type",
    "distance",
    "risk_score",
)


def select_export_columns(hits: DataFrame) -> DataFrame:
    """Select the analyst export columns, keeping one row per hit with a non-null name."""
    valid_hits = hits.filter(col("entity_norm").isNotNull())
    return valid_hits.select(
        "entity_norm", "sanction_id", "sanction_name", "match_type", "distance"
    )


def score_matches(matches: DataFrame) -> DataFrame:
    """Add the ``risk_score`` of each match or hit."""
    return matches.withColumn("risk_score", risk_score())


def entity_risk(matches: DataFrame) -> DataFrame:
    """Return each name's maximum risk score across its matches or hits."""
    return matches.groupBy("entity_norm").agg(F.max(risk_score()).alias("risk_score"))


def top_risk_names(risk_scores: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` highest-risk names, ranked in ``risk_rank``."""
    return top_rows(risk_scores, [desc("risk_score"), "entity_norm"], n, "risk_rank")


def risk_drilldown(mentions: DataFrame, matches: DataFrame, n: int = 10) -> DataFrame:
    """Return all hits for the ``n`` highest-risk names, each with its own score.

    ``matches`` holds the resolved matches of the mentioned names. It is filtered to the top names
    before the join with ``mentions``.
    """
    top_names = top_risk_names(entity_risk(matches), n).select(
        "entity_norm", "risk_rank"
    )
    top_matches = score_matches(lookup_join(matches, top_names, "entity_norm"))
    return lookup_join(mentions, top_matches, "entity_norm").select(*_DRILLDOWN_COLUMNS)


def risk_drilldown_from_hits(
    hits: DataFrame, risk_scores: DataFrame, n: int = 10
) -> DataFrame:
    """Build the :func:`risk_drilldown` output from stored hits and per-name ``risk_scores``."""
    top_names = top_risk_names(risk_scores, n).select("entity_norm", "risk_rank")
    return score_matches(lookup_join(hits, top_names, "entity_norm")).select(
        *_DRILLDOWN_COLUMNS
    )


def risk_report(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each request to every party with news hits for its trimmed, lower-cased ``name``.

    An unmatched request keeps one row, with ``risk_score`` and ``hits`` set to 0.
    """
    scored_totals = totals.select(
        col("entity_norm").alias("typed_name"),
        *("sanction_id", "entity_norm", "sanction_name", "match_type", "distance"),
        risk_score().alias("risk_score"),
        col("mentions").alias("hits"),
        *("first_seen", "last_seen"),
    )
    keyed_requests = requests.withColumn(
        "typed_name", _normalize_query_name(col("name"))
    )
    report = lookup_join(keyed_requests, scored_totals, "typed_name", "left").drop(
        "typed_name"
    )
    return report.fillna(0, ["risk_score", "hits"])


def _normalize_query_name(name: Column) -> Column:
    return lower(trim_white_space(name))


def risk_lookup(
    requests: DataFrame, risk_scores: DataFrame, rule: NameRule = NameRule()
) -> DataFrame:
    """Add news risk scores for each ``name``; 0 means no news hits, not that it is unlisted.

    ``risk_score`` joins on the submitted name, only lower-cased and trimmed. ``normalized_score``
    joins on the fully normalized key, which also ignores punctuation and spacing differences.
    """
    name = col("name")
    sized_scores = measure(risk_scores)
    scored = requests
    join_keys = {
        "risk_score": _normalize_query_name(name),
        "normalized_score": rule.key(name),
    }
    for score_col, join_key in join_keys.items():
        lookup = sized_scores.select("entity_norm", col("risk_score").alias(score_col))
        scored = lookup_join(
            scored.withColumn("entity_norm", join_key), lookup, "entity_norm", "left"
        )
    return scored.select(
        *requests.columns,
        *(zeroifnull(score_col).alias(score_col) for score_col in join_keys),
    )


def risk_leaderboard(totals: DataFrame, n: int = 200) -> DataFrame:
    """Return the top ``n`` parties by maximum risk score, then by hit count."""
    parties = totals.groupBy("sanction_id").agg(
        F.max(risk_score()).alias("risk_score"), *combined_coverage_aggregates()
    )
    order_by = [desc("risk_score"), desc("mentions"), "sanction_id"]
    return top_rows(parties, order_by, n, "risk_rank").select(
        "sanction_id", "risk_rank", *parties.columns[1:]
    )


def early_warnings(totals: DataFrame) -> DataFrame:
    """Return names that have vector matches but no exact match, each with its closest party."""
    closest_party = F.min(struct("distance", "sanction_id", "sanction_name"))
    names = totals.groupBy("entity_norm", "mentions", "first_seen", "last_seen").agg(
        closest_party.alias("closest"),
        F.max(risk_score()).alias("risk_score"),
        count("*").alias("matched_ids"),
        bool_or(is_exact()).alias("is_listed"),
    )
    return names.filter(~col("is_listed")).select(
        "entity_norm",
        "closest.sanction_id",
        "closest.sanction_name",
        "risk_score",
        "matched_ids",
        "mentions",
        "first_seen",
        "last_seen",
    )


def counterparty_screen(
    requests: DataFrame, dictionary: DataFrame, settings: Settings
) -> DataFrame:
    """Match submitted names directly against the watchlist, with no minimum name length.

    Each request gets one row per matched party, or a single row with ``match_type`` ``none``.
    """
    keyed_requests = normalize_names(requests, "name", "entity_norm", settings.names)
    names = (
        keyed_requests.select("entity_norm")
        .filter(has_text(col("entity_norm")))
        .distinct()
    )
    matcher, names = run_concurrently(
        requests.sparkSession,
        lambda: Matcher(dictionary, settings),
        lambda: checkpoint(repartition_for_compute(names, "entity_norm")),
    )
    matches = score_matches(matcher.matches(names)).drop(
        "schema", "program_ids", "distance"
    )
    return lookup_join(keyed_requests, matches, "entity_norm", "left").select(
        "request_id",
        col("entity_norm").alias("name_key"),
        "sanction_id",
        "sanction_name",
        coalesce("match_type", lit("none")).alias("match_type"),
        zeroifnull("risk_score").alias("risk_score"),
    )
