"""Match triage from analyst reviews, and alert change detection between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from namesieve.functions.names import NameRule
from namesieve.functions.scores import risk_score
from namesieve.operators.joins import lookup_join, union_all
from namesieve.operators.mentions import normalize_names
from namesieve.operators.ranking import distributed_row_number
from namesieve.runtime import checkpoint

PAIR_KEY_COLUMNS = ("entity_norm", "sanction_id")
ALERT_KEY_COLUMNS = ("gkgrecordid", "sanction_id")
CLEARED = "cleared"


def triage_matches(
    totals: DataFrame, reviews: DataFrame, rule: NameRule = NameRule()
) -> DataFrame:
    """Return each match's ``status``, its deciding ``review_id``, and its ``queue_no`` if new.

    The latest review with a verdict marks a pair ``confirmed`` or ``cleared``. A pair with only
    open reviews is ``pending``. ``new`` pairs are queued by risk, then by hits, both descending.
    """
    verdict = when(isnotnull("is_match"), struct("opened_at", "review_id", "is_match"))
    normalized = normalize_names(reviews, "entity_raw", "entity_norm", rule)
    reviewed = normalized.groupBy(*PAIR_KEY_COLUMNS).agg(
        F.max(verdict).alias("last"), count("*").alias("reviews")
    )
    status = (
        when(col("last.is_match"), "confirmed")
        .when(~col("last.is_match"), CLEARED)
        .when(col("reviews") > 0, "pending")
        .otherwise("new")
    )
    pairs = checkpoint(
        totals.join(reviewed, [*PAIR_KEY_COLUMNS], "left").select(
            *PAIR_KEY_COLUMNS,
            col("mentions").alias("hits"),
            risk_score().alias("risk_score"),
            status.alias("status"),
            "last.review_id",
        )
    )
    is_new = col("status") == "new"
    new_pairs = pairs.filter(is_new).withColumn(
        "turn", struct(-col("risk_score"), -col("hits"))
    )
    queued = distributed_row_number(
        new_pairs, ["status"], ["turn", *PAIR_KEY_COLUMNS], "queue_no", "queue_size"
    )
    return union_all([queued.drop("turn", "queue_size"), pairs.filter(~is_new)])


def build_article_alerts(hits: DataFrame) -> DataFrame:
    """Aggregate hits into one alert per article and party, with the maximum ``score``."""
    return hits.groupBy(*ALERT_KEY_COLUMNS).agg(F.max(risk_score()).alias("score"))


def diff_alerts(
    old_alerts: DataFrame, new_alerts: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Return the alerts that were ``raised``, ``rescored``, ``withdrawn`` or ``expired``.

    An alert expires if its article is no longer in ``corpus``.
    """
    old_score = col("old_score")
    new_score = col("new_score")
    joined = old_alerts.withColumnRenamed("score", "old_score").join(
        new_alerts.withColumnRenamed("score", "new_score"), [*ALERT_KEY_COLUMNS], "full"
    )
    changed = checkpoint(joined.filter(~old_score.eqNullSafe(new_score)))
    removed = changed.filter(new_score.isNull()).select("gkgrecordid").distinct()
    ids_in_corpus = lookup_join(
        corpus.select("gkgrecordid"), removed, "gkgrecordid", "left_semi"
    )
    ids_in_corpus = ids_in_corpus.distinct().withColumn("is_present", lit(True))
    outcome = (
        when(old_score.isNull(), "raised")
        .when(new_score.isNotNull(), "rescored")
        .when(col("is_present"), "withdrawn")
        .otherwise("expired")
    )
    flagged = lookup_join(changed, ids_in_corpus, "gkgrecordid", "left")
    return flagged.select(
        *ALERT_KEY_COLUMNS, outcome.alias("outcome"), old_score, new_score
    )
