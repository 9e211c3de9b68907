"""Queries for risk scores, risk rankings and analyst lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators import risk
from namesieve.queries.common import DEFAULT_SETTINGS, load_dictionary, build_screening
from namesieve.runtime import new_scratch_path
from namesieve.settings import Settings
from namesieve.sources.export import replace_export
from namesieve.sources.inputs import load
from namesieve.sources.schemas import MATCHES


def score_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each resolved match with its risk score."""
    matches = build_screening(spark, data_dir, settings).matches.frame
    return risk.score_matches(matches.select(*MATCHES.names))


def hits_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the name, party, match type and distance of every hit."""
    return risk.select_export_columns(
        build_screening(spark, data_dir, settings).hits(keep=[])
    )


def scored_hits_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Overwrite the analyst export with all hits and their risk scores, and read it back."""
    scored_hits = risk.score_matches(hits_export(spark, data_dir, settings))
    return replace_export(scored_hits, folder or new_scratch_path(spark, "export"))


def entity_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the maximum risk score for each matched news name."""
    return risk.entity_risk(build_screening(spark, data_dir, settings).matches.frame)


def top_risky(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ten highest-risk news names."""
    return risk.top_risk_names(entity_risk(spark, data_dir, settings))


def risk_drilldown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all hits for the ten highest-risk news names."""
    screening = build_screening(spark, data_dir, settings)
    return risk.risk_drilldown(screening.mentions, screening.matches.frame)


def risk_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the news risk score for each name in the analysts' lookup requests."""
    requests = load(spark, data_dir, "lookup_requests").select("request_id", "name")
    return risk.risk_lookup(
        requests, entity_risk(spark, data_dir, settings), settings.names
    )


def counterparty_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Screen the requested names directly against the watchlist, regardless of news coverage."""
    requests = load(spark, data_dir, "lookup_requests")
    return risk.counterparty_screen(
        requests, load_dictionary(spark, data_dir, settings), settings
    )


def risk_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top 200 listed parties by risk score and hit count."""
    return risk.risk_leaderboard(
        build_screening(spark, data_dir, settings).matches.frame
    )


def early_warnings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the news names that are not on any watchlist but closely resemble a listed party."""
    return risk.early_warnings(build_screening(spark, data_dir, settings).matches.frame)
