"""Watchlist change data capture (CDC): current state, version history and impact on matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from namesieve.functions.names import NameRule
from namesieve.operators.dictionary import listed_names, build_name_dictionary
from namesieve.operators.joins import lookup_join
from namesieve.operators.matching import Matcher
from namesieve.operators.mentions import filter_names
from namesieve.operators.ranking import distributed_lead, top_per_group
from namesieve.runtime import checkpoint, measure, repartition_for_compute
from namesieve.sources.schemas import CHANGE_STAMP, WATCHLIST

# Sort key that orders a party's changes from oldest to newest.
RECENCY_COLUMNS = ("changed_at", "change_id")


def is_removal() -> Column:
    return col("op").eqNullSafe("remove")


def with_null_change_metadata(df: DataFrame) -> DataFrame:
    """Add null ``change_id``, ``changed_at`` and ``op`` columns to rows predating all changes."""
    null_cols = {field.name: lit(None).cast(field.dataType) for field in CHANGE_STAMP}
    return df.withColumns(null_cols)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each party."""
    return top_per_group(changes, ["id"], [*map(desc, RECENCY_COLUMNS)])


def get_pending_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each party's latest change if it is newer than the party's rows in ``state``."""
    applied = (
        state.filter(col("change_id").isNotNull())
        .groupBy("id")
        .agg(F.max(struct(*RECENCY_COLUMNS)).alias("applied"))
    )
    is_newer = col("applied").isNull() | (struct(*RECENCY_COLUMNS) > col("applied"))
    return (
        latest_changes(changes)
        .join(applied, "id", "left")
        .filter(is_newer)
        .drop("applied")
    )


def replace_parties(state: DataFrame, replacements: DataFrame) -> DataFrame:
    """Upsert ``replacements`` by ``id``, replacing all existing rows for those parties."""
    unchanged = lookup_join(
        state, replacements.select("id").distinct(), "id", "left_anti"
    )
    return unchanged.unionByName(replacements)


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply possibly out-of-order changes to watchlist rows that carry change metadata.

    A removed party keeps a tombstone row (``op`` is ``remove``), so that a late-arriving older
    change cannot restore it.
    """
    return replace_parties(state, checkpoint(get_pending_changes(state, changes)))


def get_current_entries(state: DataFrame) -> DataFrame:
    """Return the active entries in ``state``, with the ``change_id`` that produced each one."""
    return state.filter(~is_removal()).select(*WATCHLIST.names, "change_id")


def build_updated_watchlist(watchlist: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the watchlist with all changes applied."""
    latest = checkpoint(latest_changes(changes))
    return get_current_entries(
        replace_parties(with_null_change_metadata(watchlist), latest)
    )


def watchlist_history(watchlist: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: every entry version with its ``valid_from`` and ``valid_to``.

    A null ``valid_from`` marks an original version, and a null ``valid_to`` a current one.
    """
    edits = distributed_lead(
        changes.distinct(), ["id"], RECENCY_COLUMNS, "changed_at", "valid_to"
    )
    first_edits = changes.groupBy("id").agg(F.min("changed_at").alias("valid_to"))
    originals = lookup_join(
        with_null_change_metadata(watchlist.distinct()), first_edits, "id", "left"
    )
    return originals.unionByName(edits.filter(~is_removal())).select(
        *WATCHLIST.names, "change_id", col("changed_at").alias("valid_from"), "valid_to"
    )


def point_in_time_hits(
    mentions: DataFrame, history: DataFrame, rule: NameRule = NameRule()
) -> DataFrame:
    """Find exact hits against the watchlist as of the start of each article's date."""

    def ceil_to_date(timestamp_col: str) -> Column:
        return date_add(to_date(col(timestamp_col) - expr("INTERVAL 1 MICROSECOND")), 1)

    history = checkpoint(history)
    with_dates = history.withColumns(
        {"since": ceil_to_date("valid_from"), "until": ceil_to_date("valid_to")}
    )
    since = col("since")
    until = col("until")
    article_date = col("d")
    # Drop versions that do not span a midnight, leaving at most one period per party and date.
    daily_versions = with_dates.filter(
        since.isNull() | until.isNull() | (since < until)
    )
    periods = build_name_dictionary(daily_versions, rule, ("id", "since", "until"))
    listings = periods.select(
        col("norm_name").alias("entity_norm"), "id", "since", "until"
    )
    daily_counts = (
        lookup_join(mentions, listed_names(periods), "entity_norm", "left_semi")
        .groupBy("entity_norm", "d")
        .agg(count("*").alias("mentions"))
    )
    is_active = (since.isNull() | (since <= article_date)) & (
        until.isNull() | (article_date < until)
    )
    hits = lookup_join(listings.distinct(), daily_counts, "entity_norm").filter(
        is_active
    )
    party_status = history.groupBy("id").agg(
        bool_or(isnull("valid_to")).alias("still_listed")
    )
    return lookup_join(hits, party_status, "id").select(
        "d", "entity_norm", col("id").alias("sanction_id"), "mentions", "still_listed"
    )


def find_new_listings(
    changes: DataFrame, dictionary: DataFrame, rule: NameRule = NameRule()
) -> DataFrame:
    """Return the screenable names that changes add to a dictionary, with a ``listed_on`` date."""
    changed_names = build_name_dictionary(
        changes.filter(~is_removal()), rule, ["changed_at"]
    )
    first_listings = (
        filter_names(changed_names, "norm_name", rule)
        .groupBy(col("norm_name").alias("entity_norm"))
        .agg(to_date(F.min("changed_at")).alias("listed_on"))
    )
    return first_listings.join(listed_names(dictionary), "entity_norm", "left_anti")


def listing_lead_time(
    listings: DataFrame, mentions: DataFrame, matcher: Matcher
) -> DataFrame:
    """Compute days from first mention to listing, and flag names that resembled a listed party.

    ``matcher`` holds the watchlist from before the changes. Only newly listed names are searched.
    """
    listed = measure(listings)
    prior_mentions = lookup_join(mentions, listed, "entity_norm").filter(
        col("d") < col("listed_on")
    )
    prior_stats = prior_mentions.groupBy("entity_norm").agg(
        count("*").alias("mentions_before"), F.min("d").alias("first_seen")
    )
    prior_stats = checkpoint(repartition_for_compute(prior_stats, "entity_norm"))
    matched = matcher.vector_matches(prior_stats).select(
        "entity_norm", lit(True).alias("warned")
    )
    joined = listed.frame.join(prior_stats, "entity_norm", "left")
    return joined.join(matched.distinct(), "entity_norm", "left").select(
        "entity_norm",
        "listed_on",
        zeroifnull("mentions_before").alias("mentions_before"),
        "first_seen",
        datediff("listed_on", "first_seen").alias("lead_days"),
        isnotnull("warned").alias("warned"),
    )


def diff_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the (name, party) pairs that are ``new``, ``cleared`` or ``changed`` between runs."""
    join_keys = ["entity_norm", "sanction_id"]
    details = struct("match_type", "distance")
    joined = old.select(*join_keys, details.alias("old")).join(
        new.select(*join_keys, details.alias("new")), join_keys, "full"
    )
    outcome = (
        when(isnull("old"), "new").when(isnull("new"), "cleared").otherwise("changed")
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        *join_keys,
        outcome.alias("outcome"),
        col("old.match_type").alias("old_match_type"),
        col("old.distance").alias("old_distance"),
        col("new.match_type").alias("new_match_type"),
        col("new.distance").alias("new_distance"),
    )
