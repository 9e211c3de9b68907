"""Queries for watchlist ingestion, alias expansion, updates and their impact on matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from namesieve.operators import changes, dictionary
from namesieve.operators.matching import Matcher
from namesieve.operators.mentions import name_totals
from namesieve.plans.ingest import ingest_watchlists, get_latest_entries
from namesieve.plans.refresh import ScreeningStore
from namesieve.plans.watchlist import StoredWatchlist
from namesieve.queries.common import (
    DEFAULT_SETTINGS,
    load_dictionary,
    load_edited_watchlist,
    load_mentions,
    replace_table,
)
from namesieve.runtime import checkpoint, new_scratch_path, run_concurrently
from namesieve.settings import Settings
from namesieve.sources.feeds import (
    CSV_ENTRY,
    STATUS_OK,
    is_accepted,
    parse_watchlist_lines,
)
from namesieve.sources.inputs import load


def watchlist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all watchlist entries, validating their 6 columns against the declared schema."""
    return load(spark, data_dir, "watchlist")


def watchlist_feed_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the publishers' CSV and JSON lines into one table, and return each line with its status."""
    lines = load(spark, data_dir, "watchlist_feed_lines")
    ingested = ingest_watchlists(lines, folder or new_scratch_path(spark, "lists"))
    source_cols = ("line_id", "dataset", "published_on")
    accepted = ingested.accepted.read().select(
        *source_cols, lit(STATUS_OK).alias("status"), *CSV_ENTRY.names
    )
    rejected = ingested.quarantine.read().select(*source_cols, "status")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def watchlist_feed_latest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the latest published entry for each party as a watchlist that a refresh can read."""
    parsed = parse_watchlist_lines(load(spark, data_dir, "watchlist_feed_lines"))
    return replace_table(
        get_latest_entries(parsed.filter(is_accepted())), folder
    ).read()


def explode_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the watchlist into one row per alias."""
    return dictionary.explode_aliases(load(spark, data_dir, "watchlist"))


def name_dictionary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per primary name or alias, with its match key."""
    return load_dictionary(spark, data_dir, settings)


def watchlist_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge changes into the stored watchlist, initializing it from the input watchlist if needed."""
    watchlist = StoredWatchlist(spark, folder or new_scratch_path(spark, "watchlist"))
    if not watchlist.table.version:
        watchlist.replace(load(spark, data_dir, "watchlist"))
    watchlist.merge(load(spark, data_dir, "watchlist_changes"))
    return watchlist.read()


def watchlist_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store every version of each watchlist entry with its validity period (SCD Type 2)."""
    return replace_table(_load_watchlist_history(spark, data_dir), folder).read()


def point_in_time_hits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return exact-match hits against the watchlist as of each article's date, for auditing."""
    mentions = load_mentions(spark, data_dir, settings)
    return changes.point_in_time_hits(
        mentions, _load_watchlist_history(spark, data_dir), settings.names
    )


def _load_watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    watchlist_changes = load(spark, data_dir, "watchlist_changes")
    return changes.watchlist_history(
        load(spark, data_dir, "watchlist"), watchlist_changes
    )


def watchlist_rescreen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return matches added, cleared or modified by watchlist changes, embedding news names only once."""
    names = checkpoint(name_totals(load_mentions(spark, data_dir, settings)))
    store = ScreeningStore(spark, new_scratch_path(spark, "screening"), settings)
    *_, updated_watchlist = run_concurrently(
        spark,
        lambda: store.take_names(names),
        lambda: store.take_watchlist(load(spark, data_dir, "watchlist")),
        lambda: load_edited_watchlist(spark, data_dir),
    )
    store.rematch()
    return store.rescreen(updated_watchlist).join(
        names.select("entity_norm", "mentions"), "entity_norm"
    )


def listing_lead_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each newly listed name's lead time from news to listing, and whether it was flagged."""
    previous_dictionary = load_dictionary(spark, data_dir, settings)
    watchlist_changes = load(spark, data_dir, "watchlist_changes")
    return changes.listing_lead_time(
        changes.find_new_listings(
            watchlist_changes, previous_dictionary, settings.names
        ),
        load_mentions(spark, data_dir, settings),
        Matcher(previous_dictionary, settings),
    )
