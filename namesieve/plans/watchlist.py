"""The stored watchlist, updated by merging change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators.changes import (
    apply_changes,
    get_current_entries,
    with_null_change_metadata,
)
from namesieve.sources.schemas import WATCHLIST_CHANGES, enforce_schema
from namesieve.sources.table import Table


class StoredWatchlist:
    """Watchlist entries, each stored with the metadata of the change that produced it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, WATCHLIST_CHANGES)

    def replace(self, watchlist: DataFrame, basis: str | None = None) -> None:
        """Overwrite the table with a full snapshot. The next merge clears the stored ``basis``."""
        self.table.replace(with_null_change_metadata(watchlist), basis=basis)

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes. Safe for late-arriving and duplicate changes."""
        changes = enforce_schema(changes, WATCHLIST_CHANGES, "watchlist changes")
        self.table.replace(apply_changes(self.table.read(), changes), basis=None)

    def read(self) -> DataFrame:
        return get_current_entries(self.table.read())
