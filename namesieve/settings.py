"""Configuration for a screening run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

from namesieve.functions.names import NameRule
from namesieve.vectors.models import TextModel, TrigramModel


@dataclass(frozen=True)
class Quota:
    """Limits the number of names that one embedding run sends to a metered model.

    Names over the quota are deferred to the next run. ``max_runs`` caps the runs per job; with
    ``None`` the job continues until all names are processed.
    """

    shards: int = 40
    per_shard: int = 20_000
    max_runs: int | None = None

    def __post_init__(self) -> None:
        if self.shards < 1 or self.per_shard < 1:
            raise ValueError("a quota needs at least one shard and one name per shard")


@dataclass(frozen=True)
class Settings:
    """Screening scope and matching thresholds.

    Attributes:
        run_date: Reference date for the news lookback window; defaults to today in UTC.
        window_days: Articles dated more than this many days before the run date are excluded.
        names: Rules for normalising names into match keys and filtering news names.
        model: Name embedding model, used for both sides of a match.
        neighbours: Maximum number of nearest watchlist name variants to match by vector per name.
        max_distance: Maximum cosine distance for a match. Tune it per model.
        index_lists: Maximum number of inverted lists in a vector index.
        probe_fraction: Fraction of index lists probed during a refresh; ``None`` for exact search.
        quota: Embedding quota for a refresh; ``None`` for an unmetered model.
    """

    run_date: date = field(default_factory=lambda: datetime.now(UTC).date())
    window_days: int = 90
    names: NameRule = NameRule()
    model: TextModel = TrigramModel()
    neighbours: int = 3
    max_distance: float = 0.22
    index_lists: int = 100
    probe_fraction: float | None = None
    quota: Quota | None = None

    def __post_init__(self) -> None:
        if self.window_days < 0:
            raise ValueError("window_days must not be negative")
        if self.neighbours < 1 or self.index_lists < 1:
            raise ValueError("neighbours and index_lists must be at least 1")
        if not 0 <= self.max_distance <= 2:
            raise ValueError("max_distance is a cosine distance, from 0 to 2")
        if self.probe_fraction is not None and not 0 < self.probe_fraction <= 1:
            raise ValueError("probe_fraction must be above 0 and at most 1")

    @property
    def window_start(self) -> date:
        """The inclusive start date of the news lookback window."""
        return self.run_date - timedelta(days=self.window_days)
