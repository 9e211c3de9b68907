"""The append-only lexicon of news names, and their vectors."""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from namesieve.operators.embedding import embed_names, queue_names, shard_sizes
from namesieve.operators.mentions import lexicon_delta
from namesieve.runtime import measure
from namesieve.settings import Quota
from namesieve.sources.schemas import (
    DATE,
    INT,
    LEXICON,
    NAME_VECTORS,
    columns,
    create_empty_df,
)
from namesieve.sources.table import Table
from namesieve.vectors.models import TextModel

log = logging.getLogger(__name__)


class Lexicon:
    """All names seen so far, each with its ``added_on`` run date. Names are never evicted."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, columns(LEXICON, added_on=DATE))

    def adopt(self, names: DataFrame) -> None:
        """Bootstrap from an external lexicon, unless the table already exists."""
        if not self.table.version:
            self.table.append(names.withColumn("added_on", lit(None).cast(DATE)))

    def append(self, new_names: DataFrame, run_date: date, **properties) -> int:
        return self.table.append(
            new_names.withColumn("added_on", lit(run_date)), **properties
        )

    def grow(self, mentions: DataFrame, run_date: date, **properties) -> int:
        """Append mentioned names that are not yet in the lexicon, and return the number added."""
        return self.append(
            lexicon_delta(mentions, self.table.read()), run_date, **properties
        )

    def names(self) -> DataFrame:
        return self.table.read().select("entity_norm").distinct()


class ModelMismatchError(ValueError):
    """Raised when stored vectors come from a different model and are not comparable."""


@dataclass(frozen=True)
class EmbeddingReport:
    """Summary of an embedding job.

    Attributes:
        stored: Number of vectors appended.
        failed: Number of names the model failed to embed. The next job retries them.
        backlog: Number of names left unprocessed when the run limit was reached.
        failed_names: The names that failed.
    """

    stored: int
    failed: int
    backlog: int
    failed_names: DataFrame


class NameVectors:
    """A table of one vector per name, all from one model, with the ``run_no`` that wrote each."""

    def __init__(self, spark: SparkSession, path: str, model: TextModel):
        self.table = Table(spark, path, columns(NAME_VECTORS, run_no=INT))
        self._model = model
        self._identity = f"{model.name}/{model.dimension}"
        stored_model = self.table.properties.get("model", self._identity)
        if stored_model != self._identity:
            raise ModelMismatchError(
                f"{path} holds vectors of {stored_model}, not of {self._identity}"
            )

    def create(self) -> NameVectors:
        """Create an empty table tagged with the model identifier, unless it already exists."""
        if not self.table.version:
            self.table.append(
                create_empty_df(self.table.spark, self.table.schema),
                model=self._identity,
            )
        return self

    @property
    def runs(self) -> int:
        """The last committed run number."""
        return self.table.properties.get("runs", 0)

    def fill(
        self, names: DataFrame, quota: Quota | None = None, all_new: bool = False
    ) -> EmbeddingReport:
        """Embed the names that have no vector yet.

        Pending work is derived from the table alone, so an interrupted job can be rerun. All names
        are written in one run, unless ``quota`` batches them to limit the work lost on failure.
        Set ``all_new`` to skip the table lookup when the names are known to be distinct and new.
        """
        pending = measure(names if all_new else lexicon_delta(names, self.table.read()))
        if not pending.rows:
            return EmbeddingReport(0, 0, 0, pending.frame)
        if quota:
            attempted, stored, backlog = self._fill_within(quota, pending.frame)
        else:
            attempted = pending.frame
            stored = self._append(pending.frame, self._next_run())
            backlog = 0
        failed = pending.rows - stored - backlog
        level = logging.WARNING if failed or backlog else logging.INFO
        log.log(
            level,
            "embedded %d names; %d failed and %d are waiting",
            stored,
            failed,
            backlog,
        )
        return EmbeddingReport(
            stored, failed, backlog, lexicon_delta(attempted, self.table.read())
        )

    def run_once(self, new_names: DataFrame, run_no: int) -> DataFrame:
        """Embed distinct new names as run ``run_no`` if not yet committed; return its vectors."""
        if run_no >= self._next_run():
            self._append(new_names, run_no)
        return self._vectors_of(run_no)

    def _vectors_of(self, run_no: int) -> DataFrame:
        return self.table.read().filter(col("run_no") == run_no)

    def _fill_within(
        self, quota: Quota, pending: DataFrame
    ) -> tuple[DataFrame, int, int]:
        """Embed within ``quota``; return the attempted names, stored count and backlog size."""
        queue = _ShardQueues(pending, quota)
        stored = 0
        runs = 0
        while queue.waiting and runs != quota.max_runs:
            run_no = self._next_run()
            slots = dict.fromkeys(range(quota.shards), quota.per_shard)
            while batch_size := queue.available(slots):
                batch = queue.take(slots)
                appended = self._append(batch, run_no)
                stored += appended
                # Failures do not count against the quota: reuse their slots for the next names.
                slots = (
                    self._failures_per_shard(batch, run_no)
                    if appended < batch_size
                    else {}
                )
            runs += 1
        return queue.taken(), stored, queue.waiting

    def _failures_per_shard(self, names: DataFrame, run_no: int) -> dict[int, int]:
        failed = names.join(self._vectors_of(run_no), "entity_norm", "left_anti")
        return dict(shard_sizes(failed).collect())

    def _next_run(self) -> int:
        return self.runs + 1

    def _append(self, names: DataFrame, run_no: int) -> int:
        vectors = embed_names(names, self._model).withColumn("run_no", lit(run_no))
        return self.table.append(vectors, model=self._identity, runs=run_no)


class _ShardQueues:
    """Per-shard name queues, written once to a sorted table so each run reads only its range."""

    def __init__(self, names: DataFrame, quota: Quota):
        self._queued = measure(
            queue_names(names, quota).drop("run_no"), as_table=True
        ).frame
        self._sizes = dict(shard_sizes(self._queued).collect())
        self._served = dict.fromkeys(self._sizes, 0)

    @property
    def waiting(self) -> int:
        return sum(self._sizes.values()) - sum(self._served.values())

    def available(self, slots: dict[int, int]) -> int:
        """Return how many names can be dequeued, given the number of ``slots`` per shard."""
        return sum(self._advanced(slots).values()) - sum(self._served.values())

    def take(self, slots: dict[int, int]) -> DataFrame:
        start_offsets, self._served = self._served, self._advanced(slots)
        return self._served_since(start_offsets)

    def taken(self) -> DataFrame:
        return self._served_since(dict.fromkeys(self._sizes, 0))

    def _advanced(self, slots: dict[int, int]) -> dict[int, int]:
        return {
            shard: min(size, self._served[shard] + slots.get(shard, 0))
            for shard, size in self._sizes.items()
        }

    def _served_since(self, start_offsets: dict[int, int]) -> DataFrame:
        shards_by_range = defaultdict(list)
        for shard, last in self._served.items():
            shards_by_range[start_offsets[shard] + 1, last].append(shard)
        range_filters = (
            col("shard").isin(shards) & col("queue_no").between(first, last)
            for (first, last), shards in shards_by_range.items()
        )
        return self._queued.filter(reduce(or_, range_filters))
