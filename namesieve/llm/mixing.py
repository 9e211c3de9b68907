"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue containing its documents once per epoch, reshuffled every epoch. An entry's
virtual finish time is the queue's cumulative token count divided by its weight. The mix is all
entries sorted by finish time and truncated at the token budget. Every prefix of the mix follows the
weights, and when a queue is exhausted its share is redistributed to the others by weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    try_divide,
    xxhash64,
    zeroifnull,
)

from namesieve.llm.expressions import words
from namesieve.llm.ordering import sort_with_running_totals
from namesieve.llm.rows import (
    KEY_COLUMNS,
    ROW_COLUMN,
    text_or_empty,
    deduplicate_by_key,
    pack_documents,
    unpack_rows,
)
from namesieve.operators.joins import lookup_join
from namesieve.runtime import checkpoint


@dataclass(frozen=True)
class MixPlan:
    """A mixing schedule of keys and sizes. Text is only shuffled when ``documents`` is read.

    Attributes:
        docs: The input documents.
        visits: One row per document and ``epoch``, with its virtual ``finish`` time, its
            ``position`` in finish-time order, and an ``in_budget`` flag.
    """

    docs: DataFrame
    visits: DataFrame

    def report(self) -> DataFrame:
        """Report each input row's ``size``, source size and ``target``, and tokens ``taken``."""
        report_columns = ["doc_id", "size", "source_size", "target"]
        repeat_count = count_if("in_budget")
        return (
            self.visits.groupBy("serial", *report_columns, "queue")
            .agg(
                (repeat_count * col("size")).alias("taken"),
                repeat_count.alias("repeats"),
            )
            .select(
                *report_columns, "taken", "repeats", col("queue")[0].alias("source")
            )
        )

    def documents(self, position: str | None = "position") -> DataFrame:
        """Return the selected input rows in training order, once per scheduled occurrence.

        If set, ``position`` names an added column holding each row's position in the mix.
        """
        selected = self.visits.filter("in_budget").select(*KEY_COLUMNS, "position")
        unique_docs = deduplicate_by_key(
            pack_documents(self.docs).select(ROW_COLUMN, *KEY_COLUMNS)
        )
        mixed = unique_docs.join(selected, [*KEY_COLUMNS]).orderBy("position")
        return unpack_rows(mixed, **({position: col("position")} if position else {}))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Schedule ``docs`` (``doc_id``, ``source``, ``text``) to match the target source weights.

    Args:
        weights: Each source's relative share, as a mapping or rows of ``source`` and ``weight``.
        budget_share: Token budget for the mix, as a multiple of the total input token count.
        max_epochs: Maximum number of times a document can be selected.
        size: Token count per document. Defaults to its word count, or 0 for null text.

    Documents are never split. Null is treated as a regular source, and sources without a positive
    weight are excluded. Duplicate rows are separate documents. Empty documents use no budget and
    are selected in schedule order. Ties in finish time are broken by queue, then by queue position,
    so results are deterministic. Empty input yields an empty mix, and other columns are preserved.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    doc_sizes = pack_documents(
        docs,
        doc_id=col("doc_id"),
        queue=_queue(),
        size=zeroifnull(
            F.size(words(text_or_empty("text"))) if size is None else size
        ).cast("long"),
        lot=xxhash64(lit(seed), col("doc_id").cast("long"), text_or_empty("text")),
    )
    doc_sizes = checkpoint(
        doc_sizes.drop(ROW_COLUMN, "text").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    queues, budget = _build_source_queues(doc_sizes, weights, budget_share, max_epochs)

    doc_epochs = lookup_join(doc_sizes, queues, "queue").withColumn(
        "epoch", explode(sequence(lit(1), lit(max_epochs)))
    )
    sort_keys = ["queue_number", "epoch", xxhash64("lot", "epoch"), "digest", "serial"]
    queued = sort_with_running_totals(doc_epochs, sort_keys, ["size"]).frame
    cumulative_tokens = col("size_before") + col("size") - col("capacity_before")
    finish_times = queued.select(
        *KEY_COLUMNS,
        *("serial", "doc_id", "queue", "size", "source_size", "target", "epoch"),
        try_divide(cumulative_tokens, "weight").alias("finish"),
        col("position").alias("arrival"),
    )
    schedule = sort_with_running_totals(
        finish_times, [asc_nulls_last("finish"), "arrival"], ["size"]
    ).frame
    in_budget = col("finish").isNotNull() & (col("size_before") + col("size") <= budget)
    return MixPlan(
        docs, schedule.withColumn("in_budget", in_budget).drop("arrival", "size_before")
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    ranked = sort_with_running_totals(sources, [asc_nulls_last("source")]).frame
    weight = lit([*map(float, pattern)])[(col("position") % len(pattern)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def _queue() -> Column:
    """Return the source as a null-safe join key."""
    return array(col("source").cast("string"))


def _build_source_queues(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each queue's weight, target and cumulative token offset, plus the token budget."""
    weights = weights.groupBy(_queue().alias("queue")).agg(
        F.sum("weight").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    queues = source_sizes.join(weights, "queue", "left").withColumns(
        {
            "weight": greatest(col("weight").cast("double"), lit(0.0)),
            "capacity": col("source_size") * max_epochs,
        }
    )
    exhaustion_order = try_divide("capacity", "weight").asc_nulls_last()
    ranked = sort_with_running_totals(
        queues, [exhaustion_order, "queue"], ["capacity", "weight"]
    )
    budget = budget_share * ranked.totals["capacity"] / max_epochs

    # Virtual time at which the budget is reached if exactly the preceding queues are exhausted. A
    # wrong assumption overestimates the tokens supplied, so the true end time is the maximum.
    candidate_end_time = try_divide(
        budget - col("capacity_before"), ranked.totals["weight"] - col("weight_before")
    )
    end_time = (
        ranked.frame.filter(col("weight") > 0).agg(F.max(candidate_end_time)).first()[0]
        or 0.0
    )
    target = least(col("capacity").cast("double"), col("weight") * end_time)
    output_columns = [
        "queue",
        "weight",
        "source_size",
        "capacity_before",
        target.alias("target"),
    ]
    return (
        ranked.frame.select(*output_columns, col("position").alias("queue_number")),
        budget,
    )
