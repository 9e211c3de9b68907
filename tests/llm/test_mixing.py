from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, cycle

import pyarrow.parquet as pq
import pytest

from namesieve.llm import queries
from namesieve.llm.mixing import plan_mix, assign_cyclic_weights
from tests.llm.support import documents, reference_words, with_conflicting_columns
from tests.support import to_multiset


def reference_targets(sizes, weights, budget):
    """Allocate the budget by weight, cap sources at twice their size and redistribute the excess."""
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        rate = (budget - sum(targets.values())) / sum(
            weights[s] for s in uncapped_sources
        )
        capped_sources = {
            s for s in uncapped_sources if rate * weights[s] > 2 * sizes[s]
        }
        if not capped_sources:
            return targets | {s: rate * weights[s] for s in uncapped_sources}
        targets |= {s: 2 * sizes[s] for s in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(0, "", None, source) for source in [None, "😀", "ｚ", "a", "B", "a"]]
    )
    weights = dict(assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"B": 5, "a": 2, "ｚ": 1, "😀": 5, None: 2}


def test_schedule_uses_weighted_fair_queueing_within_budget(spark, any_size):
    rng = random.Random(7)
    weights = {"hot": 1, "small": 5, None: 2, "muted": 0}
    sources = ["hot"] * 120 + ["small"] * 15 + [None] * 60 + ["muted", "unlisted"]
    rows = [
        (n, "word\t" * rng.randrange(12), None, source)
        for n, source in enumerate(sources)
    ]
    mix = plan_mix(documents(spark, rows), weights, budget_share=1.2, max_epochs=2)
    visits = sorted(mix.visits.collect(), key=lambda visit: visit.position)

    scheduled_words = Counter()
    budget = 1.2 * sum(len(reference_words(row[1])) for row in rows)
    for visit, running_total in zip(
        visits[:-4], accumulate(visit["size"] for visit in visits)
    ):
        (source,) = visit.queue
        scheduled_words[source] += visit["size"]
        assert visit.finish == pytest.approx(scheduled_words[source] / weights[source])
        assert visit.in_budget == (running_total <= budget)
    assert [v.finish for v in visits[:-4]] == sorted(v.finish for v in visits[:-4])
    assert {(v.in_budget, v.target) for v in visits[-4:]} == {(False, 0)}
    hot_doc_ids = [visit.doc_id for visit in visits if visit.queue == ["hot"]]
    assert (
        sorted(hot_doc_ids[:120])
        == list(range(120))
        != hot_doc_ids[:120]
        != hot_doc_ids[120:]
    )

    rerun_df = plan_mix(
        documents(spark, rows[::-1]).repartition(5), weights, 1.2, 2
    ).documents()
    assert [row.doc_id for row in rerun_df.collect()] == [
        v.doc_id for v in visits if v.in_budget
    ]


def test_edge_case_rows_are_treated_as_separate_documents(spark):
    rows = [
        (None,),
        (1, ""),
        *[(2, "said twice")] * 2,
        (2, "same id"),
        (None, "long " * 200_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mix = plan_mix(docs, {None: 1}, budget_share=9, max_epochs=2)
    assert to_multiset(mix.report(), "size", "taken") == {
        (0, 0): 2,
        (2, 4): 3,
        (200_000, 400_000): 1,
    }
    assert to_multiset(mix.report(), "target") == {(400_012,): 6}
    mixed_df = mix.documents(position=None)
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df, "doc_id", "text") == to_multiset(
        documents(spark, rows * 2), "doc_id", "text"
    )


def test_empty_input(spark):
    mix = queries.standard_mix(documents(spark, []))
    assert mix.report().collect() == mix.documents().collect() == []


def test_query_meets_source_targets_within_tolerance(spark, data_root):
    docs = pq.read_table(f"{data_root}/sf0.1/documents.parquet").to_pylist()
    word_counts = {doc["doc_id"]: len(reference_words(doc["text"])) for doc in docs}
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += word_counts[doc["doc_id"]]
    targets = reference_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5 * sizes.total()
    )

    rows = queries.fair_queue_mix(spark, f"{data_root}/sf0.1").collect()
    sampled_words = Counter()
    assert to_multiset(row[:2] for row in rows) == to_multiset(word_counts.items())
    for row in rows:
        assert (
            row.source_size == sizes[row.source]
            and abs(row.target - targets[row.source]) < 1e-6
        )
        assert row.taken in (0, row["size"], 2 * row["size"])
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(word_counts.values())
        for source in sizes
    )
    assert 0 <= 1.5 * sizes.total() - sampled_words.total() < max(word_counts.values())
