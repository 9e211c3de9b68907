"""Test that per-task memory usage for vectors stays bounded regardless of Spark's batch size."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from namesieve.operators.embedding import embed_text
from namesieve.operators.neighbours import NeighbourSearch, QuerySteps
from namesieve.vectors.block_search import CandidateBlock, Ranking
from namesieve.vectors.models import TrigramModel, embed_batches

# Synthetic names filling one Spark Arrow batch. Their embeddings total 20 MB.
FULL_BATCH = pa.record_batch(
    {"entity_norm": [f"name number {n}" for n in range(10_000)]}
)


def measure_rows_and_peak_mb(batches) -> tuple[int, float]:
    tracemalloc.start()
    try:
        return (
            sum(batch.num_rows for batch in batches),
            tracemalloc.get_traced_memory()[1] / 1e6,
        )
    finally:
        tracemalloc.stop()


def test_embedding_full_batch_uses_bounded_memory():
    row_count, peak_mb = measure_rows_and_peak_mb(
        embed_batches([FULL_BATCH], TrigramModel(), "entity_norm")
    )
    assert row_count == 10_000 and peak_mb < 12


def search_batches(batches, steps):
    candidates = pa.table({"party": ["p"], "embedding": [[1.0] * 256]})
    block = CandidateBlock(candidates, Ranking(1, ("party",)))
    return (block.nearest(batch, 2.0) for batch in steps.run(batches))


def test_searching_full_batch_of_stored_vectors_uses_bounded_memory():
    embeddings = pa.Table.from_batches(
        embed_batches([FULL_BATCH], TrigramModel(), "entity_norm")
    )
    row_count, peak_mb = measure_rows_and_peak_mb(
        search_batches(embeddings.combine_chunks().to_batches(), QuerySteps())
    )
    assert row_count == 10_000 and peak_mb < 12


def test_embedding_and_searching_full_batch_of_names_uses_bounded_memory():
    row_count, peak_mb = measure_rows_and_peak_mb(
        search_batches([FULL_BATCH], QuerySteps(TrigramModel()))
    )
    assert row_count == 10_000 and peak_mb < 12


def test_broadcast_watchlist_uses_bounded_task_memory(spark, monkeypatch):
    broadcasts, ranking = [], Ranking(3, ("content",))
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcasts.append)
    names_df = spark.range(6000).selectExpr("left(md5(string(id)), 18) AS content")
    NeighbourSearch(embed_text(names_df, TrigramModel()), ranking)

    def run_search_task():
        block = CandidateBlock(broadcasts[0], ranking)
        for batch in QuerySteps(TrigramModel()).run([FULL_BATCH]):
            yield block.nearest(batch, 0.22)

    assert [block.num_rows for block in broadcasts] == [6000] and broadcasts[
        0
    ].nbytes < 2e6
    assert measure_rows_and_peak_mb(run_search_task())[1] < 16
