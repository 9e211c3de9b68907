from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, spark_partition_id

from namesieve.llm import queries
from namesieve.llm.ordering import sort_with_running_totals
from namesieve.llm.sharding import (
    assign_shards,
    shard_bounds,
    with_hilbert_index,
    write_shards,
)
from tests.llm.support import documents, with_conflicting_columns
from tests.support import to_multiset, configured, frame

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


def test_running_totals_span_partitions_and_split_skewed_keys(spark):
    df = spark.range(600, numPartitions=6).selectExpr("if(id % 3 = 0, id, 7) AS value")
    with configured(spark, NO_COALESCE_CONF):
        ordered = sort_with_running_totals(df, ["value"], ["value"])
        actual = sorted(
            ordered.frame.select("position", "value", "value_before").collect()
        )
        value_partitions = ordered.frame.select("value", spark_partition_id()).collect()
    values = sorted(row.value for row in df.collect())
    assert actual == list(zip(range(600), values, accumulate(values, initial=0)))
    assert (ordered.rows, ordered.totals) == (600, {"value": sum(values)})
    assert (
        len({partition_id for value, partition_id in value_partitions if value == 7})
        >= 4
    )


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 3), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    cells = list(product(range(2**bits), repeat=len(axes)))
    grid_df = frame(spark, ", ".join(f"{axis} int" for axis in axes), cells)
    indexed_df = with_hilbert_index(
        grid_df.withColumn("cell", array(*axes)), list(axes), bits
    )
    path = sorted(indexed_df.select("curve_index", "cell").collect())
    assert [index for index, _ in path] == list(range(len(cells)))
    steps = {
        sum(abs(a - b) for a, b in zip(prev, curr))
        for (_, prev), (_, curr) in pairwise(path)
    }
    assert steps == {1}


def test_filter_on_either_dimension_skips_most_shards(spark, folder):
    grid_df = spark.range(1024).selectExpr(
        "format_string('s%02d', id % 32) AS x", "exp(id DIV 32) AS y"
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], 16, balance="rows")
    write_shards(sharded_df, folder)
    stored_df = spark.read.parquet(folder)
    assert to_multiset(stored_df, *sharded_df.columns) == to_multiset(sharded_df)
    bounds = shard_bounds(stored_df, ["x", "y"]).collect()
    assert [shard.rows for shard in bounds] == [64] * 16
    assert sum(shard.min_x <= "s11" <= shard.max_x for shard in bounds) == 4
    assert sum(shard.min_y <= 5 <= shard.max_y for shard in bounds) == 4


def test_balances_row_counts_with_skewed_and_edge_case_rows(spark):
    skewed = [(1, "same", "en", "hot", 4)] * 40
    edge_cases = [
        (None,),
        (2, "", None, "a", 0),
        (3, "long " * 100_000, "de", None, 500_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, skewed + edge_cases))
    with configured(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(
            docs_df, ["lang", "source", "n_chars", "a.b"], 5, balance="rows"
        )
        rows = sharded_df.collect()
    assert sharded_df.columns == [*docs_df.columns, "curve_index"]
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        documents(spark, skewed + edge_cases)
    )
    assert {(row["size"], row["c`d"]) for row in rows} == {("my size", "my c`d")}
    assert sorted(Counter(row.shard for row in rows).values()) == [8, 8, 9, 9, 9]
    assert_slots_are_contiguous(rows)


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(documents(spark, []), ["lang", "n_chars"], 4).collect() == []


def test_query_balances_shards_by_bytes(spark, data_root):
    rows = queries.hilbert_shards(spark, f"{data_root}/sf0.01").collect()
    docs = pq.read_table(f"{data_root}/sf0.01/documents.parquet").to_pylist()
    encoded = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in docs]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (i, len(t) + 1, zlib.crc32(t)) for i, t in encoded
    )
    sizes = [
        sum(row["size"] for row in rows if row.shard == shard) for shard in range(16)
    ]
    assert all(
        abs(size - sum(sizes) / 16) <= max(row["size"] for row in rows)
        for size in sizes
    )
    assert_slots_are_contiguous(rows)
