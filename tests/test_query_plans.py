"""Tests for the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re
import subprocess
import sys
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit, repeat

from namesieve.operators.joins import SALT_COLUMN, lookup_join
from namesieve.operators.neighbours import NeighbourSearch, QuerySteps
from namesieve.queries.catalog import QUERIES
from namesieve.runtime import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    measure,
    get_checkpoint_dir,
)
from namesieve.sources.feeds import is_accepted, parse_news_lines
from namesieve.sources.inputs import load
from namesieve.vectors.block_search import CandidateBlock, Ranking
from namesieve.vectors.models import TrigramModel
from tests.support import to_multiset, configured, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_exact_matching_reads_three_columns_and_stays_in_the_jvm(
    spark, odd_dir, plan_of
):
    plan = plan_of(QUERIES["match_exact"](spark, odd_dir))
    assert "ReadSchema: struct<d:date,persons:string,orgs:string>" in plan
    assert "GreaterThanOrEqual(d,2025-07-02)" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_article_hits_scans_and_normalizes_once_without_a_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(QUERIES["article_hits"](spark, odd_dir))
    assert plan.count("ReadSchema") == 1
    assert not re.search(r"\bExchange", plan)
    assert plan.count("RLIKE(entity_raw") == 1


def test_samples_are_limited_before_the_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        QUERIES["recent_samples"](spark, odd_dir)
    )


def test_filtering_on_status_does_not_reparse_lines(spark, odd_dir, plan_of):
    accepted_df = parse_news_lines(load(spark, odd_dir, "news_feed_lines")).filter(
        is_accepted()
    )
    assert plan_of(accepted_df).count("split(line") == 1


def test_broadcast_depends_on_measured_bytes_not_row_count(spark, plan_of):
    def is_broadcast(text_length):
        lookup_df = spark.range(2).withColumn("text", repeat(lit("x"), text_length))
        return "Broadcast" in plan_of(
            lookup_join(spark.range(9), measure(lookup_df), "id")
        )

    conf = {BROADCAST_BYTES.key: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, conf):
        assert (is_broadcast(10), is_broadcast(1000)) == (True, False)


@pytest.mark.parametrize("key", ["id", "id % 2"])
def test_large_lookup_is_not_broadcast_when_size_is_underestimated(spark, plan_of, key):
    vectors_df = spark.range(100).selectExpr(
        "id", "array_repeat(double(id), 256) AS embedding"
    )
    with configured(spark, {BROADCAST_BYTES.key: "100000", ROWS_PER_TASK.key: "200"}):
        joined_df = lookup_join(
            spark.range(5000).selectExpr(f"{key} AS id"), vectors_df, "id"
        )
        assert len(joined_df.collect()) == (100 if key == "id" else 5000)
    plan = plan_of(joined_df)
    assert "SortMergeJoin" in plan and not re.search(
        r"BroadcastExchange\nInput.*embedding", plan
    )


def test_shuffle_join_is_salted_only_for_skewed_keys(spark, plan_of, as_if_large):
    def is_salted(key_expr):
        df = spark.range(100).selectExpr(f"{key_expr} AS id")
        return SALT_COLUMN in plan_of(lookup_join(df, spark.range(100), "id"))

    assert (is_salted("id"), is_salted("id % 2")) == (False, True)


def test_large_upsert_never_checkpoints_article_text(
    spark, odd_dir, as_if_large, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    checkpointed_cols = set()
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpointed_cols.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    assert to_multiset(QUERIES["corpus_upsert"](spark, odd_dir)) == to_multiset(
        run_sql(odd_dir, "corpus_upsert")[1]
    )
    assert "gkgrecordid" in checkpointed_cols and not checkpointed_cols & {
        "text_stub",
        "persons",
        "url",
    }


def test_large_dictionary_search_does_not_shuffle_embeddings(
    spark, plan_of, as_if_large
):
    def make_vectors(id_col):
        return spark.range(60).selectExpr(
            f"id AS {id_col}", "array(1D, id) AS embedding"
        )

    search = NeighbourSearch(make_vectors("party"), Ranking(3, ("party",)))
    plan = plan_of(search.nearest(make_vectors("name")))
    shuffles = re.findall(r"\) Exchange\nInput.*", plan)
    assert (
        plan.count(") MapInArrow") == 3
        and len(shuffles) == 1
        and "embedding" not in shuffles[0]
    )


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_pickled_task_runs_without_the_package_installed(tmp_path):
    steps = QuerySteps(TrigramModel(), "text")

    def task():
        (batch,) = steps.run([pa.record_batch({"text": ["marko velten"]})])
        block = CandidateBlock(batch, Ranking(1, ("text",)))
        return block.nearest(batch.drop_columns("text"), 0.0).num_rows

    script = "import pickle, sys; sys.modules['namesieve'] = None; "
    script += "print(pickle.load(sys.stdin.buffer)())"
    command = [sys.executable, "-c", script]
    output = subprocess.check_output(
        command, input=cloudpickle.dumps(task), cwd=tmp_path
    )
    assert output.strip() == b"1"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_a_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
