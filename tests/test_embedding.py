from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesieve import Quota
from namesieve.operators.dictionary import build_name_dictionary
from namesieve.operators.embedding import cap_shards, embed_dictionary, queue_names
from namesieve.plans.lexicon import ModelMismatchError, NameVectors
from namesieve.vectors.models import (
    FunctionModel,
    ModelOutageError,
    TrigramModel,
    embed_batches,
)
from tests.support import to_multiset, make_counting_model, frame, watchlist

NAMES = [f"name {number:02}" for number in range(14)]


def embed(model, texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    return next(embed_batches([batch], model, "text"))["embedding"].to_pylist()


def lexicon(spark, names):
    return frame(spark, "entity_norm string", zip(names))


def reference_run_assignments(names, quota):
    shard_counts = Counter()
    for name in sorted(names):
        shard = int(hashlib.md5(name.encode()).hexdigest()[:8], 16) % quota.shards
        yield name, shard_counts[shard] // quota.per_shard + 1
        shard_counts[shard] += 1


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text(st.characters(codec="utf-8") | st.sampled_from("ab ")))
)
def test_trigram_model_matches_reference_for_any_batch(texts):
    def reference_embedding(text):
        if not text or not text.strip(" "):
            return []
        counts, padded = [0.0] * 256, f" {text} "
        for start in range(len(text)):
            counts[hashlib.md5(padded[start : start + 3].encode()).digest()[0]] += 1
        return counts

    assert embed(TrigramModel(), texts) == [reference_embedding(text) for text in texts]


def test_failed_text_does_not_fail_its_batch():
    responses = {
        "fine": [1, 2],
        "none": None,
        "short": [1],
        "nan": [np.nan, 1],
        "zero": [0, 0],
    }
    model = FunctionModel("picky", 2, lambda texts: [responses[text] for text in texts])
    assert embed(model, ["raises", *responses, "fine"]) == [
        [],
        [1, 2],
        [],
        [],
        [],
        [],
        [1, 2],
    ]


def test_tolerates_any_number_of_failed_texts():
    texts = [str(number) for number in range(600)]
    odd_only_model = FunctionModel(
        "odd", 1, lambda batch: [[1 / (int(text) % 2)] for text in batch]
    )
    assert embed(odd_only_model, texts) == [[], [1]] * 300
    assert embed(odd_only_model, texts[::2]) == [[]] * 300
    assert embed(odd_only_model, ["1", *texts[::2]]) == [[1]] + [[]] * 300


def test_failure_on_known_good_text_raises_outage_error():
    responses = [[[1.0]]]
    model = FunctionModel("answers once", 1, lambda texts: responses.pop())
    batches = [pa.record_batch({"text": [text]}) for text in "ab"]
    with pytest.raises(ModelOutageError):
        list(embed_batches(batches, model, "text"))


def test_rejected_names_do_not_fail_later_runs(spark, folder):
    def encode(texts):
        return [[1 / (int(text) % 50)] for text in texts]

    vectors = NameVectors(spark, folder, FunctionModel("picky", 1, encode))
    names_df = spark.range(30_000).selectExpr("string(id) AS entity_norm")
    reports = [vectors.fill(names_df) for _ in range(3)]
    assert [(r.stored, r.failed) for r in reports] == [
        (29_400, 600),
        (0, 600),
        (0, 600),
    ]


def test_wrong_model_output_shape_fails_the_job():
    with pytest.raises(ValueError, match="shape"):
        embed(FunctionModel("wide", 2, lambda texts: np.ones((len(texts), 3))), ["a"])
    with pytest.raises(ValueError, match="0 vectors for 1 texts"):
        embed(FunctionModel("mute", 2, lambda texts: []), ["a"])


def test_each_distinct_dictionary_text_is_embedded_once(spark, any_size):
    model, text_count = make_counting_model(spark)
    watchlist_df = watchlist(
        spark, *[("W1", None, "Same Name", "SAME NAME;Other")] * 30
    )
    assert (
        len(embed_dictionary(build_name_dictionary(watchlist_df), model).collect())
        == 90
    )
    assert text_count.value == 2


def test_queue_assigns_runs_within_quota(spark, any_size):
    quota = Quota(shards=3, per_shard=2)
    queue_df = queue_names(lexicon(spark, NAMES), quota)
    assert to_multiset(queue_df, "entity_norm", "run_no") == to_multiset(
        reference_run_assignments(NAMES, quota)
    )
    first_run = [
        (name,)
        for name, run_no in reference_run_assignments(NAMES, quota)
        if run_no == 1
    ]
    assert (
        to_multiset(cap_shards(queue_df), "entity_norm") == to_multiset(first_run)
        and len(first_run) <= 6
    )


def test_backlog_drains_across_runs_and_jobs(spark, folder):
    model, text_count = make_counting_model(spark)
    names_df = lexicon(spark, NAMES * 2)
    report = NameVectors(spark, folder, model).fill(
        names_df, Quota(shards=2, per_shard=3, max_runs=1)
    )
    assert (report.stored, report.failed, report.backlog) == (6, 0, 8)

    vectors = NameVectors(spark, folder, model)
    quota = Quota(shards=2, per_shard=3)
    assert vectors.fill(names_df, quota).backlog == 0
    assert to_multiset(vectors.table.read(), "entity_norm", "run_no") == to_multiset(
        reference_run_assignments(NAMES, quota)
    )

    version = vectors.table.version
    assert vectors.fill(names_df, quota).stored == 0
    assert (vectors.table.version, text_count.value) == (version, len(NAMES))


def test_backlog_drains_in_one_run_without_quota(spark, folder):
    vectors = NameVectors(
        spark, folder, FunctionModel("flat", 1, lambda t: np.ones((len(t), 1)))
    )
    assert (
        vectors.fill(
            spark.range(450_000).selectExpr("string(id) AS entity_norm")
        ).backlog
        == 0
    )
    assert to_multiset(vectors.table.read().groupBy("run_no").count()) == {
        (1, 450_000): 1
    }


def test_failed_names_are_reported_and_do_not_consume_quota(spark, folder):
    vectors = NameVectors(spark, folder, TrigramModel())
    quota = Quota(shards=1, per_shard=2)
    report = vectors.fill(lexicon(spark, ["", " ", "  ", *NAMES[:3]]), quota)
    assert (report.stored, report.failed, report.backlog) == (3, 3, 0)
    assert to_multiset(report.failed_names) == to_multiset(zip(["", " ", "  "]))
    assert to_multiset(vectors.table.read(), "entity_norm", "run_no") == to_multiset(
        reference_run_assignments(NAMES[:3], quota)
    )


def test_next_job_retries_failed_names(spark, folder):
    failing_model = FunctionModel("hosted", 1, lambda texts: [None] * len(texts))
    healthy_model = FunctionModel("hosted", 1, lambda texts: [[1.0]] * len(texts))
    assert NameVectors(spark, folder, failing_model).fill(
        lexicon(spark, NAMES)
    ).failed == len(NAMES)
    assert NameVectors(spark, folder, healthy_model).fill(
        lexicon(spark, NAMES)
    ).stored == len(NAMES)
    with pytest.raises(ModelMismatchError):
        NameVectors(spark, folder, TrigramModel())
