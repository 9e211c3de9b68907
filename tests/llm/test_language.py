from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from namesieve.llm import queries
from namesieve.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import documents, reference_words, with_conflicting_columns
from tests.support import to_multiset

# Synthetic syllables. The first three languages overlap heavily, and "xx" has no language family.
SYLLABLES = {
    "da": "og det sk en er af hv",
    "no": "og det sk en er av kj",
    "sv": "och det sk en är av tt",
    "it": "zio che la gli one di",
    "xx": "жу ко ши да не ты",
}


def generate_text(lang, seed, num_words=25):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(num_words))


LABELLED_DOCS = [
    (seed, generate_text(lang, seed), lang) for lang in SYLLABLES for seed in range(60)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "da"),
        (2, "123", "zz"),
        (3, generate_text("it", 1), None),
    ]
    return train_language_model(
        with_conflicting_columns(documents(spark, LABELLED_DOCS + invalid_rows)), 40
    )


def test_classifiers_compare_only_families_or_languages_within_a_family(model):
    assert model.languages == {
        "germanic": ["da", "no", "sv"],
        "romance": ["it"],
        "xx": ["xx"],
    }
    assert (
        sorted(family or "" for family, _, _ in model.contests)
        == [""] * 3 + ["germanic"] * 3
    )


def test_distinguishes_similar_languages_on_unseen_texts(model):
    unseen = [
        (lang, generate_text(lang, seed))
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    predictions = model.predict(pa.array([text for _, text in unseen])).to_pylist()
    assert [prediction["lang"] for prediction in predictions] == [
        lang for lang, _ in unseen
    ]
    assert all(0.5 < prediction["score"] <= 1 for prediction in predictions)


def test_duplicates_and_row_order_do_not_change_model(spark, model):
    retrained = train_language_model(
        documents(spark, LABELLED_DOCS[::-1] + LABELLED_DOCS[:1] * 200), 40
    )
    assert all(
        np.array_equal(retrained.contests[key], model.contests[key])
        for key in model.contests
    )


def test_edge_case_rows_are_classified_using_full_text(spark, model):
    mostly_swedish = (
        generate_text("it", 7, 2000) + " " + generate_text("sv", 8, 200_000)
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
        ("Ж", "xx"),
        (mostly_swedish, "sv"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text, "it") for text, _ in cases * 2])
    )
    rows = identify_language(docs, model).collect()
    assert to_multiset((row.text, row.lang_pred) for row in rows) == to_multiset(
        cases * 2
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in rows)
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df, "text", "score") == {
        ("Ж", "my score"): 2,
        (mostly_swedish, "my score"): 2,
    }
    assert filter_by_language_score(docs, model, min_score=1.0).collect() == []


def test_unknown_script_is_rejected(spark, model):
    docs = documents(spark, [(1, "这是一个编造的句子"), (2, generate_text("no", 200))])
    assert to_multiset(filter_by_language_score(docs, model), "doc_id") == {(2,): 1}


def test_single_language_and_empty_training_sets(spark):
    docs = documents(spark, [(1, "word", "en"), (2, "42", None)])
    single_language_df = identify_language(docs, train_language_model(docs))
    assert to_multiset(single_language_df, "lang_pred", "score") == to_multiset(
        [("en", 1.0), ("und", 0.0)]
    )
    empty_model = train_language_model(documents(spark, []))
    assert to_multiset(identify_language(docs, empty_model), "lang_pred") == {
        ("und",): 2
    }
    assert to_multiset(filter_by_language_score(docs, empty_model), "doc_id") == {
        (1,): 1
    }
    assert identify_language(documents(spark, []), empty_model).collect() == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    table = pq.read_table(f"{data_root}/sf0.1/documents.parquet")
    docs = {doc["doc_id"]: doc for doc in table.to_pylist()}
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_docs = [
        {**doc, "lang": "hidden"} if i in held_out_ids else doc
        for i, doc in docs.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(masked_docs, table.schema), tmp_path / "documents.parquet"
    )

    rows = queries.language_id(spark, str(tmp_path)).collect()
    assert (
        len(rows) == len(docs)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    correct_by_id = {
        row.doc_id: row.lang_pred == docs[row.doc_id]["lang"]
        for row in rows
        if row.held_out
    }
    assert np.mean(list(correct_by_id.values())) >= 0.99
    short_doc_results = [
        is_correct
        for doc_id, is_correct in correct_by_id.items()
        if len(reference_words(docs[doc_id]["text"])) < 20
    ]
    assert np.mean(short_doc_results) >= 0.9
