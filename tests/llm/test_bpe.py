from __future__ import annotations

import json
import os
import random
import re
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from namesieve.llm import bpe, queries, word_splitting
from tests.llm.support import documents, get_plan_text, with_conflicting_columns
from tests.support import to_multiset, frame

VOCABULARY_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

TEXT_FRAGMENTS = [
    *"aAeß'sİΣ1!.<|>_ \n\t\x1c\x85\xa0\u2003\u0301😀",
    "'ll",
    "<|endoftext|>",
    "</w>",
    "the",
]
COMMON = re.findall(
    f"[{word_splitting.COMMON_CHARS}]", "".join(map(chr, range(0x3000)))
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n ",
    "It's  ΟΔΟΣ, Cafe\u0301 and 12,345!\r\n",
    "a<|endoftext|> b <|ENDOFTEXT|><|startoftext|>",
    "a" * 50_001,
    "".join(random.Random(0).choices("etaoinshr", k=20_000)),
    "many short words " * 70_000,
]


@cache
def both(file):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    return bpe.Vocabulary.load(file), tokenizer


def expected(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_encoding_matches_library(tokenizer, vocabulary, texts):
    encoded = bpe.Encoder(vocabulary).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        expected(tokenizer, text)[0] for text in texts
    ]


@pytest.mark.parametrize("file", VOCABULARY_FILES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        )
    )
)
def test_encoding_matches_library_for_arbitrary_text(file, texts):
    vocabulary, tokenizer = both(file)
    assert_encoding_matches_library(tokenizer, vocabulary, texts)


@pytest.mark.parametrize("file", VOCABULARY_FILES)
def test_splitting_matches_library_for_all_common_characters(file):
    vocabulary, tokenizer = both(file)
    texts = [
        "_a_b 1_2 ._! _ '_ __  _\n_".replace("_", character) for character in COMMON
    ]
    assert_encoding_matches_library(tokenizer, vocabulary, texts)


@pytest.mark.parametrize("file", VOCABULARY_FILES)
def test_encoding_matches_library_for_mixed_common_and_rare_characters(file):
    vocabulary, tokenizer = both(file)
    rng = random.Random(1)
    common_fragments = [*"Aé'sЖ1.   \n\t", "'ll", "the"] * 200 + [" " * 300] * 5
    texts = [
        "".join(rng.choices(common_fragments + TEXT_FRAGMENTS, k=2000))
        for _ in range(40)
    ]
    assert_encoding_matches_library(tokenizer, vocabulary, texts)


def test_other_normalisers_fall_back_to_library(tmp_path):
    spec = json.loads(both(VOCABULARY_FILES[0])[1].to_str()) | {
        "normalizer": {"type": "NFD"}
    }
    (tmp_path / "decomposed.json").write_text(json.dumps(spec))
    vocabulary = bpe.Vocabulary.load("decomposed.json", str(tmp_path))
    assert_encoding_matches_library(
        Tokenizer.from_str(json.dumps(spec)), vocabulary, ["Café crème"]
    )


def test_words_are_split_only_at_token_boundaries():
    vocabulary, tokenizer = both("byte_bpe_50k.json")
    word = "quickqjumpingxzqfoxes"
    split_offsets = np.flatnonzero(
        vocabulary.forced_cuts(np.frombuffer(word.encode(), np.uint8))
    )
    assert len(split_offsets) > 1
    assert set(split_offsets) <= {start for start, _ in tokenizer.encode(word).offsets}


def test_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_BYTES", 0)
    encoder = bpe.Encoder(both(VOCABULARY_FILES[0])[0])
    assert encoder.encode(EDGE_CASE_TEXTS[1:5]) == encoder.encode(EDGE_CASE_TEXTS[1:5])


@pytest.mark.parametrize("file", VOCABULARY_FILES)
def test_round_trip_matches_library_for_edge_cases(spark, file):
    vocabulary, tokenizer = both(file)
    docs = with_conflicting_columns(
        documents(spark, [(None, t) for t in EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:4]])
    )
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert to_multiset([row.text] for row in rows) == to_multiset(docs, "text")
    assert all(
        (row.token_ids, row.decoded) == expected(tokenizer, row.text) for row in rows
    )
    assert list(rows[0].asDict()) == docs.columns


def test_null_and_unknown_ids_are_skipped(spark):
    df = frame(
        spark, "token_ids array<int>", [(None,), ([],), ([0, None, -5, 10**6, 1],)]
    )
    assert to_multiset(bpe.decode(df, both(VOCABULARY_FILES[1])[0]), "decoded") == {
        ("",): 2,
        ('!"',): 1,
    }


def test_empty_input(spark):
    assert queries.token_digests(documents(spark, [])).collect() == []


def test_unsupported_vocabulary_is_rejected(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILES[0]).read_text(
            encoding="utf-8"
        )
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        bpe.Vocabulary.load("dropout.json", str(tmp_path))


def test_query_matches_library_digests_and_encodes_once(spark, data_root, capsys):
    def compute_expected_row(doc):
        ids, decoded = expected(both(VOCABULARY_FILES[0])[1], doc["text"])
        packed = np.array(ids, "<u4").tobytes()
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(x).hexdigest() for x in (packed, decoded.encode())),
        )

    result_df = queries.bpe_round_trip(spark, f"{data_root}/sf0.001")
    plan = get_plan_text(result_df, capsys)
    assert plan.count("round_trip(") == 1 and "Exchange" not in plan
    docs = pq.read_table(f"{data_root}/sf0.001/documents.parquet").to_pylist()
    assert to_multiset(result_df) == to_multiset(map(compute_expected_row, docs))
