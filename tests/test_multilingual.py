"""Tests for screening across scripts and languages, using synthetic names and a toy ONNX model."""

from __future__ import annotations

import os

import numpy as np
import pytest

from namesieve.learning.romanisation import train_romanisation_model
from namesieve.queries.refreshes import MODEL_FOLDER_KEY, semantic_screening
from namesieve.sources.table import Table
from namesieve.vectors.onnx_model import OnnxModel
from tests import odd_tables
from tests.support import article, to_multiset, configured, watchlist

TOKEN_EMBEDDINGS = {
    "[UNK]": [0, 0, 1],
    "northern": [1, 0, 0],
    "северная": [1, 0, 0],
    "shipyard": [0, 1, 0],
    "верфь": [0, 1, 0],
}

BILINGUAL_WATCHLIST = [
    ("W1", "Person", "Marko Velten", "Марко Велтен"),
    ("W2", "Person", "Anton Merkvel", "Антон Мерквел;Ivan"),
    ("W3", "Person", "Roman Kovalev", None),
    ("W4", "Person", None, "Жук"),
]


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, the format of ONNX files."""

    def encode_varint(number: int) -> bytes:
        high, low = divmod(number, 128)
        return bytes([low + 128]) + encode_varint(high) if high else bytes([low])

    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2) + encode_varint(len(data)) + data
            )
    return encoded


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory) -> str:
    """Write a tokenizer and a single-node ONNX embedding lookup, and return their directory."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    model_dir = tmp_path_factory.mktemp("model")
    vocabulary = {token: token_id for token_id, token in enumerate(TOKEN_EMBEDDINGS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    float32, int64 = 1, 7
    weights = np.array(list(TOKEN_EMBEDDINGS.values()), "<f4")
    embedding_table = encode_protobuf(
        (1, len(TOKEN_EMBEDDINGS)),
        (1, 3),
        (2, float32),
        (8, "table"),
        (9, weights.tobytes()),
    )
    gather_node = encode_protobuf(
        (1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather")
    )
    graph_input = encode_protobuf(
        (1, "input_ids"), (2, encode_protobuf((1, encode_protobuf((1, int64)))))
    )
    graph_output = encode_protobuf(
        (1, "states"), (2, encode_protobuf((1, encode_protobuf((1, float32)))))
    )
    graph = encode_protobuf(
        (1, gather_node),
        (2, "lookup"),
        (5, embedding_table),
        (11, graph_input),
        (12, graph_output),
    )
    (model_dir / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    return str(model_dir)


def test_encoder_mean_pools_all_tokens(model_folder):
    model = OnnxModel.from_folder(model_folder, max_tokens=4)
    vectors = model.load()(
        ["northern shipyard", "верфь", "northern " * 299 + "shipyard", " "]
    )
    assert model.dimension == 3
    assert np.allclose(
        vectors, [[0.5, 0.5, 0], [0, 1, 0], [299 / 300, 1 / 300, 0], [0, 0, 0]]
    )


def test_pretrained_encoder_matches_translated_names(
    spark, tmp_path, folder, model_folder
):
    tables = {
        "news_articles": [article("a", orgs="Северная Верфь;Quiet Bakery")],
        "watchlist": [("W1", "Company", "Northern Shipyard")],
    }
    data_dir = odd_tables.write(tmp_path, tables)
    with configured(spark, {MODEL_FOLDER_KEY: model_folder}):
        (hit,) = semantic_screening(spark, data_dir, folder=folder).collect()
    assert Table(spark, f"{folder}/hits").read().count() == 1
    assert sorted(os.listdir(model_folder)) == ["model.onnx", "tokenizer.json"]
    assert (hit.entity_norm, hit.sanction_id, hit.distance) == (
        "северная верфь",
        "W1",
        0,
    )
    assert hit.model.startswith("onnx-")


def test_romanisation_mapping_is_learned_from_aliases(spark):
    model = train_romanisation_model(watchlist(spark, *BILINGUAL_WATCHLIST))
    assert (model.foreign, model.latin) == ("авеклмнорт", "aveklmnort")


def test_screening_falls_back_to_romanisation_without_an_encoder(
    spark, tmp_path, folder, caplog
):
    tables = {
        "news_articles": [article("a", persons="Роман Ковалев")],
        "watchlist": BILINGUAL_WATCHLIST,
    }
    hits_df = semantic_screening(
        spark, odd_tables.write(tmp_path, tables), folder=folder
    )
    assert Table(spark, f"{folder}/hits").version and "not by meaning" in caplog.text
    assert to_multiset(hits_df, "sanction_id", "match_type", "distance") == {
        ("W3", "vector", 0): 1
    }
