from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from namesieve.llm import queries
from namesieve.llm.bk_tree import BkTree
from namesieve.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    fingerprint,
    simhash_groups,
)
from tests.llm.support import documents, reference_words, with_conflicting_columns
from tests.support import to_multiset, reference_components


def reference_fingerprint(text):
    words = reference_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force(docs):
    hashes = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    component_ids = reference_components(hashes, edges)
    return [
        (doc_id, f"{hashes[doc_id]:016x}", component_ids[doc_id]) for doc_id, _ in docs
    ]


def generate_near_duplicate_chain(count):
    """Yield texts that each differ from the previous one by one word, forming fingerprint chains."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    for i in range(count):
        words[rng.randrange(400)] = f"x{i}"
        yield " ".join(words)


@pytest.mark.parametrize("radius", [0, 2, 9, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    random_hashes = rng.integers(0, 2**64, 300, np.uint64)
    values = np.unique(
        [
            *random_hashes,
            *random_hashes ^ np.uint64(6),
            *np.array([*range(99), 2**64 - 1], np.uint64),
        ]
    )
    tree = BkTree.build(values)
    probes = values[::3] ^ np.uint64(1)
    assert sorted(tree.values) == sorted(values)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ tree.values) <= radius)
    assert sorted(zip(*tree.within(probes, radius))) == sorted(zip(*expected))


@pytest.mark.parametrize("key_bits", [4, 30, 40])
def test_any_two_bit_flips_preserve_at_least_one_blocking_key(key_bits):
    masks = [mask % 2**64 for mask in block_masks(2, key_bits)]
    assert min(mask.bit_count() for mask in masks) >= key_bits
    flips = (1 << i | 1 << j for i, j in combinations(range(64), 2))
    assert all(any(not mask & flipped for mask in masks) for flipped in flips)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    long_text = "early words " * 30_000 + "and the later ones win " * 15_000
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE\x0btwo",
        "Ärger ÄRGER a\xa0b \x1c c",
        long_text,
    ]
    docs_df = documents(spark, enumerate(texts))
    actual = docs_df.select("text", fingerprint(col("text"))).collect()
    assert {text: value % 2**64 for text, value in actual} == {
        t: reference_fingerprint(t) for t in texts
    }


def test_groups_match_brute_force_when_shards_are_split(spark, any_size):
    docs = list(
        enumerate(
            [
                *generate_near_duplicate_chain(120),
                *["a copy"] * 60,
                "A  COPY",
                None,
                "",
                "alone",
            ]
        )
    )
    docs += docs[:3]
    expected = brute_force(docs)
    assert len({group for *_, group in expected}) + 40 < len(
        {value for _, value, _ in expected}
    )
    actual_df = simhash_groups(
        with_conflicting_columns(documents(spark, docs)), tree_size=4
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [
        (1, "same text"),
        (3, None),
        (5, "twice"),
        (5, "same id"),
        (None, "no id"),
    ]
    duplicates = [
        (2, "Same  Text"),
        (4, ""),
        (5, "twice"),
        (None, "same text"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, duplicates + expected))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(expected)


def test_empty_input_produces_no_groups(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(f"{data_root}/sf0.001/documents.parquet").to_pylist()
    expected = brute_force([(doc["doc_id"], doc["text"]) for doc in docs])
    assert to_multiset(
        queries.simhash_components(spark, f"{data_root}/sf0.001")
    ) == to_multiset(expected)
