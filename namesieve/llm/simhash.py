"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints within a small Hamming distance match exactly on some blocks of bits. The distinct
fingerprints are sharded once per combination of blocks, so every near-duplicate pair is co-located
in at least one shard. Each shard is indexed as one or more trees of bounded size. The trees are
joined to the shard's fingerprints by broadcast if their measured size is small enough, and by
shuffle otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from namesieve.graph.components import connected_components, union_components
from namesieve.llm.bk_tree import BkTree
from namesieve.llm.expressions import sliced_udf
from namesieve.llm.rows import (
    KEY_COLUMNS,
    ROW_COLUMN,
    deduplicate_by_key,
    pack_documents,
    unpack_rows,
)
from namesieve.operators.joins import lookup_join
from namesieve.runtime import SizedDataFrame, checkpoint, measure, partition_by

_SEED = 42
_SHINGLES_PER_BATCH = 50_000
_PROBES_PER_BATCH = 512
_MAX_BLOCK_CHOICES = 64


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. ``tree_size`` limits the
    cost of each search and does not affect the result.

    Null texts and texts without words have a zero fingerprint and are matched normally. Duplicate
    rows are preserved. Rows with a null ``doc_id`` are included; a component containing only such
    rows has a null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    members_df = _assign_groups(
        docs.select("doc_id", "text"), shingle_words, max_distance, tree_size
    )
    min_ids_df = members_df.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members_df, min_ids_df, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 2048,
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each ``simhash_groups`` component.

    Rows are returned unchanged. Null ids sort last, and ties are broken by content hash.
    """
    members_df = _assign_groups(docs, shingle_words, max_distance, tree_size)
    min_keys_df = (
        members_df.groupBy("group")
        .agg(F.min(struct(*KEY_COLUMNS)).alias("key"))
        .select("key.*")
    )
    deduplicated_df = deduplicate_by_key(
        pack_documents(docs).select(ROW_COLUMN, *KEY_COLUMNS)
    )
    return unpack_rows(deduplicated_df.join(min_keys_df, [*KEY_COLUMNS]))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased first. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        values = (
            _vote(text or b"", shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(values, pa.int64())

    return sliced_udf(fingerprint_batch, "long")(text)


def _vote(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while hashes := [
        xxh64_digest(s, _SEED) for s in islice(shingles, _SHINGLES_PER_BATCH)
    ]:
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, tree_size: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``fingerprint`` and near-duplicate ``group``."""
    if not 0 <= radius < 64 or tree_size < 1:
        raise ValueError("max_distance must be from 0 to 63, and tree_size at least 1")
    packed = pack_documents(docs, doc_id=col("doc_id"))
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("value")
    fingerprints_df = checkpoint(packed.select(*KEY_COLUMNS, "doc_id", fingerprint_col))
    distinct_values = measure(fingerprints_df.select("value").distinct())
    edges_df = _search(_build_bk_trees(distinct_values, radius, tree_size), radius)
    edges_df = checkpoint(
        edges_df.select(*(_to_hex(name).alias(name) for name in edges_df.columns))
    )
    nodes_df = edges_df.select(
        explode(array(*edges_df.columns)).alias("node")
    ).distinct()
    groups_df = connected_components(nodes_df, edges_df).select(
        col("node").alias("fingerprint"), "group"
    )
    hex_df = fingerprints_df.select(
        *KEY_COLUMNS, "doc_id", _to_hex("value").alias("fingerprint")
    )
    members_df = lookup_join(hex_df, groups_df, "fingerprint", "left")
    return members_df.withColumn("group", coalesce("group", "fingerprint"))


def _to_hex(name: str) -> Column:
    return lower(lpad(F.hex(name), 16, "0"))


def block_masks(radius: int, key_bits: float) -> list[int]:
    """Return signed bitmasks that each select roughly ``key_bits`` or more bits.

    Any two fingerprints within Hamming distance ``radius`` are equal under at least one mask.
    """
    num_blocks = radius + 1
    while 64 * (num_blocks - radius) / num_blocks < key_bits:
        if math.comb(num_blocks + 1, radius) > _MAX_BLOCK_CHOICES:
            break
        num_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(i, 64, num_blocks)) for i in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_bk_trees(
    distinct_values: SizedDataFrame, radius: int, tree_size: int
) -> SizedDataFrame:
    """Build one BK-tree per output row, splitting shards skewed by near-duplicates by ``part``."""
    num_shards = 2 * distinct_values.rows // tree_size + 1
    masks = lit(block_masks(radius, math.log2(num_shards) + 4)).cast("array<long>")
    key = xxhash64(col("value").bitwiseAND(col("mask")))
    sharded_df = distinct_values.frame.select(
        "value", posexplode(masks).alias("choice", "mask")
    ).select(
        "value",
        (col("choice") * num_shards + pmod(key, lit(num_shards))).alias("shard"),
    )
    part_counts_df = sharded_df.groupBy("shard").agg(
        ceil(count("*") / tree_size).alias("parts")
    )
    salted_df = lookup_join(sharded_df, part_counts_df, "shard").select(
        "value", "shard", "parts", pmod(xxhash64("value"), "parts").alias("part")
    )

    def build_tree(table: pa.Table) -> pa.Table:
        tree = BkTree.build(table["value"].to_numpy().view(np.uint64))
        arrays = {"values": [tree.values.tobytes()], "edges": [tree.edges.tobytes()]}
        return pa.table(
            {name: table[name][:1] for name in ("shard", "parts", "part")} | arrays
        )

    schema = "shard long, parts long, part long, values binary, edges binary"
    return measure(salted_df.groupBy("shard", "part").applyInArrow(build_tree, schema))


def _search(trees: SizedDataFrame, radius: int) -> DataFrame:
    """Return a sparse edge list with the same connected components as all near-duplicate pairs."""
    # The fingerprints of each part probe their own tree and those of the shard's later parts.
    target_part = explode(sequence("part", col("parts") - 1)).alias("part")
    probes_df = trees.frame.select("shard", target_part, col("values").alias("probes"))
    joined_df = lookup_join(
        partition_by(probes_df, "shard", "part"), trees, ["shard", "part"]
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["values"], batch["edges"], batch["probes"]):
                values, edges, probes = (
                    np.frombuffer(cell.as_py(), np.uint64) for cell in row
                )
                yield _spanning_links(BkTree(values, edges), probes, radius)

    return joined_df.mapInArrow(search_batches, "left long, right long")


def _spanning_links(tree: BkTree, probes: np.ndarray, radius: int) -> pa.RecordBatch:
    nodes, node_ids = np.unique(
        np.concatenate([probes, tree.values]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    for start in range(0, len(probes), _PROBES_PER_BATCH):
        probe_idx, match_idx = tree.within(
            probes[start : start + _PROBES_PER_BATCH], radius
        )
        union_components(
            roots, node_ids[start + probe_idx], node_ids[len(probes) + match_idx]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    signed_nodes = nodes.view(np.int64)
    return pa.record_batch(
        {"left": signed_nodes[roots[non_roots]], "right": signed_nodes[non_roots]}
    )
