"""Queries that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) and
``embeddings`` (``vec_id``, ``embedding``). Large outputs are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from namesieve.llm import bpe, hnsw, language, mixing, mtree, pii, sharding
from namesieve.llm.line_dedup import remove_similar_lines
from namesieve.llm.rows import text_or_empty
from namesieve.llm.simhash import simhash_groups

VOCABULARY_FILE = "word_bpe_49k.json"
COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a Parquet table from ``data_dir``, selecting ``columns`` if any are given."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return df.select(*columns) if columns else df


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 byte-balanced shards, clustered by language, source and length."""
    dimensions = ["lang", "source", "n_chars"]
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *dimensions,
        sharding.stored_size().alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
    )
    return sharding.assign_shards(
        metadata_df, dimensions, 16, "bytes", col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return token_digests(docs).drop("token_ids")


def token_digests(docs: DataFrame) -> DataFrame:
    """Return packed ``token_ids``, token count, and digests of the ids and decoded text per row."""
    return bpe.encode_and_decode(docs, bpe.Vocabulary.load(VOCABULARY_FILE)).select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` fold from training."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = language.train_language_model(docs.filter(fold != 2))
    return language.identify_language(docs, model).select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that are at least 80% similar to an earlier line."""
    return remove_similar_lines(read_table(spark, data_dir, "documents"))


def mtree_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours of every 50th vector by integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return mtree.exact_top_k(
        mtree.build_mtrees(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents using 3-word shingles and group those within Hamming distance 2."""
    return simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return pii.find_personal_data(docs).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def fair_queue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``standard_mix`` takes from each document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "source", "text")
    return standard_mix(docs).report()


def standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 150% of the corpus with cyclic source weights 5, 2, 1 and at most 2 epochs."""
    weights = mixing.assign_cyclic_weights(docs, (5, 2, 1))
    return mixing.plan_mix(docs, weights, budget_share=1.5, max_epochs=2)


def hnsw_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours of every 20th vector by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return hnsw.approximate_top_k(
        hnsw.build_graphs(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )
