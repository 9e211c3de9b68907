from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, udf

from namesieve.llm import line_dedup, queries, sql
from namesieve.llm.line_dedup import remove_similar_lines, filter_similar_lines
from namesieve.llm.rows import pack_documents
from namesieve.operators.joins import HotKeys
from tests.llm.support import (
    documents,
    reference_words,
    get_plan_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import to_multiset, configured


def brute_force(docs, threshold):
    seen = []
    for doc_id, text in sorted(docs):
        retained_lines = []
        for line in text.split("\n"):
            words = set(reference_words(line))
            if not (
                words
                and any(
                    len(words & previous) >= threshold * len(words | previous)
                    for previous in seen
                )
            ):
                retained_lines.append(line)
            seen.append(words)
        yield doc_id, "\n".join(retained_lines)


def generate_near_duplicate_corpus(seed):
    """Generate documents whose lines (about 1 to 150 words) are mostly near-duplicates."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(400)]
    lines = []
    for _ in range(500):
        line = rng.choices(
            vocabulary, [1 / (n + 1) for n in range(400)], k=rng.choice([1, 5, 12, 150])
        )
        if lines and rng.random() < 0.7:
            line = [word for word in rng.choice(lines) if rng.random() > 0.1]
            line += rng.sample(vocabulary, rng.randint(0, 1 + len(line) // 9))
        lines.append(line)
    texts = ["\n".join(map(" ".join, lines[start::60])) for start in range(60)]
    return list(zip(rng.sample(range(-50, 50), 60), texts))


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_result_matches_brute_force(spark, request, monkeypatch, threshold):
    if threshold == "0.5":
        # Disable early matching, split hot tokens, and verify longer lines as candidate pairs.
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(line_dedup, "_LEAD_ENTRIES", 0)
        monkeypatch.setattr(line_dedup, "_CARRIED_WORDS", 9)
    docs = generate_near_duplicate_corpus(threshold)
    cleaned_df = remove_similar_lines(
        documents(spark, docs), float(threshold), rarity_bits=8
    )
    assert to_multiset(cleaned_df, "doc_id", "text") == to_multiset(
        brute_force(docs, Fraction(threshold))
    )


def test_edge_case_rows(spark):
    long_line = " ".join(f"w{n}" for n in range(50_000))
    many_lines = "\n".join(f"line{n}" for n in range(20_000))
    cases = [
        (1, "a b c d\n\n \nd\tc  b a\r", "a b c d\n\n "),
        # The first line has a similarity of exactly 4/5. The second matches only that removed line.
        (2, "a b c d e\na b c d e f\n\na b c x\nA B C D", "\na b c x\nA B C D"),
        (3, "a b c d\n", ""),
        (4, None, None),
        (5, "", ""),
        *[(6, "said twice", "said twice")] * 2,
        (7, long_line, long_line),
        (8, f"more {long_line}\n{many_lines}\nline7", many_lines),
        (None, "twice said\nno id", "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    cleaned_df = remove_similar_lines(docs, rarity_bits=8)
    rows = cleaned_df.collect()
    assert cleaned_df.columns == [
        *docs.columns,
        "n_lines",
        "n_removed",
        "removed_lines",
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, expected_text) for doc_id, _, expected_text in cases
    )
    line_stats = {row.doc_id: row[-3:] for row in rows}
    assert [line_stats[doc_id] for doc_id in (2, 4, 5)] == [
        (5, 2, [0, 1]),
        (0, 0, []),
        (1, 0, []),
    ]

    filtered_df = filter_similar_lines(docs.filter("doc_id < 7"), rarity_bits=8)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 4, 5, 6, 6]


def test_empty_input(spark):
    assert remove_similar_lines(documents(spark, []), rarity_bits=4).collect() == []


def test_near_duplicates_avoid_pair_explosion_and_python_udfs(
    spark, monkeypatch, capsys
):
    pair_counts = []
    plans = []
    original_candidates = line_dedup._candidates
    original_scratch_table = line_dedup.scratch_table

    def count_pairs(*args):
        pairs_df = original_candidates(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    def capture_plan(df):
        plans.append(get_plan_text(df, capsys))
        return original_scratch_table(df)

    monkeypatch.setattr(line_dedup, "_candidates", count_pairs)
    monkeypatch.setattr(line_dedup, "scratch_table", capture_plan)
    # Each line has one of 14 words replaced, and is similar only to lines with a replacement at
    # the same position.
    line_expr = "array_join(transform(sequence(0, 13), n -> string(if(n = id % 14, id, ~n))), ' ')"
    docs = spark.range(25_000).selectExpr("id AS doc_id", f"{line_expr} AS text")
    assert to_multiset(
        filter_similar_lines(docs, rarity_bits=12), "doc_id"
    ) == to_multiset(zip(range(14)))
    assert sum(pair_counts) < 25_000
    # The word frequency table must not become a column, which would copy it into every row.
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|commonness#", "".join(plans)
    )


def test_query_matches_reference_sql_and_shuffles_prefixes_once(
    spark, data_root, monkeypatch, capsys
):
    original_suspects = line_dedup._suspects

    def check_plan(*args):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            candidates_df = original_suspects(*args)
            candidates_df.collect()
        assert "ReusedExchange" in get_plan_text(candidates_df, capsys)
        return original_suspects(*args)

    monkeypatch.setattr(line_dedup, "_suspects", check_plan)
    data_dir = f"{data_root}/sf0.001"
    actual = sorted(map(tuple, queries.line_dedup(spark, data_dir).collect()))
    assert actual == sorted(run_sql(data_dir, sql.LINE_DEDUP_SQL))


def test_splits_words_on_ascii_whitespace_without_rlike(spark, monkeypatch, capsys):
    plans = []
    original_scratch_table = line_dedup.scratch_table

    def capture_plan(df):
        plans.append(get_plan_text(df, capsys))
        return original_scratch_table(df)

    monkeypatch.setattr(line_dedup, "scratch_table", capture_plan)
    texts = [f"{space}a{space * 2}b c" for space in " \t\v\f\r "]
    filtered_df = filter_similar_lines(
        documents(spark, list(enumerate(texts))), rarity_bits=8
    )
    assert to_multiset(filtered_df, "doc_id") == to_multiset([(0,), (5,)])
    assert plans and "RLIKE" not in "".join(plans)


def test_lines_of_very_different_lengths_are_never_compared(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup._JaccardThreshold, "possible", lambda self: lit(True)
    )
    sizes_df = spark.range(1).selectExpr(
        "posexplode(array(3, 15, 17, 200)) AS (set_id, size)"
    )
    entries_df = sizes_df.selectExpr("*", "0 AS pos", "-7 AS token")
    hot_keys = HotKeys(entries_df, ["token"])
    threshold = line_dedup._JaccardThreshold.at_least(0.8)
    candidates_df = line_dedup._suspects(entries_df, hot_keys, threshold)
    assert to_multiset(candidates_df, "size", "token") == to_multiset(
        [(15, -7), (17, -7)]
    )


@pytest.mark.parametrize("threshold", ["0.8", "0.3"])
def test_detects_near_duplicates_at_length_filter_upper_bound(spark, threshold):
    def make_line(size, length):
        return " ".join(f"s{size}w{n}" for n in range(length))

    sizes = range(1, 150)
    short_lines = "\n".join(make_line(size, size) for size in sizes)
    longest_matches = "\n".join(
        make_line(size, size // Fraction(threshold)) for size in sizes
    )
    docs = documents(spark, [(1, short_lines), (2, longest_matches)])
    cleaned_df = remove_similar_lines(docs, float(threshold), rarity_bits=8)
    assert to_multiset(cleaned_df, "doc_id", "n_removed") == to_multiset(
        [(1, 0), (2, len(sizes))]
    )


def test_word_counting_and_ordering_scan_input_once(spark, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    counts_after_write = []
    original_scratch_table = line_dedup.scratch_table

    def read_text(doc_id):
        read_count.add(1)
        return f"a b w{doc_id % 10}"

    def capture_read_count(df):
        materialized_df = original_scratch_table(df)
        counts_after_write.append(read_count.value)
        return materialized_df

    monkeypatch.setattr(line_dedup, "scratch_table", capture_read_count)
    text_col = udf(read_text, "string").asNondeterministic()("doc_id")
    docs = spark.range(30).toDF("doc_id").withColumn("text", text_col)
    assert to_multiset(
        filter_similar_lines(docs, rarity_bits=8), "doc_id"
    ) == to_multiset(zip(range(10)))
    assert counts_after_write[0] == 30


def test_prefixes_start_with_rarest_word_and_hashes_are_unpersisted(spark, monkeypatch):
    hashed_dfs = []
    original_describe_lines = line_dedup._describe_lines

    def capture_hashes(hashed_df, *args):
        hashed_dfs.append(hashed_df)
        return original_describe_lines(hashed_df, *args)

    monkeypatch.setattr(line_dedup, "_describe_lines", capture_hashes)
    docs = documents(spark, [(n, f"a b c own{n} group{n % 2}") for n in range(20)])
    lines_df = line_dedup._materialize_line_features(
        pack_documents(docs), 16, line_dedup._JaccardThreshold.at_least(0.8)
    )
    first_tokens, second_tokens = zip(*(row.prefix for row in lines_df.collect()))
    assert (len(set(first_tokens)), len(set(second_tokens))) == (20, 2)
    assert [hashed_df.storageLevel.useDisk for hashed_df in hashed_dfs] == [False]


def test_each_hash_toggles_one_bit_in_full_and_quarter_bitmaps(spark):
    def compute_expected_row(members):
        bitmaps = [0] * 5
        for member in members:
            for bitmap_idx in (0, (member >> 62) + 3):
                bitmaps[bitmap_idx] ^= 1 << member % 64
        full_bitmap, *quarter_bitmaps = (
            (bits + 2**63) % 2**64 - 2**63 for bits in bitmaps[:4]
        )
        return (
            len(members),
            full_bitmap,
            *(quarter_bitmaps if len(members) >= 90 else [None] * 3),
        )

    rng = random.Random(0)
    hashes = [-(2**62), 0, 2**62, *(rng.randrange(-(2**63), 2**63) for _ in range(300))]
    sets = [[], hashes[:89], hashes[:90], hashes, list(range(1, 101))]
    lines_df = spark.createDataFrame(
        [(len(s), s) for s in sets], "size int, members array<long>"
    )
    result_df = line_dedup._with_bitmaps(lines_df)
    assert to_multiset(
        result_df, "size", "bitmap", *line_dedup._QUARTER_COLUMNS
    ) == to_multiset(map(compute_expected_row, sets))
