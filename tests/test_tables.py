from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from namesieve.plans.corpus import Corpus
from namesieve.plans.ingest import read_news_quarantine
from namesieve.plans.watchlist import StoredWatchlist
from namesieve.queries.catalog import QUERIES
from namesieve.sources import folders, schemas
from namesieve.sources.export import replace_export
from namesieve.sources.inputs import watchlist_scan
from namesieve.sources.schemas import (
    LONG,
    TIME,
    VECTOR,
    SchemaError,
    columns,
    enforce_schema,
)
from namesieve.sources.table import Table
from tests import odd_tables
from tests.support import (
    article,
    to_multiset,
    make_feed_line,
    frame,
    news,
    run_sql,
    watchlist,
)

ID_SCHEMA = columns(id=LONG)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_missing_table_reads_as_empty_only_with_a_schema(spark, folder):
    assert Table(spark, folder, ID_SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, folder).read()


def test_append_replace_and_time_travel(spark, folder):
    table = Table(spark, folder)
    assert (table.append(spark.range(2)), table.append(spark.range(1))) == (2, 1)
    snapshot_df = table.read()
    old_locations = table.locations()
    table.replace(snapshot_df.filter("id = 1"))
    assert ids(table.read()) == ids(spark.read.parquet(*table.locations())) == [1]
    assert ids(snapshot_df) == ids(table.read(version=2)) == [0, 0, 1]
    assert table.unused_locations() == old_locations


def test_cleanup_removes_superseded_writes_from_current_run_only(
    spark, folder, monkeypatch
):
    table = Table(spark, folder, ID_SCHEMA)
    table.replace(spark.range(1))
    (previous_run_path,) = table.locations()
    monkeypatch.setattr(folders, "_CLAIMED", defaultdict(set))
    for row_count in range(2, 12):
        table.replace(spark.range(row_count))
    assert (
        len(table.unused_locations()) == 3
        and previous_run_path in table.unused_locations()
    )
    assert [table.read(version).count() for version in (1, 9, 10, 11)] == [1, 9, 10, 11]
    with pytest.raises(KeyError):
        folders.Folder(spark, folder).release("_commits")


def test_parquet_readers_see_only_the_latest_export(spark, folder, monkeypatch):
    replace_export(spark.range(5), folder)
    monkeypatch.setattr(folders, "_CLAIMED", defaultdict(set))
    for row_count in (4, 0, 3):
        assert ids(replace_export(spark.range(row_count), folder)) == list(
            range(row_count)
        )
    assert sorted(pq.read_table(folder)["id"].to_pylist()) == [0, 1, 2]
    assert pq.read_table(f"{folder}/_replaced").num_rows == 5


def test_empty_append_does_not_create_a_version(spark, folder):
    table = Table(spark, folder, ID_SCHEMA)
    for i in range(5):
        table.append(spark.range(1, numPartitions=1))
        assert table.version == i + 1
    table.append(spark.range(0))
    assert table.version == 5


def test_failed_and_uncommitted_writes_are_ignored(spark, folder):
    table = Table(spark, folder, ID_SCHEMA)
    table.replace(spark.range(2))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('made up for the test'))"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df.toDF("id"))
    spark.range(100).write.parquet(f"{folder}/write=v2_unfinished")
    assert ids(table.read()) == [0, 1]
    assert f"{folder}/write=v2_unfinished" in table.unused_locations()


def test_concurrent_writer_cannot_overwrite_a_commit(spark, folder, monkeypatch):
    slow_writer = Table(spark, folder, ID_SCHEMA)
    write_files = Table._write_files

    def write_after_concurrent_commit(df, path):
        Table(spark, folder, ID_SCHEMA).append(spark.range(1))
        return write_files(slow_writer, df, path)

    monkeypatch.setattr(slow_writer, "_write_files", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.append(spark.range(5))
    assert ids(slow_writer.read()) == [0]


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    invalid_df = watchlist(spark).drop("aliases").withColumn("id", lit(1))
    with pytest.raises(SchemaError, match="id is int, not string; aliases is missing"):
        watchlist_scan(spark, invalid_df)


def test_enforce_schema_allows_lossless_casts(spark):
    df = spark.range(1).selectExpr(
        "1 AS ID",
        "array(0.5F) AS v",
        "TIMESTAMP '2025-11-02 09:30:00Z' AS t",
        "0 AS extra",
    )
    result_df = enforce_schema(df, columns(id=LONG, v=VECTOR, t=TIME), "rows")
    assert result_df.dtypes == [
        ("id", "bigint"),
        ("v", "array<double>"),
        ("t", "timestamp_ntz"),
    ]
    assert result_df.first().t == datetime(2025, 11, 2, 9, 30)


def test_inputs_may_be_paths_stored_tables_or_catalog_names(spark, folder):
    watchlist_df = watchlist(spark, ("W1",))
    watchlist_df.write.parquet(f"{folder}/plain")
    Table(spark, f"{folder}/stored").replace(watchlist_df)
    watchlist_df.createOrReplaceTempView("listed")
    for source in (f"{folder}/plain", f"{folder}/stored", "listed"):
        assert ids(watchlist_scan(spark, source)) == ["W1"]


@pytest.mark.parametrize(
    "name",
    [
        "news_feed_ingest",
        "lexicon_append",
        "lexicon_embed",
        "watchlist_merge",
        "watchlist_embed",
        "scored_hits_export",
    ],
)
def test_job_rerun_in_same_folder_is_idempotent(spark, odd_dir, folder, name):
    QUERIES[name](spark, odd_dir, folder=folder)
    assert to_multiset(QUERIES[name](spark, odd_dir, folder=folder)) == to_multiset(
        run_sql(odd_dir, name)[1]
    )


def test_corpus_replace_overwrites_table_and_sorts_within_date_partitions(
    spark, folder
):
    corpus = Corpus(spark, folder)
    articles = [
        article("a", f"2025-09-0{1 + n % 3}", url=f"u{n * 7 % 30:02}")
        for n in range(30)
    ]
    corpus.replace(news(spark, *articles), date(2025, 9, 1))
    corpus.replace(news(spark, *articles, article("undated", None)), date(2025, 9, 2))
    assert corpus.table.partitions() == ["2025-09-02", "2025-09-03"]
    for file in corpus.table.read().inputFiles():
        urls = pq.ParquetFile(file.removeprefix("file://")).read()["url"].to_pylist()
        assert urls == sorted(urls)

    day_df = corpus.read(date(2025, 9, 3), date(2025, 9, 3))
    assert day_df.count() == 10 and all(
        "d=2025-09-03" in file for file in day_df.inputFiles()
    )
    with pytest.raises(ValueError, match="start date"):
        corpus.read(None)


def test_duplicate_articles_are_distributed_across_write_tasks(spark, folder):
    corpus = Corpus(spark, folder)
    corpus.replace(
        news(spark, *[article("same")] * 400).repartition(8), date(2025, 9, 1)
    )
    assert len(corpus.table.read().inputFiles()) >= 4


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, folder):
    corpus = Corpus(spark, f"{folder}/c")
    quarantine = read_news_quarantine(spark, f"{folder}/q")
    day_by_id = {"expires": "01", "moves": "02", "stays": "02", "untouched": "03"}
    articles = [
        article(record_id, f"2025-09-{day}") for record_id, day in day_by_id.items()
    ]
    corpus.replace(news(spark, *articles), date(2025, 9, 1))
    unaffected_files = corpus.read(date(2025, 9, 3), date(2025, 9, 3)).inputFiles()
    lines = [
        make_feed_line("moves", "2025-09-04"),
        make_feed_line("added", "2025-09-04"),
        "cut short",
    ]
    rows = [(n, "f", datetime(2025, 10, 1), line) for n, line in enumerate(lines)]
    for _ in range(2):
        corpus.upsert(
            frame(spark, schemas.NEWS_FEED_LINES, rows), date(2025, 9, 2), quarantine
        )
        assert sorted(
            (row.gkgrecordid, row.d.day) for row in corpus.table.read().collect()
        ) == [
            ("added", 4),
            ("moves", 4),
            ("stays", 2),
            ("untouched", 3),
        ]
        assert to_multiset(quarantine.read(), "line", "status") == {
            ("cut short", "bad_shape"): 1
        }
    assert (
        corpus.read(date(2025, 9, 3), date(2025, 9, 3)).inputFiles() == unaffected_files
    )


def test_watchlist_merge_ignores_arrival_order_and_redelivery(spark, folder, odd_dir):
    target = StoredWatchlist(spark, folder)
    target.replace(watchlist(spark, *odd_tables.WATCHLIST))
    for change_batch in (
        odd_tables.CHANGES[4:],
        odd_tables.CHANGES[:4],
        odd_tables.CHANGES,
    ):
        target.merge(frame(spark, schemas.WATCHLIST_CHANGES, change_batch))
        assert to_multiset(target.read()) == to_multiset(
            run_sql(odd_dir, "watchlist_merge")[1]
        )
