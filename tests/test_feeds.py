"""Tests for raw feed parsing and ingestion. Lines are synthetic; most are deliberately malformed."""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from namesieve.plans.ingest import ingest_news, ingest_watchlists
from namesieve.sources.feeds import (
    CSV_ENTRY,
    WatchlistFiles,
    parse_news_lines,
    parse_watchlist_lines,
    read_news_files,
    read_watchlist_files,
)
from tests.support import to_multiset, configured, make_feed_line, frame

BAD_DATES = [
    "2025-02-29",
    "2025-1-01",
    "2025-10-01 ",
    "2025-10-01T00",
    "01/10/2025",
    "0000-01-01",
]
BAD_TIMES = [
    "20251001240000",
    "20251001006000",
    "20251001000060",
    "20250931000000",
    "202510011200",
]
BAD_TONES = ["NaN", "1e3", "+1", "1.", ".5", "1,5", " 1", "1d", "٣", "-", "1\n"]

EXPECTED_NEWS_STATUS = {
    make_feed_line(d="2024-02-29", dt="20251231235959", avg_tone="-007.50"): "ok",
    make_feed_line(d=""): "ok",
    make_feed_line("\xa0"): "ok",
    "": "bad_shape",
    make_feed_line("gkgrecordid") + "\t": "bad_shape",
    make_feed_line("gkgrecordid", "d"): "header",
    make_feed_line("", "never"): "no_id",
    make_feed_line("   "): "no_id",
    make_feed_line(d=" "): "bad_value",
    **{make_feed_line(d=text): "bad_value" for text in BAD_DATES},
    **{make_feed_line(dt=text): "bad_value" for text in BAD_TIMES},
    **{make_feed_line(avg_tone=text): "bad_value" for text in BAD_TONES},
}

EXPECTED_WATCHLIST_STATUS = {
    ("csv", "#1,,,,"): "ok",
    ("csv", '"id",,,,'): "header",
    ("csv", ",,,,"): "no_id",
    ("csv", "L1,,,"): "bad_shape",
    ("csv", 'L1,,,,"open'): "bad_shape",
    ("csv", 'L1,,"closed"early,,'): "bad_shape",
    ("CSV", "L1,,,,"): "bad_shape",
    ("json", ' {"id": "L1", "aliases": [null], "extra": {"id": 5}} '): "ok",
    ("json", "{}"): "no_id",
    ("json", ""): "bad_shape",
    ("json", "null"): "bad_shape",
    ("json", "{'id': 'L1'}"): "bad_shape",
    ("json", '[{"id": "L1"}]'): "bad_shape",
    ("json", '{"id": "L1"} {"id": "L2"}'): "bad_shape",
    ("json", '{"id": "L1"}, 0'): "bad_shape",
    ("json", '{"id": "L1"}]'): "bad_shape",
    ("json", '{"id": 1}'): "bad_shape",
    ("json", '{"id": "L1", "aliases": "One"}'): "bad_shape",
    ("json", '{"id": "L1", "aliases": ["One", 2]}'): "bad_shape",
}

VALUES = st.text("ab ,;\"\\'#\tд\n", max_size=6)
ENTRIES = st.lists(st.tuples(VALUES, VALUES, VALUES, VALUES), min_size=30, max_size=60)


def test_news_lines_get_first_matching_status(spark):
    parsed = parse_news_lines(
        frame(spark, "line string", zip(EXPECTED_NEWS_STATUS))
    ).collect()
    assert {row.line: row.status for row in parsed} == EXPECTED_NEWS_STATUS
    assert all(set(row[2:]) == {None} for row in parsed if row.status != "ok")


def test_news_fields_are_cast_and_otherwise_unchanged(spark):
    line = make_feed_line(
        " r1", dt="20250309023000", avg_tone="-1.50", text_stub=' "a\\b" '
    )
    row = parse_news_lines(frame(spark, "line string", [(line,)])).first()
    assert (row.gkgrecordid, row.text_stub, row.url) == (" r1", ' "a\\b" ', None)
    assert (row.d, row.dt, row.avg_tone) == (
        date(2025, 10, 1),
        datetime(2025, 3, 9, 2, 30),
        -1.5,
    )


def test_watchlist_lines_get_first_matching_status(spark):
    parsed_df = parse_watchlist_lines(
        frame(spark, "file_format string, line string", EXPECTED_WATCHLIST_STATUS)
    )
    assert {
        (row.file_format, row.line): row.status for row in parsed_df.collect()
    } == EXPECTED_WATCHLIST_STATUS


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(entries=ENTRIES)
def test_watchlist_entries_round_trip_through_csv_and_json(spark, entries):
    lines = []
    for entity_type, name, aliases, program_ids in entries:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(["L1", entity_type, name, aliases, program_ids])
        json_values = [
            "L1",
            entity_type,
            name,
            aliases.split(";"),
            program_ids.split(";"),
        ]
        lines.append(("csv", buffer.getvalue().removesuffix("\r\n")))
        lines.append(("json", json.dumps(dict(zip(CSV_ENTRY.names, json_values)))))
    parsed_df = parse_watchlist_lines(
        frame(spark, "file_format string, line string", lines)
    )
    expected = [("L1", *(value or None for value in entry)) for entry in entries]
    assert to_multiset(parsed_df, *CSV_ENTRY.names) == to_multiset(expected * 2)


def test_lines_are_numbered_in_order_across_file_splits(spark, tmp_path, as_if_large):
    (tmp_path / "feed.tsv").write_text("".join(f"line {n}\n" for n in range(1, 201)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = to_multiset(read_news_files(spark, str(tmp_path)), "line_id", "line")
    assert lines == to_multiset((n, f"line {n}") for n in range(1, 201))


def test_news_ingestion_appends_only_new_files(spark, tmp_path, folder):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    lines = [make_feed_line("a"), make_feed_line("a"), "", make_feed_line("b", "")]
    (input_dir / "1.tsv").write_text("\n".join(lines))
    ingest_news(read_news_files(spark, str(input_dir)), folder)
    (input_dir / "2.tsv").write_text(make_feed_line("a"))
    result = ingest_news(read_news_files(spark, str(input_dir)), folder)

    assert to_multiset(result.accepted.read(), "gkgrecordid") == {("a",): 3, ("b",): 1}
    assert result.accepted.partitions() == ["2025-10-01"]
    (rejected,) = result.quarantine.read().collect()
    assert (rejected.line_id, rejected.line, rejected.status) == (3, "", "bad_shape")
    assert rejected.file_name.endswith("/1.tsv")


def test_watchlist_ingestion_overwrites_accepted_and_quarantine_tables(
    spark, tmp_path, folder
):
    (tmp_path / "a.csv").write_text(
        "id,schema,name,aliases,program_ids\nL1,Person,One,,\n"
    )
    (tmp_path / "b.json").write_text('{"id": "L2", "name": "Two"}\n')
    published_on = date(2025, 6, 2)
    sources = {
        "a": WatchlistFiles(str(tmp_path / "a.csv"), "csv", published_on),
        "b": WatchlistFiles(str(tmp_path / "b.json"), "json"),
    }
    result = ingest_watchlists(read_watchlist_files(spark, sources), folder)
    assert to_multiset(result.accepted.read(), "dataset", "id") == to_multiset(
        [("a", "L1"), ("b", "L2")]
    )
    assert to_multiset(result.quarantine.read(), "published_on", "status") == {
        (published_on, "header"): 1
    }

    result = ingest_watchlists(read_watchlist_files(spark, {"b": sources["b"]}), folder)
    assert (result.accepted.read().count(), result.quarantine.read().count()) == (1, 0)
