"""Command-line interface: ``python -m namesieve`` or ``spark-submit namesieve/__main__.py``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from namesieve.functions.names import NameRule
from namesieve.plans.daily import run_daily_screening
from namesieve.plans.desk import RefreshResults
from namesieve.plans.ingest import (
    IngestResult,
    ingest_news,
    ingest_watchlists,
    get_latest_entries,
)
from namesieve.plans.refresh import refresh
from namesieve.queries.catalog import QUERIES
from namesieve.queries.common import DEFAULT_SETTINGS
from namesieve.runtime import build_session
from namesieve.settings import Settings
from namesieve.sources.feeds import (
    WatchlistFiles,
    read_news_files,
    read_watchlist_files,
)
from namesieve.sources.inputs import scan, watchlist_scan
from namesieve.sources.schemas import MATCH_REVIEWS, NEWS, WATCHLIST_CHANGES
from namesieve.sources.table import Table
from namesieve.streaming.job import read_file_stream
from namesieve.streaming.screening import BurstStream, DailyHitStream, HitStream
from namesieve.vectors.onnx_model import OnnxModel

_STREAM_CLASSES = {"hits": HitStream, "daily": DailyHitStream, "bursts": BurstStream}

_SETTING_OPTIONS = {
    "run_date": (
        date.fromisoformat,
        "the day that the news window is counted back from",
    ),
    "window_days": (int, "the length of the news window"),
    "neighbours": (int, "how many nearest spellings a name may match"),
    "max_distance": (float, "the greatest cosine distance of a match"),
    "probe_fraction": (float, "search this share of a vector index instead of exactly"),
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("namesieve").setLevel(logging.INFO)
    args = _parser().parse_args(argv)
    args.run(args)


def _refresh(args: Namespace) -> None:
    """Bring the stored state, hits and reports up to date."""
    settings = _settings(args, Settings())
    store = refresh(
        build_session(), args.news, args.watchlist, args.state, settings, args.views
    )
    store.counts.read().show()


def _daily(args: Namespace) -> None:
    """Apply a day's feed files and list edits to a refresh, and log how the alerts changed."""
    spark = build_session()
    settings = _settings(args, Settings())
    edits = scan(spark, args.edits, WATCHLIST_CHANGES, "edits") if args.edits else None
    log = run_daily_screening(
        spark, read_news_files(spark, args.files), edits, args.state, settings
    ).read()
    log.filter(log.run_date == settings.run_date).groupBy("outcome").count().show()


def _lookup(args: Namespace) -> None:
    """Look names up in a finished refresh; without names, show the hits of the riskiest ones."""
    spark = build_session()
    results = RefreshResults(spark, args.state)
    requests = spark.createDataFrame([(name,) for name in args.names], "name string")
    (results.risk_report(requests) if args.names else results.risk_drilldown()).show(
        200, truncate=40
    )


def _triage(args: Namespace) -> None:
    """Apply analysts' verdicts to the hits of a finished refresh, and queue the unreviewed ones."""
    spark = build_session()
    reviews = scan(spark, args.reviews, MATCH_REVIEWS, "reviews")
    RefreshResults(spark, args.state).triage(reviews, args.out).groupBy(
        "status"
    ).count().show()


def _stream(args: Namespace) -> None:
    """Screen the Parquet files of articles that arrive in a folder."""
    spark = build_session()
    watchlist = watchlist_scan(spark, args.watchlist)
    job = _STREAM_CLASSES[args.keep](
        spark, args.state, watchlist, _settings(args, Settings())
    )
    job.follows_clock = args.run_date is None
    articles = read_file_stream(
        spark, args.news, NEWS, maxBytesPerTrigger=args.batch_bytes
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(articles, **trigger).awaitTermination()


def _ingest_news(args: Namespace) -> None:
    """Load a folder of tab-separated news files."""
    _show_rejections(
        ingest_news(read_news_files(build_session(), args.files), args.out)
    )


def _ingest_lists(args: Namespace) -> None:
    """Load the CSV and JSON files of several lists; OUT/latest is the watchlist that they give."""
    spark = build_session()
    watchlists = {
        dataset: WatchlistFiles(folder, file_format)
        for dataset, file_format, folder in args.list
    }
    result = ingest_watchlists(read_watchlist_files(spark, watchlists), args.out)
    Table(spark, f"{args.out}/latest").replace(
        get_latest_entries(result.accepted.read())
    )
    _show_rejections(result)


def _query(args: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    if args.state and "folder" not in query_params:
        raise SystemExit(f"{args.name} keeps no state")
    available_options = {
        "settings": _settings(args, DEFAULT_SETTINGS),
        "folder": args.state,
    }
    options = {
        name: value for name, value in available_options.items() if name in query_params
    }
    result = query(build_session(), args.data, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)


def _queries(args: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _list_unused_folders(args: Namespace) -> None:
    """List the folders of a stored table that its current version does not need."""
    for location in Table(build_session(), args.table).unused_locations():
        print(location)


def _show_rejections(result: IngestResult) -> None:
    result.quarantine.read().groupBy("status").count().show()


def _settings(args: Namespace, defaults: Settings) -> Settings:
    overrides = {
        name: value
        for name in _SETTING_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if args.keep_scripts:
        overrides["names"] = NameRule(keep_scripts=True)
    if args.model:
        overrides["model"] = OnnxModel.from_folder(args.model)
    return replace(defaults, **overrides)


def _parser() -> ArgumentParser:
    settings_parser = ArgumentParser(add_help=False)
    for name, (arg_type, help_text) in _SETTING_OPTIONS.items():
        settings_parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help=help_text
        )
    settings_parser.add_argument(
        "--keep-scripts", action="store_true", help="keep non-Latin letters"
    )
    settings_parser.add_argument(
        "--model", metavar="FOLDER", help="an ONNX encoder and its tokenizer"
    )

    parser = ArgumentParser("namesieve", description="Screen news against watchlists.")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *required: str, with_settings: bool = False
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name,
            help=handler.__doc__,
            parents=[settings_parser] if with_settings else [],
        )
        subparser.set_defaults(run=handler)
        for option in required:
            subparser.add_argument(option, required=True, metavar="PATH")
        return subparser

    add_command(
        "refresh", _refresh, "--news", "--watchlist", "--state", with_settings=True
    ).add_argument(
        "--views",
        metavar="NAMESPACE",
        help="keep the seven views in this part of the catalog",
    )
    add_command("daily", _daily, "--files", "--state", with_settings=True).add_argument(
        "--edits", metavar="PATH", help="the watchlist changes"
    )
    add_command("lookup", _lookup, "--state").add_argument(
        "names", nargs="*", metavar="NAME"
    )
    add_command("triage", _triage, "--state", "--reviews", "--out")
    stream = add_command(
        "stream", _stream, "--news", "--watchlist", "--state", with_settings=True
    )
    stream.add_argument(
        "--keep", choices=_STREAM_CLASSES, default="hits", help="what to store"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '15 minutes'"
    )
    stream.add_argument(
        "--batch-bytes", type=int, default=64 << 30, help="input size of a batch"
    )
    add_command("ingest-news", _ingest_news, "--files", "--out")
    add_command("ingest-lists", _ingest_lists, "--out").add_argument(
        "--list",
        nargs=3,
        action="append",
        required=True,
        metavar=("DATASET", "FORMAT", "FOLDER"),
    )
    query = add_command("query", _query, "--data", with_settings=True)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--state", metavar="PATH", help="where a storing query keeps its tables"
    )
    query.add_argument(
        "--out", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    add_command("queries", _queries)
    add_command("unused", _list_unused_folders, "--table")
    return parser
