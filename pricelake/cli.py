"""Run the lakehouse's jobs from the command line.

Secrets come from the environment: PRICELAKE_API_KEY, PRICELAKE_DB_USER and PRICELAKE_DB_PASSWORD.
The exit status is 1 if a job ends with something that needs attention, such as a stopped feed.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from pricelake import maintenance
from pricelake.plans import cursors, record_load, silver
from pricelake.plans.api_ingest import ingest_from_api
from pricelake.plans.bootstrap import collect_table_stats
from pricelake.plans.lenient_ingest import ingest_lenient
from pricelake.plans.migration import migrate_lenient
from pricelake.plans.repair import recover_quarantined
from pricelake.plans.star_repair import repair_star
from pricelake.plans.strict_ingest import ingest_strict, stopped_feeds
from pricelake.quality.constraints import check_foreign_keys, check_unique_keys
from pricelake.queries import all_queries
from pricelake.schema import BRONZE, FEED_PAGES, FEED_RECORDS, STORED_TABLES
from pricelake.session import build_session
from pricelake.sources.client import FetchOptions
from pricelake.sources.database import Database, PriceTable
from pricelake.sources.download import DOWNLOAD_STATUS, download_feeds, pages_to_ingest
from pricelake.sources.lakehouse import Lakehouse
from pricelake.sources.record_files import read_record_files
from pricelake.sources.transports import HttpTransport
from pricelake.streaming import anomalies, pages, records
from pricelake.streaming.runner import StreamOptions, read_stream
from pricelake.streaming.silver import refresh_star

Arguments = argparse.Namespace
Argument = tuple[str, dict[str, Any]]
# A command returns True if something needs attention.
Command = Callable[[Arguments], bool | None]

STREAMS = {
    "ingest": (FEED_PAGES, pages.ingest_pages),
    "fetch-health": (FEED_PAGES, pages.watch_fetch_health),
    "current-prices": (FEED_RECORDS, records.keep_current_prices),
    "daily-prices": (FEED_RECORDS, records.keep_daily_prices),
    "revision-alerts": (FEED_RECORDS, records.alert_on_revisions),
    "anomaly-scores": (FEED_RECORDS, anomalies.score_records),
    "star": (BRONZE, refresh_star),
}

_STOPPED_FEEDS_HEADING = "feeds stopped by a failing page"
_COMMANDS: dict[Command, Sequence[Argument]] = {}


def argument(name: str, **kwargs: Any) -> Argument:
    """Bundle an argument name and its options for `add_argument`."""
    return name, kwargs


def command(*arguments: Argument) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with its docstring as the help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


LAKE_ARGS = (
    argument("lake", help="the lakehouse's root folder"),
    argument(
        "--seed", help="a folder of <table>.parquet data that the tables start from"
    ),
)
API_ARGS = (
    argument("url", help="the API's base address"),
    argument("feeds", nargs="+", help="the resources under that address"),
    argument(
        "--passes",
        type=int,
        default=1,
        help="how often to try feeds that end refused or unanswered",
    ),
    argument("--cool-off", type=float, default=60.0, help="seconds between passes"),
    *(
        argument(f"--{opt.name.replace('_', '-')}", type=opt.type, default=opt.default)
        for opt in fields(FetchOptions)
    ),
)
PAGES_ARG = argument(
    "--pages", help="Parquet data of landed responses; by default the lakehouse's own"
)
MODE_ARG = argument(
    "--mode", choices=(cursors.STRICT, cursors.LENIENT), default=cursors.STRICT
)
FEED_ARG = argument(
    "--feed",
    default=record_load.DEFAULT_FEED,
    help="the feed's name in the audit and the quarantine",
)
OUTPUT_ARG = argument(
    "--output", help="a new folder for the whole result, which is otherwise previewed"
)


@command(*LAKE_ARGS)
def init(args: Arguments) -> None:
    """Create any missing tables and list all tables."""
    lake = _open_lakehouse(args)
    print("created:", ", ".join(lake.create_missing(*STORED_TABLES)) or "nothing")
    collect_table_stats(lake).show(truncate=False)


@command(*LAKE_ARGS, *API_ARGS)
def pull(args: Arguments) -> bool:
    """Ingest from the API into bronze with auditing, committing each batch of pages before fetching the next."""
    lake = _open_lakehouse(args)
    fetch_args = _build_fetch_options(args), args.passes, args.cool_off
    results = ingest_from_api(
        args.url, _get_api_key(), lake, _build_feeds_df(args, lake), *fetch_args
    )
    return _report_findings(
        "feeds that stopped early",
        results.filter("outcome not in ('applied', 'empty')"),
    )


@command(*LAKE_ARGS, *API_ARGS, MODE_ARG)
def download(args: Arguments) -> bool:
    """Download feeds from the API, resuming each from its cursor, without ingesting them."""
    lake = _open_lakehouse(args)
    offsets = cursors.with_start(
        _build_feeds_df(args, lake), cursors.read_cursors(lake, args.mode)
    )
    download_feeds(
        offsets,
        HttpTransport(args.url, _get_api_key()),
        lake,
        _build_fetch_options(args),
        args.passes,
        args.cool_off,
    )
    return _report_findings(
        "incomplete downloads", lake.read(DOWNLOAD_STATUS).filter("not complete")
    )


@command(*LAKE_ARGS, PAGES_ARG, MODE_ARG)
def ingest(args: Arguments) -> bool:
    """Merge landed pages into bronze."""
    lake = _open_lakehouse(args)
    if args.mode == cursors.LENIENT:
        print(ingest_lenient(_read_fetched_pages(args, lake), lake))
        return False
    ingest_strict(_read_fetched_pages(args, lake), lake)
    return _report_findings(_STOPPED_FEEDS_HEADING, stopped_feeds(lake))


@command(
    *LAKE_ARGS,
    argument("feed"),
    argument("offset", type=int, help="the next record to ingest"),
    MODE_ARG,
)
def move_cursor(args: Arguments) -> None:
    """Set the offset a feed resumes from, for example to skip a page that keeps failing."""
    cursors.move_cursor(_open_lakehouse(args), args.feed, args.offset, args.mode)


@command(
    *LAKE_ARGS,
    argument("folder", help="a folder of JSON files with one raw record per line"),
    argument("--how", choices=("upsert", "lenient", "backfill"), default="upsert"),
    FEED_ARG,
)
def load_records(args: Arguments) -> None:
    """Merge a folder of JSON record files into bronze."""
    lake = _open_lakehouse(args)
    raw = read_record_files(lake.spark, args.folder)
    if args.how == "backfill":
        print(
            "rows appended:",
            record_load.backfill_bronze(
                record_load.StagedRecords.of(raw), lake, args.feed
            ).count(),
        )
    else:
        load = (
            record_load.upsert_records
            if args.how == "upsert"
            else record_load.restamp_records
        )
        print(load(raw, lake, args.feed))


@command(*LAKE_ARGS, FEED_ARG)
def recover(args: Arguments) -> None:
    """Repair quarantined records and insert those missing from bronze."""
    print(
        "rows recovered:", recover_quarantined(_open_lakehouse(args), args.feed).count()
    )


@command(
    *LAKE_ARGS,
    argument(
        "--full", action="store_true", help="read all of bronze, not only what changed"
    ),
)
def star(args: Arguments) -> None:
    """Refresh the star schema from bronze."""
    load = silver.build_star if args.full else silver.catch_up_star
    print(load(_open_lakehouse(args)))


@command(*LAKE_ARGS)
def repair(args: Arguments) -> None:
    """Reconcile the star schema with bronze, backing up every fact row that is deleted or updated."""
    repair_star(_open_lakehouse(args)).groupBy("action").count().show()


@command(*LAKE_ARGS)
def migrate(args: Arguments) -> None:
    """Migrate rows that exist only in the lenient table into bronze."""
    migrate_lenient(_open_lakehouse(args)).groupBy("outcome").count().show()


@command(*LAKE_ARGS, PAGES_ARG, OUTPUT_ARG)
def refresh(args: Arguments) -> bool:
    """Ingest landed pages, load the star schema and show its monthly prices."""
    lake = _open_lakehouse(args)
    _write_or_show(
        silver.refresh_and_report(_read_fetched_pages(args, lake), lake), args
    )
    return _report_findings(_STOPPED_FEEDS_HEADING, stopped_feeds(lake))


@command(*LAKE_ARGS)
def check(args: Arguments) -> bool:
    """Check the unique and foreign keys of the stored tables."""
    lake = _open_lakehouse(args)
    has_duplicates = _report_findings(
        "repeated keys", check_unique_keys(lake).filter("surplus_rows > 0")
    )
    return (
        _report_findings(
            "rows without a parent", check_foreign_keys(lake).filter("orphan_rows > 0")
        )
        or has_duplicates
    )


@command(
    *LAKE_ARGS,
    argument("jdbc_url"),
    argument("--table", default="prices"),
    argument("--driver", help="the JDBC class, if its jar does not announce it"),
    argument("--connections", type=int, default=Database.connections),
    argument(
        "--after-batch", type=int, help="send only the rows that later batches wrote"
    ),
)
def publish(args: Arguments) -> None:
    """Upsert bronze into a table of a relational database."""
    lake = _open_lakehouse(args)
    secrets = {
        name: os.environ.get(f"PRICELAKE_DB_{name.upper()}")
        for name in ("user", "password")
    }
    properties = {
        name: value
        for name, value in {**secrets, "driver": args.driver}.items()
        if value
    }
    database = Database(args.jdbc_url, properties, args.connections)
    bronze = lake.read(BRONZE)
    if args.after_batch is not None:
        bronze = bronze.filter(col("batch_id") > args.after_batch)
    print(
        "rows published:", PriceTable(lake.spark, database, args.table).upsert(bronze)
    )


@command(*LAKE_ARGS)
def train(args: Arguments) -> None:
    """Train the models for the anomaly-scores stream on bronze."""
    lake = _open_lakehouse(args)
    anomalies.train_models(lake.read(BRONZE), lake)


@command(
    *LAKE_ARGS,
    argument("job", choices=STREAMS),
    argument("inbox", help="a folder or glob"),
    argument("--checkpoint", help="by default a folder inside the lakehouse"),
    argument(
        "--interval",
        help="such as '1 minute'; without it the job stops when it has caught up",
    ),
    argument("--files-per-batch", type=int),
)
def stream(args: Arguments) -> None:
    """Run a streaming job on the Parquet files that appear in a folder."""
    lake = _open_lakehouse(args)
    spec, job = STREAMS[args.job]
    options = StreamOptions(
        args.checkpoint or f"{lake.root}/checkpoints/{args.job}", args.interval
    )
    job(
        read_stream(lake.spark, args.inbox, spec, args.files_per_batch), options, lake
    ).awaitTermination()


@command(
    *LAKE_ARGS, argument("--min-folders", type=int, default=maintenance.MIN_FOLDERS)
)
def compact(args: Arguments) -> None:
    """Compact the folders created by appends, and list all unused folders."""
    lake = _open_lakehouse(args)
    maintenance.compact(lake, args.min_folders)
    for folder in maintenance.find_unused_folders(lake):
        print(folder)


@command(
    *LAKE_ARGS,
    argument("statement", help="Spark SQL over the tables by their names"),
    OUTPUT_ARG,
)
def sql(args: Arguments) -> None:
    """Run an ad-hoc query on the lakehouse."""
    lake = _open_lakehouse(args)
    lake.register_views(*maintenance.ALL_TABLES)
    _write_or_show(lake.spark.sql(args.statement), args)


@command(
    argument("name", choices=all_queries(), metavar="name"),
    argument("folder"),
    OUTPUT_ARG,
)
def query(args: Arguments) -> None:
    """Run a predefined query on a folder of tables."""
    _write_or_show(
        all_queries()[args.name](build_session(args.master), args.folder), args
    )


@command()
def queries(args: Arguments) -> None:
    """List the predefined queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:30}{query_fn.__doc__.splitlines()[0]}")


def _open_lakehouse(args: Arguments) -> Lakehouse:
    return Lakehouse(build_session(args.master), args.lake, args.seed)


def _get_api_key() -> str:
    return os.environ.get("PRICELAKE_API_KEY", "")


def _build_feeds_df(args: Arguments, lake: Lakehouse) -> DataFrame:
    return lake.spark.range(1).select(
        explode(lit(sorted(set(args.feeds)))).alias("feed_name")
    )


def _build_fetch_options(args: Arguments) -> FetchOptions:
    return FetchOptions(
        **{option.name: getattr(args, option.name) for option in fields(FetchOptions)}
    )


def _read_fetched_pages(args: Arguments, lake: Lakehouse) -> DataFrame:
    return (
        lake.spark.read.schema(FEED_PAGES.schema).parquet(args.pages)
        if args.pages
        else pages_to_ingest(lake)
    )


def _report_findings(heading: str, findings: DataFrame) -> bool:
    if findings.isEmpty():
        return False
    print(f"{heading}:")
    findings.show(truncate=False)
    return True


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("pricelake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name, kwargs in arguments:
            subparser.add_argument(name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricelake").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return int(bool(args.run(args)))
