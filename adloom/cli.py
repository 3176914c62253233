"""Command-line interface: `python -m adloom list`, `run`, `load`, `watch`, `sql` or `compact`."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from adloom.jobs import Job, find_jobs, writes_tables
from adloom.plans.ingest import Source, get_next_offsets
from adloom.plans.load import load_feeds
from adloom.session import build_session
from adloom.sources import files, topics
from adloom.storage.progress import list_unread_files
from adloom.storage.warehouse import Warehouse
from adloom.streaming.alerts import start_feed_monitoring
from adloom.streaming.following import (
    STAGING_CONSUMERS,
    LateRowListener,
    start_staging_consumer,
)
from adloom.streaming.ingest import decode_bid_feed, read_file_feed, serve_latest
from adloom.streaming.loading import LiveFeed
from adloom.tables import BID_AVRO_SCHEMAS, BIDS, CLICKS, FEEDS, IMPRESSIONS, Feed

_OUTPUT_HELP = "a new folder for the whole result, instead of showing its start"
_KAFKA_OPTION = {
    "nargs": 2,
    "metavar": ("SERVERS", "SCHEMAS"),
    "help": "read topics from these brokers, with the Avro schemas in this Parquet table",
}
_TYPE_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda text: pd.Timedelta(text).to_pytimedelta(),
    Feed: lambda name: {feed.name: feed for feed in FEEDS}[name],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adloom").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adloom")
    subparsers = parser.add_subparsers(required=True)

    list_parser = subparsers.add_parser("list", help="name all jobs, or describe one")
    list_parser.add_argument(
        "job", nargs="?", choices=sorted(find_jobs()), metavar="JOB"
    )
    list_parser.set_defaults(command=_list)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=sorted(find_jobs()), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="a warehouse, or a folder of Parquet tables"
    )
    run_parser.add_argument(
        "--warehouse", help="where a job on a folder of Parquet tables writes"
    )
    run_parser.add_argument("--output", help=_OUTPUT_HELP)
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as lookback=7d, start=2025-04-07 or feed=bids",
    )
    run_parser.set_defaults(command=_run)

    feeds_parser = argparse.ArgumentParser(add_help=False)
    feeds_parser.add_argument(
        "--impressions", required=True, help="a folder of JSON lines, or a topic"
    )
    feeds_parser.add_argument("--clicks", required=True, help="a folder of CSV files")
    feeds_parser.add_argument(
        "--bids", required=True, help="a folder of Avro files, or a topic"
    )
    feeds_parser.add_argument(
        "--warehouse", required=True, help="the folder of the tables"
    )
    feeds_parser.add_argument("--kafka", **_KAFKA_OPTION)

    load_parser = subparsers.add_parser(
        "load", parents=[feeds_parser], help="take new input through to serving"
    )
    load_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="don't look at input received before this day",
    )
    load_parser.set_defaults(command=_load)

    watch_parser = subparsers.add_parser(
        "watch", parents=[feeds_parser], help="load and alert in real time"
    )
    watch_parser.add_argument(
        "--follow",
        nargs="+",
        default=[],
        choices=STAGING_CONSUMERS,
        help="live jobs on the staged rows",
    )
    watch_parser.add_argument(
        "--batch-size", type=int, help="the most messages of a topic at a time"
    )
    watch_parser.set_defaults(command=_watch)

    sql_parser = subparsers.add_parser("sql", help="query the tables of a warehouse")
    sql_parser.add_argument("query", help="a Spark SQL query")
    sql_parser.add_argument(
        "--warehouse", required=True, help="the folder of the tables"
    )
    sql_parser.add_argument("--output", help=_OUTPUT_HELP)
    sql_parser.set_defaults(command=_sql)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite tables, and name the folders left over"
    )
    compact_parser.add_argument("tables", nargs="+", metavar="TABLE")
    compact_parser.add_argument(
        "--warehouse", required=True, help="the folder of the tables"
    )
    compact_parser.set_defaults(command=_compact)
    return parser


def _list(options: argparse.Namespace) -> int:
    jobs = find_jobs()
    if options.job:
        print(f"{options.job}{inspect.signature(jobs[options.job])}\n")
        print(inspect.getdoc(jobs[options.job]))
        return 0
    for name, job in jobs.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(options: argparse.Namespace) -> int:
    job = find_jobs()[options.job]
    job_kwargs = dict(_parse_argument(job, assignment) for assignment in options.set)
    if writes_tables(job):
        job_kwargs["warehouse_dir"] = options.warehouse
    _write_or_show(
        job(build_session(f"adloom {options.job}"), options.data, **job_kwargs),
        options.output,
    )
    return 0


def _load(options: argparse.Namespace) -> int:
    """Load all feeds. Return 1 if the latest run failed, so a scheduler can detect the failure."""
    spark = build_session("adloom load")
    warehouse = Warehouse(spark, options.warehouse)
    runs_df = load_feeds(
        warehouse, {feed: _build_source(warehouse, feed, options) for feed in FEEDS}
    )
    sorted_runs_df = runs_df.orderBy("run_date", "feed", ascending=[False, True])
    sorted_runs_df.show()
    latest_run = sorted_runs_df.first()
    return int(latest_run is not None and latest_run.run_status != "SUCCESS")


def _watch(options: argparse.Namespace) -> int:
    """Run the streaming queries until any one terminates, so a supervisor can restart them all."""
    spark = build_session("adloom watch")
    warehouse = Warehouse(spark, options.warehouse)
    feeds = {feed: _build_live_feed(spark, feed, options) for feed in FEEDS}
    spark.streams.addListener(listener := LateRowListener())
    try:
        start_feed_monitoring(
            feeds, warehouse, then=[serve_latest], by_partition=bool(options.kafka)
        )
        for name in options.follow:
            start_staging_consumer(warehouse, name)
        spark.streams.awaitAnyTermination()
    finally:
        for query in spark.streams.active:
            query.stop()
        spark.streams.removeListener(listener)
    return 0


def _sql(options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(options.warehouse)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.query), options.output)
    return 0


def _compact(options: argparse.Namespace) -> int:
    """Compact tables and print the folders that can be deleted once active readers finish."""
    warehouse = _open_warehouse(options.warehouse)
    tables = {table.name: table for table in warehouse.tables()}
    if unknown := sorted(set(options.tables) - set(tables)):
        raise SystemExit(
            f"no such table: {', '.join(unknown)}; there are {', '.join(tables)}"
        )
    for name in options.tables:
        warehouse.compact(tables[name])
        for folder in warehouse.superseded_folders(tables[name]):
            print(folder)
    return 0


def _build_source(
    warehouse: Warehouse, feed: Feed, options: argparse.Namespace
) -> Source:
    """Build an incremental source from unread files or from a Kafka topic at its saved offsets."""
    spark = warehouse.spark
    location = getattr(options, feed.name)
    since = options.since
    if not options.kafka or feed is CLICKS:
        paths, progress = list_unread_files(warehouse, location, f"{feed.name}-files")
        return Source(
            files.READERS[feed](spark, paths, since), None if since else progress
        )
    servers, registry_path = options.kafka
    records_df = topics.read_topic(
        spark, servers, location, since, get_next_offsets(warehouse, feed)
    )
    if feed is IMPRESSIONS:
        return Source(topics.impression_messages(records_df))
    return Source(
        topics.bid_messages(
            topics.to_bid_frames(records_df), _read_registry(spark, registry_path)
        )
    )


def _build_live_feed(
    spark: SparkSession, feed: Feed, options: argparse.Namespace
) -> LiveFeed:
    location = getattr(options, feed.name)
    if not options.kafka or feed is CLICKS:
        return read_file_feed(spark, feed, location)
    servers, registry_path = options.kafka
    records_df = topics.stream_topic(spark, servers, location, options.batch_size)
    if feed is BIDS:
        return decode_bid_feed(
            topics.to_bid_frames(records_df),
            lambda: _read_registry(spark, registry_path),
        )
    return LiveFeed(topics.impression_messages(records_df))


def _read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BID_AVRO_SCHEMAS.schema).parquet(path)


def _open_warehouse(root: str) -> Warehouse:
    spark = build_session()
    if not Warehouse.exists(spark, root):
        raise SystemExit(f"{root} is not a warehouse")
    return Warehouse(spark, root)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _parse_argument(job: Job, assignment: str) -> tuple[str, object]:
    """Parse NAME=VALUE using the job's type annotation for that parameter."""
    name, _, raw_value = assignment.partition("=")
    annotation = typing.get_type_hints(job).get(name)
    for param_type, parse in _TYPE_PARSERS.items():
        if annotation in (param_type, param_type | None):
            try:
                return name, parse(raw_value)
            except (KeyError, ValueError):
                raise SystemExit(
                    f"{name} must be of type {param_type.__name__}, not '{raw_value}'"
                ) from None
    raise SystemExit(f"{job.__name__} has no parameter '{name}' that can be set here")
