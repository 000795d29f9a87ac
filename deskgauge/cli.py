"""Command-line interface. Run ``python -m deskgauge <command> --help`` for usage."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from deskgauge.feeds import APPLICATIONS, FEEDS, Feed
from deskgauge.functions.periods import Between, parse_period
from deskgauge.plans import exports, housekeeping, refresh
from deskgauge.plans.backfill import BACKFILL_FEEDS, DepartmentScores
from deskgauge.plans.incremental import DailyApplicationStats
from deskgauge.plans.monthly_load import MonthlyLoad
from deskgauge.session import build_session
from deskgauge.sources.csv_files import read_csv_files
from deskgauge.sources.dataset import (
    read_clean,
    read_exports,
    read_periods,
    read_records,
)
from deskgauge.sources.serving import ConnectorStore, FileStore, ServingStore
from deskgauge.sources.tables import Table
from deskgauge.sources.topics import ArchivedTopics, FolderTopics, KafkaTopics, Topics
from deskgauge.streaming.cross_feed import published_department_scores
from deskgauge.streaming.jobs import STREAM_JOBS, LaunchConfig
from deskgauge.streaming.lateness import DEFAULT_DELAY
from deskgauge.streaming.runner import LIVE_INTERVAL, StreamRun, utc_now

PACKAGES = (
    "sources",
    "operators",
    "indicators",
    "plans",
    "streaming",
    "analytics",
    "models",
)
PERIOD_OPTIONS = ("period", "earlier", "recent")

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, resulting in a non-zero exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("deskgauge").setLevel(logging.INFO)
    arguments.command(arguments)


def discover_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the predefined queries in one of the ``PACKAGES``, keyed by name."""
    module = importlib.import_module(f"deskgauge.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }


def publish(arguments: Arguments) -> None:
    """Publish records from CSV exports to the topics as JSON messages."""
    spark = build_session("deskgauge-publish")
    exports.publish_exports(
        _read_export_files(spark, arguments),
        _create_topics(spark, arguments),
        _get_selected_feeds(arguments),
    )


def ingest(arguments: Arguments) -> None:
    """Load CSV exports into one table per feed, with all columns as strings."""
    spark = build_session("deskgauge-ingest")
    exports.load_exports(
        _read_export_files(spark, arguments),
        arguments.output,
        _get_selected_feeds(arguments),
    )


def stream(arguments: Arguments) -> None:
    """Run a streaming job, every 30 seconds until stopped or once over all available input."""
    spark = build_session(f"deskgauge-{arguments.job}")
    run = StreamRun(
        arguments.output,
        interval=None if arguments.to_end else arguments.interval,
        checkpoints=arguments.checkpoints,
        expire_rows=arguments.expire,
        serving=_create_serving_store(spark, arguments),
        final=arguments.final,
    )
    delay = timedelta(minutes=arguments.delay_minutes)
    if arguments.archive:
        source = ArchivedTopics(spark, arguments.archive, dict(arguments.topic_option))
    else:
        source = _create_topics(spark, arguments)
    STREAM_JOBS[arguments.job](LaunchConfig(source, run, arguments.as_of, delay))


def refresh_tables(arguments: Arguments) -> None:
    """Run the monthly full refresh of all fifteen indicator tables from CSV exports."""
    files = _read_export_files(build_session("deskgauge-refresh"), arguments)
    refresh.refresh_from_exports(files, arguments.output, _resolve_as_of(arguments))


def load_month(arguments: Arguments) -> None:
    """Overwrite the latest month in each feed's clean table."""
    spark = build_session("deskgauge-load-month")
    for feed in _get_selected_feeds(arguments):
        records = read_records(spark, arguments.data, feed)
        loader = MonthlyLoad(records, feed, arguments.output, _resolve_as_of(arguments))
        if arguments.with_history:
            loader.load_history()
        loader.load_latest()


def merge(arguments: Arguments) -> None:
    """Merge application records from an arrival time range into the daily statistics."""
    spark = build_session("deskgauge-merge")
    (df,) = read_clean(spark, arguments.data, APPLICATIONS)
    batch = df.filter(
        (df.arrived_at >= arguments.since) & (df.arrived_at < arguments.until)
    )
    DailyApplicationStats(spark, arguments.output).merge(
        batch, int(arguments.until.timestamp())
    )


def backfill(arguments: Arguments) -> None:
    """Backfill a date range published by the department-scores job to include late records."""
    spark = build_session("deskgauge-backfill")
    period = Between(arguments.first, arguments.last)
    records = read_periods(spark, arguments.data, [period], None, *BACKFILL_FEEDS)
    scores = DepartmentScores(spark, arguments.output)
    scores.add_published(published_department_scores(spark, arguments.output))
    scores.backfill(dict(zip(BACKFILL_FEEDS, records)), period.first, period.last)


def expire(arguments: Arguments) -> None:
    """Delete indicator rows last written over ten days ago, and list unused directories."""
    spark = build_session("deskgauge-expire")
    for folder in housekeeping.expire_tables(
        spark, arguments.output, arguments.at or utc_now()
    ):
        print(folder)


def export(arguments: Arguments) -> None:
    """Export the indicator tables to Cassandra, a file store or any other Spark data source."""
    spark = build_session("deskgauge-export")
    store = _create_serving_store(spark, arguments)
    housekeeping.export_tables(
        spark, arguments.output, store, utc_now(), arguments.since
    )


def query(arguments: Arguments) -> None:
    """Run a predefined query over a data directory, and write its result or show the first rows."""
    query_fn = _discover_all_queries()[arguments.name]
    cli_options = {
        name: getattr(arguments, name) for name in ("output", "final", *PERIOD_OPTIONS)
    }
    kwargs = {
        "as_of": _resolve_as_of(arguments),
        **{key: value for key, value in cli_options.items() if value},
    }
    parameters = inspect.signature(query_fn).parameters
    spark = build_session(f"deskgauge-{arguments.name}")
    result = query_fn(
        spark, arguments.data, **{k: v for k, v in kwargs.items() if k in parameters}
    )
    if arguments.output:
        Table(spark, f"{arguments.output}/results", arguments.name).replace(result)
    else:
        result.show()


def list_queries(_: Arguments) -> None:
    """List the predefined queries and their descriptions."""
    for name, query_fn in _discover_all_queries().items():
        print(f"{name:30} {query_fn.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deskgauge", description="Workplace telemetry analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        options = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command, feeds=[feed.name for feed in FEEDS])
        for add_options in option_groups:
            add_options(options)
        return options

    add_command(
        "publish", publish, _add_file_options, _add_feed_option, _add_topic_options
    )
    add_command(
        "ingest", ingest, _add_file_options, _add_feed_option, _add_output_option
    )
    add_command(
        "refresh",
        refresh_tables,
        _add_file_options,
        _add_output_option,
        _add_as_of_option,
    )
    add_command("list", list_queries)

    options = add_command(
        "stream",
        stream,
        _add_output_option,
        _add_as_of_option,
        _add_serving_options,
        _add_final_option,
    )
    _add_topic_options(options, with_archive=True)
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument(
        "--to-end", action="store_true", help="stop at the end of the input"
    )
    options.add_argument(
        "--interval", default=LIVE_INTERVAL, help="default: %(default)s"
    )
    options.add_argument("--checkpoints", help="default: a folder under the output")
    options.add_argument(
        "--expire", action="store_true", help="drop rows not written for ten days"
    )
    options.add_argument(
        "--delay-minutes",
        type=int,
        default=DEFAULT_DELAY // timedelta(minutes=1),
        help="how far behind the slowest feed days close (default: %(default)s)",
    )

    options = add_command(
        "load-month",
        load_month,
        _add_data_option,
        _add_output_option,
        _add_as_of_option,
    )
    _add_feed_option(options)
    options.add_argument(
        "--with-history", action="store_true", help="load all earlier months too"
    )

    options = add_command("merge", merge, _add_data_option, _add_output_option)
    options.add_argument(
        "--since", type=_parse_timestamp, required=True, help="the last merge's --until"
    )
    options.add_argument(
        "--until", type=_parse_timestamp, required=True, help="not included"
    )

    options = add_command("backfill", backfill, _add_data_option, _add_output_option)
    options.add_argument(
        "--first", type=date.fromisoformat, required=True, help="first day"
    )
    options.add_argument(
        "--last", type=date.fromisoformat, required=True, help="last day"
    )

    options = add_command("expire", expire, _add_output_option)
    options.add_argument(
        "--at", type=_parse_timestamp, help="the instant to expire at (default: now)"
    )

    options = add_command("export", export, _add_output_option)
    _add_serving_options(options, required=True)
    options.add_argument(
        "--since", type=_parse_timestamp, help="only rows written from this instant on"
    )

    options = add_command(
        "query", query, _add_data_option, _add_as_of_option, _add_final_option
    )
    options.add_argument(
        "name",
        choices=_discover_all_queries(),
        metavar="name",
        help="see the list command",
    )
    options.add_argument(
        "--output", help="folder for the query's tables and its result"
    )
    for name in PERIOD_OPTIONS:
        options.add_argument(
            f"--{name}",
            type=parse_period,
            help="for the risk queries: FIRST..LAST, a number of trailing days, or last-month",
        )
    return parser


def _add_file_options(options: argparse.ArgumentParser) -> None:
    source_group = options.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--csv", metavar="FOLDER", help="holds users*.csv, devices*.csv and so on"
    )
    source_group.add_argument(
        "--data", metavar="FOLDER", help="holds the table export_files.parquet"
    )


def _add_feed_option(options: argparse.ArgumentParser) -> None:
    names = [feed.name for feed in FEEDS]
    options.add_argument(
        "--feeds", nargs="+", choices=names, default=names, help="default: all"
    )


def _add_topic_options(
    options: argparse.ArgumentParser, with_archive: bool = False
) -> None:
    topic_group = options.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--topics", metavar="FOLDER", help="holds a folder per topic"
    )
    topic_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    if with_archive:
        topic_group.add_argument(
            "--archive", metavar="FOLDER", help="the output of the archive job"
        )
    _add_key_value_option(
        options, "--topic-option", ("KEY", "VALUE"), "an option for Spark's source"
    )


def _add_serving_options(
    options: argparse.ArgumentParser, required: bool = False
) -> None:
    store_group = options.add_mutually_exclusive_group(required=required)
    store_group.add_argument(
        "--cassandra", metavar="KEYSPACE", help="send the rows to this keyspace"
    )
    store_group.add_argument("--format", help="send the rows to this Spark data source")
    store_group.add_argument(
        "--store", metavar="FOLDER", help="keep the rows as keyed files here"
    )
    help_text = "an option for its writer; {table} stands for the table's name"
    _add_key_value_option(options, "--option", ("KEY", "VALUE"), help_text)
    _add_key_value_option(
        options,
        "--rename",
        ("TABLE", "TARGET"),
        "another name for a table in the store",
    )


def _add_key_value_option(
    options: argparse.ArgumentParser,
    flag: str,
    metavar: tuple[str, str],
    help_text: str,
) -> None:
    options.add_argument(
        flag, nargs=2, action="append", default=[], metavar=metavar, help=help_text
    )


def _add_final_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--final", action="store_true", help="the last delivery is complete"
    )


def _add_data_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds the input tables"
    )


def _add_output_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--output", required=True, metavar="FOLDER", help="holds the job's tables"
    )


def _add_as_of_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--as-of", type=date.fromisoformat, help="the day to take as today"
    )


def _read_export_files(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.data:
        return read_exports(spark, arguments.data)
    patterns = {
        feed: f"{arguments.csv}/{feed.name}*.csv"
        for feed in _get_selected_feeds(arguments)
    }
    return read_csv_files(spark, patterns)


def _get_selected_feeds(arguments: Arguments) -> list[Feed]:
    return [feed for feed in FEEDS if feed.name in arguments.feeds]


def _create_topics(spark: SparkSession, arguments: Arguments) -> Topics:
    if arguments.kafka:
        return KafkaTopics(spark, arguments.kafka, dict(arguments.topic_option))
    return FolderTopics(spark, arguments.topics, dict(arguments.topic_option))


def _create_serving_store(
    spark: SparkSession, arguments: Arguments
) -> ServingStore | None:
    options = dict(arguments.option)
    table_renames = dict(arguments.rename)
    if arguments.cassandra:
        return ConnectorStore.cassandra(arguments.cassandra, options, table_renames)
    if arguments.format:
        return ConnectorStore(arguments.format, options, table_renames)
    return FileStore(spark, arguments.store, table_renames) if arguments.store else None


def _discover_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query_fn
        for package in PACKAGES
        for name, query_fn in discover_queries(package).items()
    }


def _resolve_as_of(arguments: Arguments) -> date:
    return arguments.as_of or utc_now().date()


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
