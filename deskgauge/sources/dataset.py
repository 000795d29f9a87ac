"""Readers for the input tables in a data directory.

A data directory holds feeds in up to three raw formats, each table as a Parquet file or directory:

* ``<entity>_feed.parquet``: records whose fields are all strings;
* ``<entity>_topic.parquet``: JSON messages;
* ``export_files.parquet``: whole CSV files, one per row.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deskgauge.feeds import Feed
from deskgauge.functions.periods import Period
from deskgauge.operators.cleaning import clean
from deskgauge.sources.tables import stream_parquet

# Default as-of date for the built-in queries.
REPORT_DATE = date(2024, 2, 15)

_ENVELOPE_SCHEMA = "msg_offset bigint, arrived_at timestamp"
MESSAGE_SCHEMA = f"{_ENVELOPE_SCHEMA}, payload binary"
EXPORT_SCHEMA = "file_id bigint, feed string, file_name string, arrived_at timestamp, content string"


def record_schema(feed: Feed) -> str:
    """Return a record table's DDL schema: offset, arrival time, feed fields, year and month."""
    fields_ddl = ", ".join(f"{name} string" for name in (*feed.fields, "year", "month"))
    return f"{_ENVELOPE_SCHEMA}, {fields_ddl}"


def records_table(feed: Feed) -> str:
    """Return the name of a feed's record table."""
    return f"{feed.entity}_feed.parquet"


def messages_table(feed: Feed) -> str:
    """Return the name of a feed's message table."""
    return f"{feed.entity}_topic.parquet"


def read_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw records."""
    return spark.read.schema(record_schema(feed)).parquet(
        f"{data_dir}/{records_table(feed)}"
    )


def read_clean(spark: SparkSession, data_dir: str, *feeds: Feed) -> list[DataFrame]:
    """Read the valid, typed records of each given feed."""
    return [clean(read_records(spark, data_dir, feed), feed) for feed in feeds]


def read_periods(
    spark: SparkSession,
    data_dir: str,
    periods: Iterable[Period],
    as_of: date | None,
    *feeds: Feed,
) -> list[DataFrame]:
    """Read records like ``read_clean``, filtered to dates within the given periods.

    Valid date strings sort chronologically, so filtering the raw column allows predicate pushdown.
    """
    date_filter = lit(False)
    for period in periods:
        start, end = (day.cast("string") for day in period.bounds(as_of))
        date_filter |= col("record_date").between(start, end)
    return [
        clean(read_records(spark, data_dir, feed).filter(date_filter), feed)
        for feed in feeds
    ]


def read_messages(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's JSON messages."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{data_dir}/{messages_table(feed)}"
    )


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports of all feeds, one file per row."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{data_dir}/export_files.parquet")


def stream_clean(spark: SparkSession, data_dir: str, *feeds: Feed) -> list[DataFrame]:
    """Stream the valid, typed records of each given feed."""
    return [
        clean(
            stream_parquet(
                spark, f"{data_dir}/{records_table(feed)}", record_schema(feed)
            ),
            feed,
        )
        for feed in feeds
    ]


def stream_messages(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Stream a feed's JSON messages."""
    return stream_parquet(spark, f"{data_dir}/{messages_table(feed)}", MESSAGE_SCHEMA)
