"""Topic monitoring: raw message archiving and feed health metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    when,
    window,
)

from deskgauge.feeds import Feed
from deskgauge.functions.days import to_utc_date
from deskgauge.functions.parsing import parse_date
from deskgauge.operators.cleaning import is_valid
from deskgauge.operators.reshape import union_with_label
from deskgauge.sources.keyed_table import KeyedTable, TableSpec
from deskgauge.sources.messages import decode
from deskgauge.sources.topics import ArchivedTopics
from deskgauge.streaming.runner import StreamJob, StreamRun

FEED_HEALTH = TableSpec(
    "feed_health",
    "feed string, window_start timestamp, messages bigint, malformed bigint, invalid bigint, "
    "delayed bigint",
    key=("feed", "window_start"),
)


def run_archive(topics: Mapping[Feed, DataFrame], run: StreamRun) -> DataFrame:
    """Archive every raw message once, partitioned by topic and day, and return the archive."""
    messages_df = union_with_label(
        "topic", {feed.topic: df for feed, df in topics.items()}
    )
    messages_df = messages_df.withColumn("arrival_date", to_utc_date("arrived_at"))
    archive_table = ArchivedTopics(messages_df.sparkSession, run.output).table
    with StreamJob(messages_df.sparkSession, run) as job:
        job.append_to(archive_table, messages_df)
    return archive_table.read(messages_df.schema)


def summarise_archive(archive_df: DataFrame) -> DataFrame:
    """Return an archive's message volume and offset range per topic and day."""
    return archive_df.groupBy("topic", "arrival_date").agg(
        count("*").alias("messages"),
        count_if(isnull("payload")).alias("null_payloads"),
        F.sum(coalesce(length("payload"), lit(0))).alias("payload_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def run_feed_health(
    topics: Mapping[Feed, DataFrame],
    run: StreamRun,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> KeyedTable:
    """Count total, malformed, invalid and delayed messages in sliding windows of arrival time.

    There is no watermark, so every message is counted; the state is one row per feed and window.
    """
    classified_df = union_with_label(
        "feed", {feed.name: _classify_faults(df, feed) for feed, df in topics.items()}
    )
    fault_types = ("malformed", "invalid", "delayed")
    window_counts_df = (
        classified_df.groupBy(
            "feed", window("arrived_at", window_duration, slide_duration)
        )
        .agg(
            count("*").alias("messages"),
            *(count_if(col("fault") == fault).alias(fault) for fault in fault_types),
        )
        .withColumn("window_start", col("window.start"))
    )
    with StreamJob(classified_df.sparkSession, run) as job:
        table = job.table(FEED_HEALTH)
        job.keep_updated(table, window_counts_df)
    return table


def _classify_faults(messages_df: DataFrame, feed: Feed) -> DataFrame:
    fault = (
        when(col("malformed"), "malformed")
        .when(~is_valid(feed), "invalid")
        .when(parse_date(col("record_date")) < to_utc_date("arrived_at"), "delayed")
    )
    return decode(messages_df, feed).select("arrived_at", fault.alias("fault"))
