"""Ingest CSV exports into raw tables or publish them to topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode

from deskgauge.feeds import FEEDS, Feed
from deskgauge.operators.reshape import union_with_label
from deskgauge.session import run_concurrently
from deskgauge.sources import messages
from deskgauge.sources.csv_exports import parse_feed_records, parse_records_as_maps
from deskgauge.sources.tables import Table
from deskgauge.sources.topics import FolderTopics, Topics


def load_exports(
    files_df: DataFrame, output: str, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Overwrite each ``raw_<feed>`` table with the feed's CSV records, as string columns."""
    spark = files_df.sparkSession

    def load_feed(feed: Feed) -> DataFrame:
        return Table(spark, output, f"raw_{feed.name}").replace(
            parse_feed_records(files_df, feed)
        )

    return dict(zip(feeds, run_concurrently(spark, load_feed, feeds)))


def publish_exports(
    files_df: DataFrame, topics: Topics, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Publish each raw record, with all columns of its source file, to its feed's topic."""

    def publish_feed(feed: Feed) -> None:
        payload = messages.encode(col("members")).alias("payload")
        topics.publish(feed, parse_records_as_maps(files_df, feed).select(payload))

    run_concurrently(files_df.sparkSession, publish_feed, feeds)


def count_published_values(
    topics: FolderTopics, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Count messages by topic, payload field and value."""
    payload_fields = explode(messages.members(col("payload"))).alias(
        "field", "field_value"
    )
    return (
        union_with_label("topic", {feed.topic: topics.read(feed) for feed in feeds})
        .select("topic", payload_fields)
        .groupBy("topic", "field", "field_value")
        .agg(count("*").alias("messages"))
    )
