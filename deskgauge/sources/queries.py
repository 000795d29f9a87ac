"""Built-in queries that decode the messages in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deskgauge.feeds import SENTIMENTS, Feed
from deskgauge.sources.dataset import read_messages
from deskgauge.sources.messages import decode


def json_decode(
    spark: SparkSession, data_dir: str, feed: Feed = SENTIMENTS
) -> DataFrame:
    """Decode every message in a topic into the feed's string fields, flagging malformed ones."""
    return decode(read_messages(spark, data_dir, feed), feed).drop("arrived_at")
