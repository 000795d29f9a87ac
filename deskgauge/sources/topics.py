"""Message sources and sinks: one topic per feed, backed by directories or Kafka.

Each backend takes ``options`` that are passed to the Spark source unchanged and override defaults.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
)

from deskgauge.feeds import Feed
from deskgauge.sources.dataset import MESSAGE_SCHEMA
from deskgauge.sources.tables import Table


class MessageSource(Protocol):
    """A source of per-feed message streams with ``msg_offset``, ``arrived_at`` and ``payload``."""

    def stream(self, feed: Feed) -> DataFrame:
        """Stream a topic from its earliest offset, tolerating missing offsets."""


class Topics(MessageSource, Protocol):
    """A message source that also supports publishing."""

    def publish(self, feed: Feed, payloads: DataFrame) -> None:
        """Publish each row's ``payload`` as a message without a key."""


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as one Parquet directory each, for deployments without a broker."""

    spark: SparkSession
    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, feed: Feed, payloads: DataFrame) -> None:
        """Append the payloads with offsets above all existing ones. Offsets may have gaps."""
        offset = monotonically_increasing_id() + self._next_offset(feed)
        self._table(feed).append(
            payloads.select(
                offset.alias("msg_offset"),
                current_timestamp().alias("arrived_at"),
                "payload",
            )
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Stream a topic, which may still be empty."""
        return self._table(feed).follow(MESSAGE_SCHEMA, self.options)

    def read(self, feed: Feed) -> DataFrame:
        """Read all messages published to a topic so far."""
        return self._table(feed).read(MESSAGE_SCHEMA)

    def _table(self, feed: Feed) -> Table:
        return Table(self.spark, self.root, feed.topic)

    def _next_offset(self, feed: Feed) -> int:
        if not self._table(feed).exists():
            return 0
        return self.read(feed).agg(coalesce(F.max("msg_offset") + 1, lit(0))).first()[0]


@dataclass(frozen=True)
class ArchivedTopics:
    """Messages stored under ``root`` by the archive job, for replay through other jobs."""

    spark: SparkSession
    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> Table:
        """The archive table, partitioned by topic and arrival date."""
        return Table(self.spark, self.root, "archive", ("topic", "arrival_date"))

    def stream(self, feed: Feed) -> DataFrame:
        """Stream a topic's archived messages, with their original offsets and arrival times."""
        schema = f"{MESSAGE_SCHEMA}, topic string, arrival_date date"
        reader = self.spark.readStream.schema(schema).options(**self.options)
        archive = reader.parquet(self.table.path)
        return archive.filter(col("topic") == feed.topic).drop(*self.table.partition_by)


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. The session needs Spark's Kafka connector on its classpath."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def writer_options(self, feed: Feed) -> dict[str, str]:
        """Return the Kafka sink options for a feed's topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": feed.topic,
            **self.options,
        }

    def reader_options(self, feed: Feed) -> dict[str, str]:
        """Return the Kafka source options for a feed's topic."""
        # Start from the earliest offset and tolerate missing offsets.
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": feed.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def publish(self, feed: Feed, payloads: DataFrame) -> None:
        """Publish the payloads from the executors in parallel."""
        values = payloads.select(col("payload").alias("value"))
        values.write.format("kafka").options(**self.writer_options(feed)).mode(
            "append"
        ).save()

    def stream(self, feed: Feed) -> DataFrame:
        """Stream all partitions of a topic."""
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(feed)
        )
        return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema.

    Kafka offsets are per partition, so the partition ID is encoded in the offset's high bits.
    """
    offset = shiftleft(col("partition").cast("bigint"), 48) + col("offset")
    return records.select(
        offset.alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
    )
