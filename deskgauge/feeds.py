"""Schemas of the four telemetry feeds.

These declarations are the single source of truth for fields and types. CSV loading, JSON
decoding, cleaning and profiling are all derived from them.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema and keys of a daily feed. Every field arrives as a string.

    Attributes:
        name: Plural name, used for export files, topics and output directories.
        entity: Singular name, used for input tables.
        id_field: Required field holding the record's identifier.
        owner_field: Required field identifying the user the record belongs to.
        natural_key: Fields expected to uniquely identify a record within a day.
        fields: Mapping of field names to their Spark types after cleaning.
    """

    name: str
    entity: str
    id_field: str
    owner_field: str
    natural_key: tuple[str, ...]
    fields: Mapping[str, str]

    @property
    def topic(self) -> str:
        """Name of the topic that carries this feed's messages."""
        return f"{self.name}-topic"

    @property
    def has_lifespan(self) -> bool:
        """Whether records have ``first_seen`` and ``last_seen`` timestamps."""
        return "first_seen" in self.fields

    @property
    def text_schema(self) -> StructType:
        """Raw input schema, with every field as a nullable string."""
        return StructType([StructField(field, StringType()) for field in self.fields])


USERS = Feed(
    name="users",
    entity="user",
    id_field="id",
    owner_field="user_uid",
    natural_key=("id",),
    fields={
        "id": "string",
        "user_name": "string",
        "full_name": "string",
        "department": "string",
        "job_title": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "total_active_days": "int",
        "number_of_days_since_last_seen": "int",
        "seen_on_windows": "boolean",
        "seen_on_mac_os": "boolean",
        "user_uid": "string",
        "record_date": "date",
    },
)

DEVICES = Feed(
    name="devices",
    entity="device",
    id_field="device_id",
    owner_field="user_id",
    natural_key=("device_id", "user_id"),
    fields={
        "device_id": "string",
        "hostname": "string",
        "os": "string",
        "model": "string",
        "cpu_usage": "double",
        "ram_usage": "double",
        "disk_usage": "double",
        "last_boot": "timestamp",
        "is_encrypted": "boolean",
        "user_id": "string",
        "record_date": "date",
    },
)

APPLICATIONS = Feed(
    name="applications",
    entity="application",
    id_field="id",
    owner_field="user_id",
    natural_key=("id", "user_id"),
    fields={
        "id": "string",
        "name": "string",
        "compagny": "string",  # The vendor; the spelling matches the source exports.
        "description": "string",
        "platform": "string",
        "storage_policy": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "total_active_days": "int",
        "database_usage": "double",
        "crash_rate": "double",
        "cpu_consumption": "double",
        "ram_consumption": "double",
        "user_id": "string",
        "record_date": "date",
    },
)

SENTIMENTS = Feed(
    name="sentiments",
    entity="sentiment",
    id_field="sentiment_id",
    owner_field="user_id",
    natural_key=("sentiment_id",),
    fields={
        "sentiment_id": "string",
        "user_id": "string",
        "campaign_name": "string",
        "question": "string",
        "response": "string",
        "score_sentiment": "int",
        "date_response": "string",
        "comment": "string",
        "record_date": "date",
    },
)

FEEDS = (USERS, DEVICES, APPLICATIONS, SENTIMENTS)

DEVICE_METRICS = ("cpu_usage", "ram_usage", "disk_usage")
APPLICATION_METRICS = ("crash_rate", "cpu_consumption", "ram_consumption")

# Join keys shared across feeds. In the user feed, ``id`` corresponds to ``user_id``.
USER_DAY = ["user_id", "record_date"]
