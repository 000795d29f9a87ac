"""Query entry points that read, validate and cast the four feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deskgauge.feeds import APPLICATIONS, DEVICES, SENTIMENTS, USERS, Feed
from deskgauge.operators.cleaning import clean
from deskgauge.sources.dataset import read_records


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user records with both identifiers and ``first_seen`` before ``last_seen``."""
    return _read_clean_fields(spark, data_dir, USERS)


def clean_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device readings with a device ID and a user ID."""
    return _read_clean_fields(spark, data_dir, DEVICES)


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application records with an application ID, a user ID and a valid lifespan."""
    return _read_clean_fields(spark, data_dir, APPLICATIONS)


def clean_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feedback responses with a response ID and a user ID."""
    return _read_clean_fields(spark, data_dir, SENTIMENTS)


def _read_clean_fields(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return clean(read_records(spark, data_dir, feed), feed).select(*feed.fields)
