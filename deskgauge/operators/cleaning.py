"""Validation and type casting of raw records, for batch and streaming.

Unparseable values become null and their rows are kept. A row is dropped only for a missing
identifier or, in feeds that have one, an invalid lifespan. Strings are left unchanged and rows are
not deduplicated.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from deskgauge.feeds import Feed
from deskgauge.functions.parsing import is_not_blank, parse, parse_timestamp_ntz


@functools.cache
def is_valid(feed: Feed) -> Column:
    """Return whether a raw record passes validation. Never null."""
    valid = is_not_blank(col(feed.id_field)) & is_not_blank(col(feed.owner_field))
    if feed.has_lifespan:
        first_seen, last_seen = _lifespan()
        valid &= (first_seen < last_seen).eqNullSafe(True)
    return valid


def rejection_reason(feed: Feed) -> Column:
    """Return the first validation rule that a raw record fails, or null if it is valid."""
    reason = when(~is_not_blank(col(feed.id_field)), "missing_id")
    reason = reason.when(~is_not_blank(col(feed.owner_field)), "missing_user")
    if feed.has_lifespan:
        first_seen, last_seen = _lifespan()
        reason = reason.when(first_seen.isNull() | last_seen.isNull(), "bad_timestamp")
        reason = reason.when(first_seen >= last_seen, "bad_order")
    return reason


def clean(records: DataFrame, feed: Feed) -> DataFrame:
    """Keep valid records and cast the feed's fields to their types. Other columns pass through."""
    return records.filter(is_valid(feed)).withColumns(_typed_fields(feed))


def filter_dated_records(records: DataFrame) -> DataFrame:
    """Keep the cleaned records that have a non-null ``record_date``."""
    return records.filter(col("record_date").isNotNull())


def with_user_id(users: DataFrame) -> DataFrame:
    """Rename ``id`` to ``user_id`` to match the other feeds."""
    return users.withColumnRenamed("id", "user_id")


@functools.cache
def _typed_fields(feed: Feed) -> dict[str, Column]:
    return {
        name: parse(col(name), type_name)
        for name, type_name in feed.fields.items()
        if type_name != "string"
    }


def _lifespan() -> tuple[Column, Column]:
    return parse_timestamp_ntz(col("first_seen")), parse_timestamp_ntz(col("last_seen"))
