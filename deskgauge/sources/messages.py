"""JSON messages: one UTF-8 object per record, in a binary ``payload`` column."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from deskgauge.feeds import Feed
from deskgauge.functions.evaluation import once

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = uuid.uuid4().hex


def encode(fields: Column) -> Column:
    """Serialize a map of field names to strings as a binary JSON payload."""
    return to_json(fields).cast("binary")


def members(payload: Column) -> Column:
    """Parse a well-formed payload into a map of all its field names to strings."""
    return from_json(payload.cast("string"), "map<string, string>", _STRICT_JSON)


def decode(messages: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``payload`` with the feed's fields as strings and a ``malformed`` flag.

    A payload that is not exactly one JSON object is malformed, and its fields are all null.
    Unknown fields are ignored and missing ones are null. No message is dropped.
    """
    json_str = col("payload").cast("string")
    # Spark's parser ignores anything after the first value. Wrap the payload in an array with a
    # sentinel: it is one complete value only if the sentinel parses as the second element.
    suffix = lit(f',{{"{feed.id_field}": "{_END_SENTINEL}"}}]')
    wrapped = when(is_valid_utf8(json_str), concat(lit("["), json_str, suffix))
    parsed = from_json(wrapped, ArrayType(feed.text_schema), _STRICT_JSON)
    record = when(
        get("elements", 1)[feed.id_field] == _END_SENTINEL, get("elements", 0)
    )
    envelope_cols = [name for name in messages.columns if name != "payload"]
    return (
        messages.select(*envelope_cols, once(parsed).alias("elements"))
        .select(*envelope_cols, record.alias("record"))
        .select(*envelope_cols, col("record").isNull().alias("malformed"), "record.*")
    )
