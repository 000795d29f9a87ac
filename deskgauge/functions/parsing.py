"""Strict parsers that convert raw strings to typed values and return null for invalid input.

Spark's casts are more lenient than the feed formats (they accept ``NaN``, ``1d`` or ``2024-1-5``),
so a regex validates the format and the cast validates the range or calendar date. No parser
depends on the session time zone or ANSI mode.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, substring_index, trim, when

# Accepted formats. Numbers may be padded with spaces; dates and timestamps may not.
INT_PATTERN = r"^ *[+-]?\d+(?:\.\d*)? *\z"
DOUBLE_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
DATE_PATTERN = r"^\d\d\d\d-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
# Fast path: nearly every double has this format, which is cheap to match and cannot overflow.
_PLAIN_DECIMAL_PATTERN = r"^\d{1,300}\.\d*\z"

# Accepted boolean literals (case-insensitive).
TRUE_VALUES = ("t", "true", "y", "yes", "1")
FALSE_VALUES = ("f", "false", "n", "no", "0")


def is_not_blank(text: Column) -> Column:
    """Return true unless the text is null, empty or only spaces."""
    return text.isNotNull() & (trim(text) != "")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fractional part: ``3.7`` is 3 and ``1e2`` is null."""
    return when(text.rlike(INT_PATTERN), substring_index(text, ".", 1).try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    value = text.try_cast("double")
    is_finite = text.rlike(DOUBLE_PATTERN) & (F.abs(value) < math.inf)
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN) | is_finite, value)


def parse_boolean(text: Column) -> Column:
    """Parse a boolean from one of the literals in ``TRUE_VALUES`` or ``FALSE_VALUES``."""
    return when(_matches_any_word(text, TRUE_VALUES), True).when(
        _matches_any_word(text, FALSE_VALUES), False
    )


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return when(_matches_date_pattern(text, DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    utc_timestamp = concat(text, lit("Z")).try_cast("timestamp")
    return when(_matches_date_pattern(text, TIMESTAMP_PATTERN), utc_timestamp)


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse the same format as ``parse_timestamp``, without a time zone.

    This is sufficient for comparisons and costs half as much.
    """
    return when(
        _matches_date_pattern(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def _matches_any_word(text: Column, words: tuple[str, ...]) -> Column:
    return text.rlike(rf"^ *(?i:{'|'.join(words)}) *\z")


def _matches_date_pattern(text: Column, pattern: str) -> Column:
    # Spark's casts accept year 0, which is not a valid calendar year.
    return text.rlike(pattern) & (text > "0001")


_PARSERS = {
    "int": parse_int,
    "double": parse_double,
    "boolean": parse_boolean,
    "date": parse_date,
    "timestamp": parse_timestamp,
}


def parse(text: Column, type_name: str) -> Column:
    """Parse text as the given type. Strings are returned unchanged."""
    return text if type_name == "string" else _PARSERS[type_name](text)
