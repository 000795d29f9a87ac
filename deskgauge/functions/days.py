"""Date arithmetic in UTC, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    current_timestamp,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def resolve_as_of_date(as_of: date | None) -> Column:
    """Return ``as_of``, defaulting to the current UTC date, which advances as a stream runs."""
    return to_utc_date(current_timestamp()) if as_of is None else lit(as_of)


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates. The result is bounded to one value per calendar day."""
    return df.agg(collect_set(column)).first()[0]


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a column is in ``dates``. Unlike ``isin``, this supports years before 1000."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"`{column}` IN ({date_literals})") if date_literals else lit(False)


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def subtract_one_month(day: date) -> date:
    """Return the same day of the previous month, clamped to that month's last day."""
    previous_month_end = day.replace(day=1) - timedelta(days=1)
    return previous_month_end.replace(day=min(day.day, previous_month_end.day))
