"""Reporting periods: date ranges that are either fixed or relative to an as-of date."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_sub, lit

from deskgauge.functions.days import month_start, resolve_as_of_date


class Period(Protocol):
    """A date range. Without ``as_of``, a relative period rolls forward while a stream runs."""

    def bounds(self, as_of: date | None) -> tuple[Column, Column]:
        """Return the inclusive start and end dates."""


@dataclass(frozen=True)
class Between:
    """A fixed date range with inclusive bounds."""

    first: date
    last: date

    def bounds(self, as_of: date | None) -> tuple[Column, Column]:
        return lit(self.first), lit(self.last)


@dataclass(frozen=True)
class TrailingDays:
    """A range starting ``days`` days before the as-of date, with no upper bound."""

    days: int

    def bounds(self, as_of: date | None) -> tuple[Column, Column]:
        return date_sub(resolve_as_of_date(as_of), self.days), lit(date.max)


@dataclass(frozen=True)
class PreviousMonths:
    """The given number of full calendar months before the month of the as-of date."""

    months: int = 1

    def bounds(self, as_of: date | None) -> tuple[Column, Column]:
        current_month_start = month_start(resolve_as_of_date(as_of))
        return add_months(current_month_start, -self.months), date_sub(
            current_month_start, 1
        )


LAST_MONTH = PreviousMonths()


def parse_period(text: str) -> Period:
    """Parse ``last-month``, a number of trailing days, or a range (``2024-01-01..2024-01-15``)."""
    if text == "last-month":
        return LAST_MONTH
    if text.isdigit():
        return TrailingDays(int(text))
    start, end = text.split("..")
    return Between(date.fromisoformat(start), date.fromisoformat(end))
