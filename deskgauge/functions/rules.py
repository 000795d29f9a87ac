"""Business rules for user activity, negative feedback and risk scoring."""

import functools
import operator
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    datediff,
    greatest,
    lit,
    when,
)

from deskgauge.functions.days import to_utc_date

# Thresholds. A value must be strictly greater than a risk limit to be flagged.
INACTIVITY_THRESHOLD_DAYS = 6
MAX_NEGATIVE_SCORE = 2
DEVICE_LOAD_LIMIT = 85  # CPU or memory usage, in percent
APPLICATION_LOAD_LIMIT = 80  # CPU or memory usage, in percent
CRASH_RATE_LIMIT = 0.3
UPTIME_LIMIT_DAYS = 90
MIN_RISK_SCORE = 2  # minimum number of flags to be reported as risky


def is_active() -> Column:
    """Check whether the user was last seen within the inactivity threshold."""
    return col("number_of_days_since_last_seen") < INACTIVITY_THRESHOLD_DAYS


def is_negative() -> Column:
    """Check whether a response is negative; null if the score is null."""
    return col("score_sentiment") <= MAX_NEGATIVE_SCORE


def is_crashing() -> Column:
    """Check whether an application record exceeds the crash rate limit; null for a null rate."""
    return col("crash_rate") > CRASH_RATE_LIMIT


def is_unencrypted() -> Column:
    """Check whether a device reading explicitly reports an unencrypted disk; false if unknown."""
    return col("is_encrypted").eqNullSafe(False)


def is_overloaded() -> Column:
    """Check whether a device reading exceeds the CPU or memory limit."""
    return holds(greatest("cpu_usage", "ram_usage") > DEVICE_LOAD_LIMIT)


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def user_device_flags() -> dict[str, Column]:
    """Return the device flags that contribute to a user's dissatisfaction risk."""
    return {
        "cpu": col("cpu_usage") > DEVICE_LOAD_LIMIT,
        "ram": col("ram_usage") > DEVICE_LOAD_LIMIT,
        "unencrypted": is_unencrypted(),
    }


def device_flags(as_of: Column) -> dict[str, Column]:
    """Return the device replacement risk flags, with uptime measured up to ``as_of``."""
    uptime_days = datediff(as_of, to_utc_date("last_boot"))
    return {"boot": uptime_days > UPTIME_LIMIT_DAYS, **user_device_flags()}


def application_flags() -> dict[str, Column]:
    """Return the application risk flags for resource saturation and instability."""
    return {
        "cpu": col("cpu_consumption") > APPLICATION_LOAD_LIMIT,
        "ram": col("ram_consumption") > APPLICATION_LOAD_LIMIT,
        "crash": is_crashing(),
    }


def risk_score(flags: Mapping[str, Column]) -> Column:
    """Count the flags that are true, treating null as false."""
    return functools.reduce(
        operator.add, (holds(flag).cast("int") for flag in flags.values())
    )


def risk_reasons(flags: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the flags that are true, in alphabetical order."""
    return concat_ws(",", *(when(flags[name], name) for name in sorted(flags)))
