"""A compact summary per user and day, from which the stored cross-feed tables are derived.

The stored tables keep only the worst combination of records per user and day, which consists of
the worst record from each feed. The feeds are therefore unioned and aggregated instead of joined:
this takes one shuffle, avoids fan-out, and keeps one streaming state row per open user and day.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, min_by, struct, when

from deskgauge.feeds import (
    APPLICATIONS,
    DEVICES,
    FEEDS,
    SENTIMENTS,
    USER_DAY,
    USERS,
    Feed,
)
from deskgauge.functions.ordering import sort_key
from deskgauge.functions.rules import holds, is_negative
from deskgauge.indicators import risk
from deskgauge.indicators.satisfaction import CONTEXT_COLUMNS
from deskgauge.operators.cleaning import with_user_id, filter_dated_records
from deskgauge.operators.reshape import union_with_label

# Columns the cross-feed indicators need from each feed, in addition to the user and date keys.
MATCHED_COLUMNS = {
    USERS: risk.PERSON_COLUMNS,
    DEVICES: ("model", "os", "cpu_usage", "ram_usage", "is_encrypted"),
    APPLICATIONS: ("total_active_days", "crash_rate"),
    SENTIMENTS: ("score_sentiment",),
}


def union_feeds(feeds: Mapping[Feed, DataFrame], *extra_cols: str) -> DataFrame:
    """Union the dated rows of cleaned feeds, keeping the required columns and a ``feed`` label."""
    projected = {
        feed.name: filter_dated_records(
            with_user_id(df) if feed is USERS else df
        ).select(*extra_cols, *USER_DAY, *MATCHED_COLUMNS[feed])
        for feed, df in feeds.items()
    }
    return union_with_label("feed", projected)


def split_feeds(unioned_df: DataFrame, *feeds: Feed) -> list[DataFrame]:
    """Split a unioned DataFrame by feed, dropping the other feeds' columns from each result."""

    def select_feed(feed: Feed) -> DataFrame:
        other_cols = [
            name
            for other in FEEDS
            if other is not feed
            for name in MATCHED_COLUMNS[other]
        ]
        return unioned_df.filter(col("feed") == feed.name).drop("feed", *other_cols)

    return [select_feed(feed) for feed in feeds]


def summarize_feed_tables(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Apply ``aggregate_user_days`` to cleaned batch tables.

    Selecting whole records requires a sort. Feeds that contribute only numeric measures are
    hash-aggregated first, so the largest feed is never sorted.
    """
    grouped_applications = feeds[APPLICATIONS].groupBy(*USER_DAY)
    grouped_sentiments = feeds[SENTIMENTS].groupBy(*USER_DAY)
    preaggregated = {
        APPLICATIONS: grouped_applications.agg(
            F.min("total_active_days").alias("total_active_days"),
            F.max("crash_rate").alias("crash_rate"),
        ),
        SENTIMENTS: grouped_sentiments.agg(
            F.min("score_sentiment").alias("score_sentiment")
        ),
    }
    return aggregate_user_days(union_feeds({**feeds, **preaggregated}))


def aggregate_user_days(
    unioned_df: DataFrame,
    extra_keys: Sequence[str] = (),
    extra_measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate all four unioned feeds by user and day. A feed with no rows yields nulls."""

    def when_feed(feed: Feed, value: Column) -> Column:
        return when(col("feed") == feed.name, value)

    def get_first_record(feed: Feed, *order_by: str) -> Column:
        record = struct(*(column.removeprefix("-") for column in order_by))
        return min_by(record, when_feed(feed, sort_key(*order_by)))

    return unioned_df.groupBy(*USER_DAY, *extra_keys).agg(
        get_first_record(USERS, *risk.PERSON_COLUMNS).alias("person"),
        get_first_record(DEVICES, "-cpu_usage", "model", "os", "ram_usage").alias(
            "busiest_device"
        ),
        F.max(when_feed(DEVICES, risk.device_score())).alias("device_score"),
        F.max(when_feed(APPLICATIONS, risk.crash_score())).alias("crash_score"),
        F.min("total_active_days").alias("total_active_days"),
        bool_or(holds(is_negative())).alias("complained"),
        *extra_measures,
    )


def get_highest_user_risk(user_days: DataFrame, as_of: date | None) -> DataFrame:
    """Return the highest-scoring ``risky_users`` row for each user and day."""
    known_user_days = risk.filter_by_period(user_days, as_of).filter(
        col("person").isNotNull()
    )
    score = col("device_score") + col("crash_score")
    return risk.filter_at_risk(known_user_days, ["user_id", "person.*"], score)


def complaint_context(user_days: DataFrame) -> DataFrame:
    """Return the highest-CPU device per user and day with a complaint, including unknown users."""
    has_context = col("busiest_device").isNotNull() & col("crash_score").isNotNull()
    return (
        user_days.filter(col("complained") & has_context)
        .select(*USER_DAY, "total_active_days", "busiest_device.*")
        .select("user_id", col("record_date").alias("date"), *CONTEXT_COLUMNS)
    )
