"""Backfill the streaming satisfaction table with late-arriving records."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, unix_date

from deskgauge.feeds import DEVICES, SENTIMENTS, USERS, Feed
from deskgauge.functions.days import date_range, collect_distinct_dates, is_in_dates
from deskgauge.indicators import digest, satisfaction
from deskgauge.scratch import materialize, stage
from deskgauge.sources.tables import Table
from deskgauge.streaming.lateness import DEFAULT_DELAY, LatenessRule, FeedProgress

BACKFILL_FEEDS = (SENTIMENTS, USERS, DEVICES)

_SCORES_SCHEMA = "`group` string, date date, avg_sentiment_score double"


def scores_as_streamed(
    feeds: Mapping[Feed, DataFrame], delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Return the department scores a stream would publish: closed days only, without late rows."""
    rule = LatenessRule(tuple(feeds), delay)
    progress = FeedProgress()
    flagged_df = rule.mark(
        stage(digest.union_feeds(feeds, "arrived_at"), "deliveries"), progress
    )
    rule.end_delivery(progress)
    is_closed = unix_date("record_date") < lit(progress.first_open)
    on_time_dfs = digest.split_feeds(
        flagged_df.filter(is_closed & ~col("late")), *BACKFILL_FEEDS
    )
    return satisfaction.aggregate_satisfaction_by(*on_time_dfs, "department")


class DepartmentScores:
    """Daily satisfaction per department, partitioned by date so that days can be backfilled.

    Scores with a null department are written to a separate rejects table.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._table = Table(spark, output, "department_satisfaction", ("date",))
        self._rejects = Table(
            spark, output, "department_satisfaction_rejects", ("date",)
        )

    def add_published(self, scores_df: DataFrame) -> None:
        """Insert the scores published by a stream, skipping dates already in the table."""
        is_existing_date = is_in_dates(
            "date", collect_distinct_dates(self.read(), "date")
        )
        new_df = materialize(
            scores_df.filter(~is_existing_date).select(
                "group", "date", "avg_sentiment_score"
            )
        )
        valid_df = new_df.dropna(subset=["group"]).withColumns(
            {"previous_score": col("avg_sentiment_score"), "backfilled": lit(False)}
        )
        self._rejects.replace_partitions(new_df.filter(isnull("group")))
        self._table.replace_partitions(valid_df)

    def backfill(
        self, feeds: Mapping[Feed, DataFrame], start_date: date, end_date: date
    ) -> None:
        """Recompute scores from ``start_date`` through ``end_date``, including late rows.

        Other partitions are untouched. Each row records the score it replaces as ``previous_score``.
        """
        in_range = col("record_date").between(start_date, end_date)
        input_dfs = [feeds[feed].filter(in_range) for feed in BACKFILL_FEEDS]
        scores_df = materialize(
            satisfaction.aggregate_satisfaction_by(*input_dfs, "department")
        )
        previous_df = (
            self.read()
            .filter(col("date").between(start_date, end_date))
            .select("group", "date", col("avg_sentiment_score").alias("previous_score"))
        )
        valid_df = scores_df.dropna(subset=["group"]).join(
            previous_df, ["group", "date"], "left"
        )
        dates = date_range(start_date, end_date)
        self._table.replace_days(valid_df.withColumn("backfilled", lit(True)), dates)
        self._rejects.replace_days(scores_df.filter(isnull("group")), dates)

    def read(self) -> DataFrame:
        """Return the stored scores, including ``previous_score`` and the ``backfilled`` flag."""
        return self._table.read(
            f"{_SCORES_SCHEMA}, previous_score double, backfilled boolean"
        )

    def rejects(self) -> DataFrame:
        """Return the scores rejected for having a null department."""
        return self._rejects.read(_SCORES_SCHEMA)
