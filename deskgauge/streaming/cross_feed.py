"""Streaming jobs that join multiple feeds by user and day.

Each job takes cleaned streams in arrival order, drops undated rows, filters out late rows with a
``LatenessFilter``, and keeps state only for days that are still open.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, count_if

from deskgauge.feeds import APPLICATIONS, DEVICES, SENTIMENTS, USER_DAY, USERS, Feed
from deskgauge.functions.days import to_utc_date
from deskgauge.functions.periods import LAST_MONTH
from deskgauge.indicators import catalog, digest, risk, satisfaction
from deskgauge.operators.cleaning import with_user_id, filter_dated_records
from deskgauge.operators.reshape import repeat_rows, union_with_label
from deskgauge.scratch import cached, staged
from deskgauge.session import run_concurrently, get_shuffle_partitions
from deskgauge.sources.keyed_table import TableSpec
from deskgauge.sources.tables import Table
from deskgauge.streaming.lateness import (
    DEFAULT_DELAY,
    EVENT_TIME,
    AcceptedStream,
    LatenessFilter,
    LatenessRule,
)
from deskgauge.streaming.runner import StreamJob, StreamRun
from deskgauge.streaming.user_days import start_user_day_updates

DEPARTMENT_SCORES = "department_scores"

# Target number of pre-aggregated rows per task when joining closed days.
TALLIES_PER_TASK = 300_000


def run_late_data_audit(
    feeds: Mapping[Feed, DataFrame], run: StreamRun, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Classify full records as accepted or late, and count both per feed and day."""
    unioned_df = union_with_label(
        "feed", {feed.name: filter_dated_records(df) for feed, df in feeds.items()}
    )
    with StreamJob(unioned_df.sparkSession, run) as job:
        lateness_filter = LatenessFilter(
            job, "deliveries", unioned_df, LatenessRule(tuple(feeds), delay)
        )
        lateness_filter.open()
    return (
        lateness_filter.logged_rows()
        .groupBy("feed", "record_date")
        .agg(
            count_if(~col("late")).alias("accepted_rows"),
            count_if("late").alias("late_rows"),
            bool_and("closed").alias("closed"),
        )
    )


def run_risk_matches(
    feeds: Mapping[Feed, DataFrame],
    run: StreamRun,
    as_of: date | None = None,
    delay: timedelta = DEFAULT_DELAY,
) -> DataFrame:
    """Join users, devices and applications, and append each risky match when its last row arrives.

    A record affects the result only through its score, so the join state holds counts of identical
    records instead of the records themselves. The product of the three counts is the number of new
    matches, which are expanded into rows at the end.
    """
    spark = feeds[USERS].sparkSession
    log_table = Table(spark, run.output, "risk_matches")
    common_columns = ["arrived_at", *USER_DAY]
    scored_feeds = {
        USERS.name: with_user_id(feeds[USERS]).select(
            *common_columns, *risk.PERSON_COLUMNS
        ),
        DEVICES.name: feeds[DEVICES].select(*common_columns, risk.device_score()),
        APPLICATIONS.name: feeds[APPLICATIONS].select(
            *common_columns, risk.crash_score()
        ),
    }

    def write_matches(matches_df: DataFrame, batch_id: int) -> None:
        log_table.append_batch(repeat_rows(matches_df, "copies"), batch_id)

    with StreamJob(spark, run) as job:
        unioned_df = filter_dated_records(union_with_label("feed", scored_feeds))
        rule = LatenessRule(tuple(feeds), delay)
        lateness_filter = LatenessFilter(
            job, f"{log_table.name}_deliveries", unioned_df, rule, counted=True
        )
        lateness_filter.open()
        match_counts_df = _risk_matches(lateness_filter.follow(), as_of)
        job.for_each_batch(log_table.name, match_counts_df, "append", write_matches)
    return log_table.read(match_counts_df.drop("copies").schema)


def run_department_scores(
    feeds: Mapping[Feed, DataFrame], run: StreamRun, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Join sentiments, users and devices, and append a day's department scores when it closes.

    ``combinations`` is null in the extreme case that the count overflows a 64-bit integer.
    """
    spark = feeds[USERS].sparkSession
    log_table = Table(spark, run.output, DEPARTMENT_SCORES)

    def write_scores(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, "tallies") as counts_df:
            if counts_df.count():
                totals_df = _score_totals(counts_df, ["department"])
                scores_df = satisfaction.compute_mean_scores(totals_df, "department")
                output_df = scores_df.withColumn(
                    "combinations", scores_df.combinations.try_cast("bigint")
                )
                log_table.append_batch(output_df, batch_id)

    with StreamJob(spark, run) as job:
        accepted = _start_lateness_filter(job, log_table.name, feeds, delay)
        job.for_each_batch(
            log_table.name,
            _count_rows_per_day(accepted, ["department"]),
            "append",
            write_scores,
        )
    return published_department_scores(spark, run.output)


def published_department_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read all scores that ``run_department_scores`` has written under ``output``."""
    schema = (
        "`group` string, date date, combinations bigint, avg_sentiment_score double"
    )
    return Table(spark, output, DEPARTMENT_SCORES).read(schema)


def run_cross_feed_job(
    feeds: Mapping[Feed, DataFrame],
    run: StreamRun,
    as_of: date | None = None,
    delay: timedelta = DEFAULT_DELAY,
) -> None:
    """Maintain the six indicator tables that depend on multiple feeds.

    Users at risk and complaint context are written as soon as their input rows are joined. Each
    day is written to the four satisfaction tables once, when it closes.
    """
    with StreamJob(feeds[USERS].sparkSession, run) as job:
        start_cross_feed_queries(job, feeds, as_of, delay)


def start_cross_feed_queries(
    job: StreamJob,
    feeds: Mapping[Feed, DataFrame],
    as_of: date | None,
    delay: timedelta,
) -> None:
    """Start the queries of ``run_cross_feed_job`` within an existing job."""

    def write_closed_days(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, "tallies") as counts_df:
            if counts_df.count():
                _write_satisfaction(job, counts_df, batch_id)

    accepted = _start_lateness_filter(job, "cross_feed", feeds, delay)
    daily_counts_df = _count_rows_per_day(accepted, catalog.SATISFACTION_DIMENSIONS)
    job.for_each_batch(
        "cross_feed_closed_days", daily_counts_df, "append", write_closed_days
    )
    start_user_day_updates(job, accepted, as_of)


def _start_lateness_filter(
    job: StreamJob, name: str, feeds: Mapping[Feed, DataFrame], delay: timedelta
) -> AcceptedStream:
    unioned_df = digest.union_feeds(feeds, "msg_offset", "arrived_at")
    lateness_filter = LatenessFilter(
        job, f"{name}_deliveries", unioned_df, LatenessRule(tuple(feeds), delay)
    )
    lateness_filter.open()
    return lateness_filter.follow()


def _risk_matches(accepted: AcceptedStream, as_of: date | None) -> DataFrame:
    # A predicate on the event time is not pushed below the watermark, so rows from other months
    # still advance the watermark and it does not stall on their days.
    is_last_month = to_utc_date(EVENT_TIME).between(*LAST_MONTH.bounds(as_of))
    join_keys = ["user_id", EVENT_TIME]

    def prepare_join_input(df: DataFrame, count_alias: str, *columns: str) -> DataFrame:
        return df.filter(is_last_month).select(
            *join_keys, *columns, col("copies").alias(count_alias)
        )

    devices_df = accepted.rows(DEVICES).filter(risk.may_be_risky_device())
    joined_df = (
        prepare_join_input(devices_df, "device_rows", "record_date", "device_score")
        .join(
            accepted.paced(
                prepare_join_input(
                    accepted.rows(USERS), "user_rows", *risk.PERSON_COLUMNS
                )
            ),
            join_keys,
        )
        .join(
            prepare_join_input(
                accepted.rows(APPLICATIONS), "application_rows", "crash_score"
            ),
            join_keys,
        )
    )
    return risk.filter_risky_combinations(joined_df)


def _count_rows_per_day(
    accepted: AcceptedStream, dimensions: Sequence[str]
) -> DataFrame:
    """Count identical rows while their day is open. Append mode emits the counts when it closes.

    Joining the final counts instead of incoming rows keeps row combinations out of the state store.
    """
    group_columns = ["feed", *USER_DAY, EVENT_TIME, "score_sentiment", *dimensions]
    df = accepted.paced(
        accepted.rows(SENTIMENTS, USERS, DEVICES).select(*group_columns)
    )
    return df.groupBy(*group_columns).agg(count("*").alias("copies"))


def _score_totals(counts_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Join the staged counts into score totals, scaling the partition count with the input size.

    A backlog closes many days at once, and a streaming query's shuffles are otherwise fixed at its
    number of state partitions.
    """
    num_partitions = max(
        get_shuffle_partitions(counts_df.sparkSession),
        math.ceil(counts_df.count() / TALLIES_PER_TASK),
    )
    # Force a sort-merge join: compressed file sizes make large inputs look small enough to broadcast.
    repartitioned_df = counts_df.repartition(num_partitions, *USER_DAY).hint("merge")
    feeds = digest.split_feeds(repartitioned_df, SENTIMENTS, USERS, DEVICES)
    return satisfaction.score_totals(*feeds, dimensions)


def _write_satisfaction(job: StreamJob, counts_df: DataFrame, batch_id: int) -> None:
    with cached(_score_totals(counts_df, catalog.SATISFACTION_DIMENSIONS)) as totals_df:

        def upsert_scores(spec: TableSpec) -> None:
            scores_df = satisfaction.compute_mean_scores(
                totals_df, catalog.SATISFACTION_TABLES[spec]
            )
            job.upsert(job.table(spec), scores_df, batch_id)

        run_concurrently(job.spark, upsert_scores, catalog.SATISFACTION_TABLES)
