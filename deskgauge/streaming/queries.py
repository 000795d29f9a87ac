"""Convenience queries that run each streaming job over all available data in a directory.

Each query returns its job's stored results. With an ``output`` directory, tables and checkpoints
persist there and a later call resumes from them; without one they go to scratch storage.

Jobs that close days by delivery need to know whether the last delivery is complete. Without
``output`` it is treated as complete, since the run cannot be resumed. With ``output`` it stays open
unless ``final`` is set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskgauge.feeds import APPLICATIONS, DEVICES, FEEDS, SENTIMENTS, USERS, Feed
from deskgauge.indicators.catalog import CROSS_FEED_TABLES, read_measures
from deskgauge.scratch import resolve_output_folder
from deskgauge.sources.dataset import REPORT_DATE, stream_clean, stream_messages
from deskgauge.streaming import (
    alerts,
    cross_feed,
    deduplication,
    feed_jobs,
    monitoring,
    silence,
)
from deskgauge.streaming.runner import StreamRun


def users_stream_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the department activity and operating-system share tables from user messages."""
    return _run_feed_and_read_measures(spark, data_dir, USERS, output, as_of=None)


def devices_stream_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Build the load-by-model and device replacement tables from device messages."""
    return _run_feed_and_read_measures(spark, data_dir, DEVICES, output, as_of)


def applications_stream_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Build the crash, usage, heavy and risky application tables from application messages."""
    return _run_feed_and_read_measures(spark, data_dir, APPLICATIONS, output, as_of)


def cross_feed_stream_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
    final: bool = False,
) -> DataFrame:
    """Build the satisfaction, complaint context and users-at-risk tables from all four topics."""
    run = _make_stream_run(spark, output, final)
    topics = _message_streams(spark, data_dir)
    feeds = {feed: feed_jobs.clean_messages(topics[feed], feed) for feed in FEEDS}
    cross_feed.run_cross_feed_job(feeds, run, as_of)
    return read_measures(spark, run.output, CROSS_FEED_TABLES)


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the four topics for replay, and summarise the archive per topic and day."""
    archive_df = monitoring.run_archive(
        _message_streams(spark, data_dir), _make_stream_run(spark, output)
    )
    return monitoring.summarise_archive(archive_df)


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return message, error and delay counts for the four topics in sliding one-hour windows."""
    return monitoring.run_feed_health(
        _message_streams(spark, data_dir), _make_stream_run(spark, output)
    ).rows()


def stream_late_data(
    spark: SparkSession, data_dir: str, output: str | None = None, final: bool = False
) -> DataFrame:
    """Count accepted and late rows per feed and day, and flag whether the day is closed."""
    feeds = _clean_streams(spark, data_dir, *FEEDS)
    return cross_feed.run_late_data_audit(feeds, _make_stream_run(spark, output, final))


def stream_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
    final: bool = False,
) -> DataFrame:
    """Emit users at risk as soon as their user, device and application records are joined."""
    feeds = _clean_streams(spark, data_dir, USERS, DEVICES, APPLICATIONS)
    return cross_feed.run_risk_matches(
        feeds, _make_stream_run(spark, output, final), as_of
    )


def stream_join_agg(
    spark: SparkSession, data_dir: str, output: str | None = None, final: bool = False
) -> DataFrame:
    """Publish satisfaction scores per department, once for each closed day."""
    feeds = _clean_streams(spark, data_dir, SENTIMENTS, USERS, DEVICES)
    return cross_feed.run_department_scores(
        feeds, _make_stream_run(spark, output, final)
    )


def stream_daily_top_apps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the live leaderboard of each day's top five applications by resource consumption."""
    (applications_df,) = stream_clean(spark, data_dir, APPLICATIONS)
    return feed_jobs.run_daily_leaderboard(
        applications_df, _make_stream_run(spark, output)
    ).rows()


def stream_live_risk_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert with its reasons for every risky device or application record."""
    feeds = stream_clean(spark, data_dir, DEVICES, APPLICATIONS)
    return alerts.run_risk_alerts(*feeds, _make_stream_run(spark, output))


def stream_feedback_context(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each negative response to its user's application crashes in the preceding 24 hours."""
    feeds = stream_clean(spark, data_dir, SENTIMENTS, APPLICATIONS)
    return alerts.run_complaint_crashes(*feeds, _make_stream_run(spark, output))


def stream_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the deduplicated device readings."""
    (devices_df,) = stream_clean(spark, data_dir, DEVICES)
    return deduplication.run_deduplication(
        devices_df, DEVICES, _make_stream_run(spark, output)
    )


def stream_silent_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return devices that stopped reporting for more than seven days, and when they resumed."""
    return silence.run_silence_monitor(
        *stream_clean(spark, data_dir, DEVICES), _make_stream_run(spark, output)
    )


def _make_stream_run(
    spark: SparkSession, output: str | None, final: bool = False
) -> StreamRun:
    return StreamRun(
        resolve_output_folder(spark, output), final=final or output is None
    )


def _message_streams(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: stream_messages(spark, data_dir, feed) for feed in FEEDS}


def _clean_streams(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> dict[Feed, DataFrame]:
    return dict(zip(feeds, stream_clean(spark, data_dir, *feeds)))


def _run_feed_and_read_measures(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    output: str | None,
    as_of: date | None,
) -> DataFrame:
    run = _make_stream_run(spark, output)
    table_specs = feed_jobs.run_feed_job(
        stream_messages(spark, data_dir, feed), feed, run, as_of
    )
    return read_measures(spark, run.output, table_specs)
