"""The full live deployment: one job that builds all fifteen indicator tables from four topics."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskgauge.feeds import APPLICATIONS, DEVICES, FEEDS, SENTIMENTS, USERS, Feed
from deskgauge.operators.reshape import union_with_label
from deskgauge.session import run_concurrently
from deskgauge.sources.tables import Table
from deskgauge.sources.topics import MessageSource
from deskgauge.streaming.cross_feed import start_cross_feed_queries
from deskgauge.streaming.feed_jobs import (
    SHARED_LOG,
    clean_messages,
    start_feed_queries,
    log_name,
)
from deskgauge.streaming.lateness import DEFAULT_DELAY
from deskgauge.streaming.runner import StreamJob, StreamRun

# Fields that no table reads after validation. They are dropped before writing to the log table.
UNUSED_FIELDS = {
    USERS: ("user_name", "user_uid", "first_seen", "last_seen"),
    DEVICES: (),
    APPLICATIONS: ("storage_policy", "database_usage", "first_seen", "last_seen"),
    SENTIMENTS: (
        "sentiment_id",
        "campaign_name",
        "question",
        "response",
        "date_response",
        "comment",
    ),
}


def run_deployment(
    topics: MessageSource,
    run: StreamRun,
    as_of: date | None = None,
    delay: timedelta = DEFAULT_DELAY,
) -> None:
    """Run the three single-feed jobs and the cross-feed job. If any write fails, all of them stop.

    Messages are decoded and cleaned once, into a log table that all four jobs stream from. Each
    trigger writes its rows to ``run.serving``, timestamped by ``run.clock``.
    """
    feeds = {feed: clean_messages(topics.stream(feed), feed) for feed in FEEDS}
    with StreamJob(feeds[USERS].sparkSession, run) as job:
        job.refuse_checkpoints_of(*map(log_name, FEEDS))
        log_table = Table(job.spark, run.output, SHARED_LOG)
        is_resumed = log_table.exists()
        staged_feeds = _stage_feeds_in_log(job, log_table, feeds)
        start_fns = [
            partial(start_cross_feed_queries, job, staged_feeds, as_of, delay),
            *(
                partial(
                    start_feed_queries, job, staged_feeds[feed], feed, as_of, is_resumed
                )
                for feed in (USERS, DEVICES, APPLICATIONS)
            ),
        ]
        run_concurrently(job.spark, lambda start_fn: start_fn(), start_fns)


def _stage_feeds_in_log(
    job: StreamJob, log_table: Table, feeds: Mapping[Feed, DataFrame]
) -> dict[Feed, DataFrame]:
    """Stage all feeds with one query, so that none lags behind the others and becomes late."""
    feeds = {feed: df.drop(*UNUSED_FIELDS[feed]) for feed, df in feeds.items()}
    unioned_df = union_with_label("feed", {feed.name: df for feed, df in feeds.items()})
    job.catch_up(job.append_to(log_table, unioned_df))
    staged_df = log_table.follow(unioned_df.schema)
    return {
        feed: staged_df.filter(col("feed") == feed.name).select(*df.columns)
        for feed, df in feeds.items()
    }
