"""Registry of streaming jobs by name, each wired to its input topics."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from deskgauge.feeds import APPLICATIONS, DEVICES, FEEDS, SENTIMENTS, USERS, Feed
from deskgauge.sources.keyed_table import KeyedTable
from deskgauge.sources.topics import MessageSource
from deskgauge.streaming import (
    alerts,
    cross_feed,
    deduplication,
    feed_jobs,
    monitoring,
    silence,
)
from deskgauge.streaming.deployment import run_deployment
from deskgauge.streaming.lateness import DEFAULT_DELAY
from deskgauge.streaming.runner import StreamRun


@dataclass(frozen=True)
class LaunchConfig:
    """Settings for a streaming job. Without ``as_of``, "last month" is relative to today."""

    topics: MessageSource
    run: StreamRun
    as_of: date | None = None
    delay: timedelta = DEFAULT_DELAY

    def messages(self) -> dict[Feed, DataFrame]:
        """Return the raw message streams of all four topics."""
        return {feed: self.topics.stream(feed) for feed in FEEDS}

    def records(self, feed: Feed) -> DataFrame:
        """Return the cleaned record stream of one feed."""
        return feed_jobs.clean_messages(self.topics.stream(feed), feed)

    def feeds(self, *feeds: Feed) -> dict[Feed, DataFrame]:
        """Return the cleaned record streams of the given feeds."""
        return {feed: self.records(feed) for feed in feeds}


def _make_feed_job(feed: Feed) -> Callable[[LaunchConfig], object]:
    return lambda on: feed_jobs.run_feed_job(
        on.topics.stream(feed), feed, on.run, on.as_of
    )


def _launch_crash_totals(on: LaunchConfig) -> None:
    records_df = on.records(APPLICATIONS)
    table = KeyedTable(records_df.sparkSession, on.run.output, feed_jobs.CRASH_TOTALS)
    feed_jobs.run_crash_totals(records_df, table, on.run)


STREAM_JOBS: dict[str, Callable[[LaunchConfig], object]] = {
    "all": lambda on: run_deployment(on.topics, on.run, on.as_of, on.delay),
    "users": _make_feed_job(USERS),
    "devices": _make_feed_job(DEVICES),
    "applications": _make_feed_job(APPLICATIONS),
    "cross-feed": lambda on: cross_feed.run_cross_feed_job(
        on.feeds(*FEEDS), on.run, on.as_of, on.delay
    ),
    "late-data": lambda on: cross_feed.run_late_data_audit(
        on.feeds(*FEEDS), on.run, on.delay
    ),
    "risk-matches": lambda on: cross_feed.run_risk_matches(
        on.feeds(USERS, DEVICES, APPLICATIONS), on.run, on.as_of, on.delay
    ),
    "department-scores": lambda on: cross_feed.run_department_scores(
        on.feeds(SENTIMENTS, USERS, DEVICES), on.run, on.delay
    ),
    "crash-totals": _launch_crash_totals,
    "daily-board": lambda on: feed_jobs.run_daily_leaderboard(
        on.records(APPLICATIONS), on.run
    ),
    "risk-alerts": lambda on: alerts.run_risk_alerts(
        on.records(DEVICES), on.records(APPLICATIONS), on.run
    ),
    "complaint-crashes": lambda on: alerts.run_complaint_crashes(
        on.records(SENTIMENTS), on.records(APPLICATIONS), on.run
    ),
    "distinct-devices": lambda on: deduplication.run_deduplication(
        on.records(DEVICES), DEVICES, on.run
    ),
    "silent-devices": lambda on: silence.run_silence_monitor(
        on.records(DEVICES), on.run
    ),
    "archive": lambda on: monitoring.run_archive(on.messages(), on.run),
    "feed-health": lambda on: monitoring.run_feed_health(on.messages(), on.run),
}
