"""Entry points that run each batch job on a data directory and read back the stored result.

Tables are written under ``output``, or to scratch storage if it is not given.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskgauge.feeds import APPLICATIONS, DEVICES, FEEDS, SENTIMENTS, USERS, Feed
from deskgauge.functions.periods import LAST_MONTH
from deskgauge.indicators.catalog import unpivot_measures
from deskgauge.operators.cleaning import clean
from deskgauge.operators.reshape import union_with_label
from deskgauge.plans import (
    backfill,
    exports,
    latest_records,
    refresh,
    repeats,
    validation,
)
from deskgauge.plans.incremental import DailyApplicationStats
from deskgauge.plans.monthly_load import MonthlyLoad
from deskgauge.scratch import resolve_output_folder
from deskgauge.session import run_concurrently
from deskgauge.sources.dataset import (
    REPORT_DATE,
    read_clean,
    read_exports,
    read_periods,
    read_records,
)
from deskgauge.sources.keyed_table import KeyedTable
from deskgauge.sources.topics import FolderTopics


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into four raw tables, and return the stored sentiments."""
    files_df = read_exports(spark, data_dir)
    return exports.load_exports(files_df, resolve_output_folder(spark, output))[
        SENTIMENTS
    ]


def publish_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the CSV exports as JSON messages, and count the field values on each topic."""
    topics = FolderTopics(spark, resolve_output_folder(spark, output))
    exports.publish_exports(read_exports(spark, data_dir), topics)
    return exports.count_published_values(topics)


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Rebuild the fifteen indicator tables from the CSV exports, and return their measures."""
    files_df = read_exports(spark, data_dir)
    return unpivot_measures(
        refresh.refresh_from_exports(
            files_df, resolve_output_folder(spark, output), as_of
        )
    )


def feed_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the feeds into clean and quarantine tables, and return row counts per outcome."""
    raw_dfs = {feed: read_records(spark, data_dir, feed) for feed in FEEDS}
    return validation.validate_feeds(raw_dfs, resolve_output_folder(spark, output))


def feed_repeat_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each feed's duplicates per day, and store conflicting records for review."""
    output = resolve_output_folder(spark, output)

    def audit_feed(feed: Feed) -> DataFrame:
        return repeats.audit_duplicates(
            *read_clean(spark, data_dir, feed), feed, output
        )

    count_dfs = run_concurrently(spark, audit_feed, FEEDS)
    return union_with_label(
        "feed", {feed.name: df for feed, df in zip(FEEDS, count_dfs)}
    )


def keyed_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Upsert device readings in batches into a last-write-wins keyed table.

    The first batch is replayed at the end to simulate a retry, which leaves the result unchanged.
    """
    table = KeyedTable(
        spark, resolve_output_folder(spark, output), latest_records.DEVICE_DAYS
    )
    batch_dfs = latest_records.split_by_arrival(
        read_records(spark, data_dir, DEVICES), num_batches
    )
    for batch_df in (*batch_dfs, batch_dfs[0]):
        latest_records.upsert_records(table, clean(batch_df, DEVICES))
    table.compact()
    return table.read().drop("expires_at")


def retention_expiry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Upsert the latest record per user and day, then expire rows past the ten-day TTL."""
    table = KeyedTable(
        spark, resolve_output_folder(spark, output), latest_records.USER_DAYS
    )
    latest_records.upsert_records(table, *read_clean(spark, data_dir, USERS))
    table.compact(expire_at=_utc_midnight(as_of))
    return table.read()


def load_latest_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Load each feed's history, load and reload its latest month, and count rows per month."""
    output = resolve_output_folder(spark, output)

    def load_feed(feed: Feed) -> DataFrame:
        loader = MonthlyLoad(read_records(spark, data_dir, feed), feed, output, as_of)
        loader.load_history()
        loader.load_latest()
        loader.load_latest()
        return loader.stored_months()

    count_dfs = run_concurrently(spark, load_feed, FEEDS)
    return union_with_label(
        "feed", {feed.name: df for feed, df in zip(FEEDS, count_dfs)}
    )


def kpi_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Store daily application statistics up to last month, then merge in this month's arrivals."""
    (applications_df,) = read_clean(spark, data_dir, APPLICATIONS)
    is_new = col("arrived_at") >= _utc_midnight(as_of.replace(day=1))
    stats = DailyApplicationStats(spark, resolve_output_folder(spark, output))
    stats.merge(applications_df.filter(~is_new), increment=0)
    stats.merge(applications_df.filter(is_new), increment=1)
    return stats.read(since=1)


def kpi_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Store department satisfaction as streamed, then backfill last month to include late rows."""
    feeds = backfill.BACKFILL_FEEDS
    feed_dfs = dict(zip(feeds, read_clean(spark, data_dir, *feeds)))
    scores = backfill.DepartmentScores(spark, resolve_output_folder(spark, output))
    scores.add_published(backfill.scores_as_streamed(feed_dfs))
    month_end = as_of.replace(day=1) - timedelta(days=1)
    last_month_dfs = dict(
        zip(feeds, read_periods(spark, data_dir, [LAST_MONTH], as_of, *feeds))
    )
    scores.backfill(last_month_dfs, month_end.replace(day=1), month_end)
    return scores.read()


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)
