"""Streaming jobs that consume a single feed."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from deskgauge.feeds import APPLICATIONS, Feed
from deskgauge.indicators import catalog, usage
from deskgauge.operators.cleaning import clean
from deskgauge.scratch import cached
from deskgauge.session import run_concurrently
from deskgauge.sources.keyed_table import KeyedTable, TableSpec
from deskgauge.sources.messages import decode
from deskgauge.sources.tables import Table
from deskgauge.streaming.runner import StreamJob, StreamRun

# The log table in which the full deployment stores the cleaned records of all feeds.
SHARED_LOG = "records_log"

CRASH_TOTALS = TableSpec(
    "crash_totals",
    "id string, date date, row_count bigint, sum_crash_rate double",
    key=("id", "date"),
)
DAILY_CONSUMPTION = TableSpec(
    "daily_consumption",
    "name string, record_date date, total_consumption double",
    key=("name", "record_date"),
    internal=True,
)
DAILY_LEADERBOARD = TableSpec(
    "daily_top_apps",
    "record_date date, place int, name string, total_consumption double",
    key=("record_date", "place"),
)
# The application job's internal means and daily leaderboards, used to derive the overall top five.
_HEAVY_APP_MEANS = replace(DAILY_CONSUMPTION, name="heavy_apps_means")
_HEAVY_APP_LEADERBOARDS = replace(
    DAILY_LEADERBOARD, name="heavy_apps_by_day", internal=True
)
_NAME_AND_DAY_TABLES = (
    catalog.HEAVY_APPLICATIONS,
    catalog.APPLICATION_USAGE,
    catalog.CRASH_RATE_MEANS,
)


def clean_messages(messages_df: DataFrame, feed: Feed) -> DataFrame:
    """Decode a feed's JSON messages and return the valid, typed records."""
    return clean(decode(messages_df, feed), feed).drop("malformed")


def log_name(feed: Feed) -> str:
    """Return the name of the log table in which a single-feed job stores its cleaned records."""
    return f"{feed.name}_log"


def run_feed_job(
    messages_df: DataFrame, feed: Feed, run: StreamRun, as_of: date | None = None
) -> list[TableSpec]:
    """Maintain the indicator tables of one feed and return their specs.

    Messages are decoded and cleaned once, into a Parquet log table. Each indicator then streams
    only the columns it needs, using the same transformation as the batch run. There is no
    watermark, so records are included however late they arrive.
    """
    records_df = clean_messages(messages_df, feed)
    with StreamJob(messages_df.sparkSession, run) as job:
        job.refuse_checkpoints_of(SHARED_LOG)
        log_table = Table(job.spark, run.output, log_name(feed))
        is_resumed = log_table.exists()
        job.catch_up(job.append_to(log_table, records_df))
        return start_feed_queries(
            job, log_table.follow(records_df.schema), feed, as_of, is_resumed
        )


def start_feed_queries(
    job: StreamJob, logged: DataFrame, feed: Feed, as_of: date | None, is_resumed: bool
) -> list[TableSpec]:
    """Start the queries that maintain a feed's tables from the cleaned records in its log table."""
    if feed is APPLICATIONS:
        if is_resumed:
            _replace_heavy_applications(job)
        _start_name_and_day_query(job, logged)
    indicators = catalog.build_feed_indicators(feed, logged, as_of)
    for spec, indicator_df in indicators.items():
        if spec not in _NAME_AND_DAY_TABLES:
            job.keep_updated(job.table(spec), indicator_df)
    return list(indicators)


def run_crash_totals(
    applications_df: DataFrame, table: KeyedTable, run: StreamRun
) -> None:
    """Maintain a ``CRASH_TOTALS`` table of running counts and crash sums per application and day."""
    with StreamJob(applications_df.sparkSession, run) as job:
        job.keep_updated(table, usage.crash_totals(applications_df))


def run_daily_leaderboard(
    applications_df: DataFrame, run: StreamRun, size: int = usage.LEADERBOARD_SIZE
) -> KeyedTable:
    """Maintain a daily leaderboard of the top applications by resource consumption.

    The table is keyed by day and rank, so an upsert overwrites the previous entry at that rank.
    """
    non_null_df = applications_df.dropna(
        subset=["name", "record_date", "cpu_consumption", "ram_consumption"]
    )
    with StreamJob(applications_df.sparkSession, run) as job:

        def update_leaderboard(updates_df: DataFrame, batch_id: int) -> None:
            with cached(updates_df):
                top_apps_df = _upsert_and_rank_daily_means(
                    job, DAILY_CONSUMPTION, updates_df, batch_id, size
                )
            job.upsert(job.table(DAILY_LEADERBOARD), top_apps_df, batch_id)

        job.for_each_batch(
            DAILY_LEADERBOARD.name,
            usage.compute_mean_consumption(non_null_df),
            "update",
            update_leaderboard,
        )
    return job.table(DAILY_LEADERBOARD)


def _start_name_and_day_query(job: StreamJob, applications_df: DataFrame) -> None:
    """Start one stateful aggregation by name and day that updates all three dependent tables."""

    def update_table(spec: TableSpec, updates_df: DataFrame, batch_id: int) -> None:
        if spec is catalog.HEAVY_APPLICATIONS:
            top_apps_df = _upsert_and_rank_daily_means(
                job, _HEAVY_APP_MEANS, updates_df, batch_id, usage.LEADERBOARD_SIZE
            )
            job.upsert(job.table(_HEAVY_APP_LEADERBOARDS), top_apps_df, batch_id)
            _replace_heavy_applications(job)
        else:
            job.upsert(job.table(spec), updates_df, batch_id)

    def update_all_tables(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df):
            run_concurrently(
                job.spark,
                lambda spec: update_table(spec, updates_df, batch_id),
                _NAME_AND_DAY_TABLES,
            )

    measures_df = usage.aggregate_daily_application_measures(applications_df)
    job.for_each_batch("application_names", measures_df, "update", update_all_tables)


def _upsert_and_rank_daily_means(
    job: StreamJob, spec: TableSpec, updates_df: DataFrame, batch_id: int, size: int
) -> DataFrame:
    """Upsert changed means and re-rank the affected days, since a mean can fall as well as rise.

    Spark also applies the rank limit before the shuffle, so no task sorts a whole day.
    """
    means_table = job.table(spec)
    job.upsert(means_table, updates_df, batch_id)
    rank = row_number().over(
        Window.partitionBy("record_date").orderBy(*usage.consumption_sort_order())
    )
    ranked_df = means_table.rows(means_table.parts_of(updates_df)).withColumn(
        "place", rank
    )
    return ranked_df.filter(col("place") <= size)


def _replace_heavy_applications(job: StreamJob) -> None:
    top_apps_df = (
        job.table(_HEAVY_APP_LEADERBOARDS)
        .rows()
        .orderBy(*usage.consumption_sort_order())
    )
    job.replace(
        job.table(catalog.HEAVY_APPLICATIONS), top_apps_df.limit(usage.LEADERBOARD_SIZE)
    )
