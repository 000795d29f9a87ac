"""Predefined queries that compute the fifteen indicators from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskgauge.feeds import APPLICATIONS, DEVICES, FEEDS, SENTIMENTS, USERS
from deskgauge.functions.periods import LAST_MONTH, Period
from deskgauge.indicators import risk, satisfaction, usage
from deskgauge.sources.dataset import REPORT_DATE, read_clean, read_periods


def user_activity_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active user count and mean active days per department and day."""
    return usage.aggregate_activity_by_department(*read_clean(spark, data_dir, USERS))


def user_os_usage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of users seen on Windows and on macOS."""
    return usage.count_os_usage(*read_clean(spark, data_dir, USERS))


def avg_usage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean CPU, memory and disk usage per device model and day."""
    return usage.aggregate_load_by_model(*read_clean(spark, data_dir, DEVICES))


def sum_crash_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of crash rates per application ID and day."""
    return usage.crash_totals(*read_clean(spark, data_dir, APPLICATIONS)).drop(
        "row_count"
    )


def app_usage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total active days per application name and day."""
    return usage.days_used(*read_clean(spark, data_dir, APPLICATIONS))


def app_crash_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean crash rate per application name and day."""
    return usage.compute_mean_crash_rate(*read_clean(spark, data_dir, APPLICATIONS))


def heavy_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (application, day) pairs by combined CPU and memory consumption."""
    return usage.get_top_application_days(*read_clean(spark, data_dir, APPLICATIONS))


def risky_apps(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    period: Period = LAST_MONTH,
) -> DataFrame:
    """Return application records in ``period`` at risk of saturation or instability."""
    feeds = read_periods(spark, data_dir, [period], as_of, APPLICATIONS)
    return risk.find_risky_applications(*feeds, as_of, period)


def risky_devices(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    period: Period = LAST_MONTH,
) -> DataFrame:
    """Return readings in ``period`` that flag a device for replacement."""
    feeds = read_periods(spark, data_dir, [period], as_of, DEVICES)
    return risk.risky_devices(*feeds, as_of, period)


def risky_users(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    period: Period = LAST_MONTH,
) -> DataFrame:
    """Return users at risk of dissatisfaction from their devices and applications in ``period``."""
    feeds = read_periods(spark, data_dir, [period], as_of, USERS, DEVICES, APPLICATIONS)
    return risk.risky_users(*feeds, as_of, period)


def sentiment_tech_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device readings and application usage associated with each negative response."""
    return satisfaction.join_negative_feedback_context(
        *read_clean(spark, data_dir, *FEEDS)
    )


def sentiment_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean satisfaction score per department and day."""
    return _run_satisfaction_query(spark, data_dir, "department")


def sentiment_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean satisfaction score per day."""
    return _run_satisfaction_query(spark, data_dir, None)


def sentiment_by_device_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean satisfaction score per device model and day."""
    return _run_satisfaction_query(spark, data_dir, "model")


def sentiment_by_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean satisfaction score per job title and day."""
    return _run_satisfaction_query(spark, data_dir, "job_title")


def _run_satisfaction_query(
    spark: SparkSession, data_dir: str, dimension: str | None
) -> DataFrame:
    feeds = read_clean(spark, data_dir, SENTIMENTS, USERS, DEVICES)
    return satisfaction.aggregate_satisfaction_by(*feeds, dimension)
