"""Predefined analytics queries over a data directory.

Queries that write a table accept an ``output`` directory and default to scratch storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskgauge.analytics import (
    device_health,
    estimates,
    feedback,
    fleet,
    follow_up,
    irritants,
    portfolio,
    quality,
    stability,
    workforce,
)
from deskgauge.feeds import APPLICATIONS, DEVICES, FEEDS, SENTIMENTS, USERS
from deskgauge.functions.periods import Between, Period, PreviousMonths, TrailingDays
from deskgauge.scratch import resolve_output_folder
from deskgauge.sources.dataset import (
    REPORT_DATE,
    read_clean,
    read_periods,
    read_records,
)
from deskgauge.sources.tables import Table

EARLIER_PERIOD = Between(date(2023, 12, 17), date(2024, 1, 15))
RECENT_PERIOD = TrailingDays(30)


def user_day_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the user-day fact table from all four feeds, partitioned by date."""
    table = Table(
        spark,
        resolve_output_folder(spark, output),
        "user_day_facts",
        partition_by=("date",),
    )
    return table.replace(workforce.user_day_facts(*read_clean(spark, data_dir, *FEEDS)))


def user_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the SCD Type 2 history of each user's department and job title."""
    table = Table(spark, resolve_output_folder(spark, output), "user_history")
    return table.replace(
        workforce.build_position_history(*read_clean(spark, data_dir, USERS))
    )


def weekly_user_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per week."""
    return workforce.compute_weekly_retention(*read_clean(spark, data_dir, USERS))


def absent_user_assets(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find users inactive for at least three weeks, with their device and application counts."""
    feeds = read_clean(spark, data_dir, USERS, DEVICES, APPLICATIONS)
    return workforce.find_reclaimable_assets(*feeds, as_of)


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays per feed, to help tune the allowed lateness."""
    return quality.compute_arrival_delays(
        dict(zip(FEEDS, read_clean(spark, data_dir, *FEEDS)))
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much feedback the same-day joins drop or duplicate."""
    return quality.join_coverage(*read_clean(spark, data_dir, *FEEDS))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per field, the values that are missing and those set to null by cleaning."""
    return quality.profile_columns(
        {feed: read_records(spark, data_dir, feed) for feed in FEEDS}
    )


def irritant_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank device models and applications by association with same-day negative feedback."""
    return irritants.rank_dissatisfaction_factors(
        *read_clean(spark, data_dir, SENTIMENTS, DEVICES, APPLICATIONS)
    )


def sentiment_metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each device and application metric with satisfaction."""
    feeds = read_clean(spark, data_dir, SENTIMENTS, DEVICES, APPLICATIONS)
    return irritants.compute_metric_correlations(*feeds)


def risk_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the user risk score against subsequent negative feedback."""
    return irritants.backtest_risk_rule(*read_clean(spark, data_dir, *FEEDS))


def risk_follow_up(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    earlier: Period = EARLIER_PERIOD,
    recent: Period = RECENT_PERIOD,
) -> DataFrame:
    """Classify at-risk entities as new, persistent, cleared or no longer reporting."""
    feeds = read_periods(
        spark, data_dir, [earlier, recent], as_of, USERS, DEVICES, APPLICATIONS
    )
    return follow_up.compare_risk_periods(*feeds, earlier, recent, as_of)


def satisfaction_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate satisfaction for every combination of department, job title and month."""
    return feedback.satisfaction_cube(*read_clean(spark, data_dir, SENTIMENTS, USERS))


def satisfaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's seven-day satisfaction with the previous week's."""
    return feedback.satisfaction_trend(
        *read_clean(spark, data_dir, SENTIMENTS, USERS, DEVICES)
    )


def campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feedback responses by campaign and question."""
    return feedback.campaign_results(*read_clean(spark, data_dir, SENTIMENTS))


def negative_comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms used in negative feedback comments."""
    return feedback.count_negative_terms(*read_clean(spark, data_dir, SENTIMENTS))


def device_inventory(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each device's current state, assigned user and reporting history."""
    return fleet.build_device_inventory(*read_clean(spark, data_dir, DEVICES), as_of)


def encryption_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of encrypted devices per department and week."""
    return fleet.encryption_compliance(*read_clean(spark, data_dir, DEVICES, USERS))


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users by shared devices to assess the impact of a faulty or unencrypted pool."""
    return fleet.find_device_sharing_groups(*read_clean(spark, data_dir, DEVICES))


def device_load_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect devices with unusually high CPU load for their model on a given day."""
    return device_health.detect_load_outliers(*read_clean(spark, data_dir, DEVICES))


def device_overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of sustained device overload, excluding isolated spikes."""
    return device_health.find_overload_episodes(*read_clean(spark, data_dir, DEVICES))


def device_replacement_priority(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rank last month's at-risk devices by replacement priority."""
    (devices,) = read_periods(spark, data_dir, [PreviousMonths(2)], as_of, DEVICES)
    return device_health.rank_replacement_candidates(devices, as_of)


def device_replacement_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare load and satisfaction before and after a user's primary device is replaced."""
    return fleet.compute_replacement_effects(
        *read_clean(spark, data_dir, DEVICES, SENTIMENTS)
    )


def device_uptime_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate device load by operating system and uptime."""
    return device_health.aggregate_load_by_uptime(*read_clean(spark, data_dir, DEVICES))


def disk_full_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Forecast when each device's disk will be full, based on its usage trend."""
    (devices,) = read_periods(spark, data_dir, [RECENT_PERIOD], as_of, DEVICES)
    return device_health.forecast_disk_usage(devices, as_of, RECENT_PERIOD.days)


def app_crash_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when an application's crash rate is well above its recent baseline."""
    return stability.detect_crash_anomalies(*read_clean(spark, data_dir, APPLICATIONS))


def app_pair_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure crash co-occurrence for pairs of applications used on the same days."""
    return stability.compute_crash_cooccurrence(
        *read_clean(spark, data_dir, APPLICATIONS)
    )


def crash_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose crash rates into application and device model effects."""
    return stability.attribute_crashes(
        *read_clean(spark, data_dir, APPLICATIONS, DEVICES)
    )


def dormant_applications(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find applications that are still installed but no longer used."""
    return portfolio.dormant_applications(
        *read_clean(spark, data_dir, APPLICATIONS), as_of
    )


def app_storage_footprint(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute current application storage usage per vendor and storage policy."""
    return portfolio.compute_storage_footprint(
        *read_clean(spark, data_dir, APPLICATIONS), as_of
    )


def app_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent application sets across users, as candidates for standard images."""
    return portfolio.find_frequent_application_sets(
        *read_clean(spark, data_dir, APPLICATIONS)
    )


def approx_app_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and crash-affected users per application and month."""
    return estimates.estimate_application_reach(
        *read_clean(spark, data_dir, APPLICATIONS)
    )


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate rolling 7- and 28-day active users per department from stored daily sketches."""
    table = Table(spark, resolve_output_folder(spark, output), "active_user_sketches")
    sketches = table.replace(
        estimates.active_user_sketches(*read_clean(spark, data_dir, USERS))
    )
    return estimates.estimate_rolling_active_users(sketches)


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CPU, memory and disk usage percentiles per device model."""
    return estimates.estimate_usage_percentiles(*read_clean(spark, data_dir, DEVICES))
