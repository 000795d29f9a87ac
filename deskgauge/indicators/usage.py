"""Daily activity, load and stability figures.

Each takes one clean feed, as a table or as a stream. Repeated rows count each time, means skip
nulls, and a null group or day is a group of its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, count_if

from deskgauge.feeds import DEVICE_METRICS
from deskgauge.functions.rules import is_active

LEADERBOARD_SIZE = 5

_NAME_DATE_KEY = ("name", "record_date")


def aggregate_activity_by_department(users: DataFrame) -> DataFrame:
    """Records of active users, and their mean number of active days, per department and day."""
    return (
        users.filter(is_active())
        .groupBy("department", _date_column())
        .agg(
            count("*").alias("total_active_users"),
            avg("total_active_days").alias("avg_active_days"),
        )
    )


def count_os_usage(users: DataFrame) -> DataFrame:
    """Per day, how many user records were seen on Windows and on macOS. A user can be on both."""
    windows = count_if("seen_on_windows")
    mac = count_if("seen_on_mac_os")
    total = count("*")
    return users.groupBy(_date_column()).agg(
        windows.alias("windows_count"),
        mac.alias("mac_count"),
        total.alias("total_users"),
        (windows / total).alias("windows_usage_rate"),
        (mac / total).alias("mac_usage_rate"),
    )


def aggregate_load_by_model(devices: DataFrame) -> DataFrame:
    """Mean CPU, memory and disk usage per device model and day."""
    means = [avg(metric).alias(f"avg_{metric}") for metric in DEVICE_METRICS]
    return devices.groupBy("model", _date_column()).agg(*means)


def crash_totals(applications: DataFrame) -> DataFrame:
    """Number of records and summed crash rate per application id and day."""
    return applications.groupBy("id", _date_column()).agg(
        count("*").alias("row_count"), F.sum("crash_rate").alias("sum_crash_rate")
    )


def aggregate_daily_application_measures(applications: DataFrame) -> DataFrame:
    """All measures per application name and day, in one aggregate. Unused ones are pruned."""
    return applications.groupBy(*_NAME_DATE_KEY).agg(
        F.sum("total_active_days").alias("total_days_used"),
        avg("crash_rate").alias("avg_crash_rate"),
        avg(col("cpu_consumption") + col("ram_consumption")).alias("total_consumption"),
    )


def days_used(applications: DataFrame) -> DataFrame:
    """Summed days of use per application name and day."""
    return aggregate_daily_application_measures(applications).select(
        *_NAME_DATE_KEY, "total_days_used"
    )


def compute_mean_crash_rate(applications: DataFrame) -> DataFrame:
    """Mean crash rate per application name and day."""
    return aggregate_daily_application_measures(applications).select(
        *_NAME_DATE_KEY, "avg_crash_rate"
    )


def compute_mean_consumption(applications: DataFrame) -> DataFrame:
    """Mean of CPU plus memory consumption per name and day, over the records that have both."""
    return aggregate_daily_application_measures(applications).select(
        *_NAME_DATE_KEY, "total_consumption"
    )


def consumption_sort_order() -> list[Column]:
    """The order of ``consumption`` rows on a board.

    Means are compared to six decimals, so the order of summation cannot decide a place.
    """
    return [
        F.round("total_consumption", 6).desc_nulls_last(),
        asc_nulls_last("name"),
        asc_nulls_last("record_date"),
    ]


def get_top_application_days(
    applications: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """The name and day pairs with the highest consumption over all days; a name can repeat."""
    return (
        compute_mean_consumption(applications)
        .orderBy(*consumption_sort_order())
        .limit(size)
    )


def _date_column() -> Column:
    return col("record_date").alias("date")
