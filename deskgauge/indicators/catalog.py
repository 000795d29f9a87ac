"""Schemas, keys and source feeds of the fifteen stored indicator tables."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from deskgauge.feeds import APPLICATIONS, DEVICES, USERS, Feed
from deskgauge.indicators import risk, usage
from deskgauge.operators.reshape import union_with_label
from deskgauge.sources.keyed_table import KeyedTable, TableSpec

USER_ACTIVITY = TableSpec(
    "user_activity_by_department",
    "department string, date date, total_active_users bigint, avg_active_days double",
    key=("department", "date"),
)
OS_USAGE = TableSpec(
    "user_os_usage_stats",
    "date date, windows_count bigint, mac_count bigint, total_users bigint, "
    "windows_usage_rate double, mac_usage_rate double",
    key=("date",),
)
MODEL_LOAD = TableSpec(
    "avg_usage_by_model",
    "model string, date date, avg_cpu_usage double, avg_ram_usage double, avg_disk_usage double",
    key=("model", "date"),
)
RISKY_DEVICES = TableSpec(
    "risky_devices",
    "device_id string, hostname string, os string, model string, score_risk int, date date",
    key=("device_id", "date"),
    prefer=("-score_risk", "hostname", "os", "model"),
)
CRASH_RATE_SUMS = TableSpec(
    "sum_crash_rate", "id string, date date, sum_crash_rate double", key=("id", "date")
)
APPLICATION_USAGE = TableSpec(
    "app_usage_stats",
    "name string, record_date date, total_days_used bigint",
    key=("name", "record_date"),
)
CRASH_RATE_MEANS = TableSpec(
    "app_crash_stats",
    "name string, record_date date, avg_crash_rate double",
    key=("name", "record_date"),
)
HEAVY_APPLICATIONS = TableSpec(
    "heavy_apps",
    "name string, record_date date, total_consumption double",
    key=("name", "record_date"),
)
RISKY_APPLICATIONS = TableSpec(
    "risky_apps",
    "app_id string, name string, compagny string, description string, platform string, "
    "score_risk int, date date",
    key=("app_id", "date"),
    prefer=("-score_risk", "name", "compagny", "description", "platform"),
)
RISKY_USERS = TableSpec(
    "risky_users",
    "user_id string, full_name string, department string, job_title string, score_risk int, "
    "date date",
    key=("user_id", "date"),
    prefer=("-score_risk", "full_name", "department", "job_title"),
)
COMPLAINT_CONTEXT = TableSpec(
    "sentiment_tech_correlation",
    "user_id string, date date, model string, os string, total_active_days int, "
    "cpu_usage double, ram_usage double",
    key=("user_id", "date"),
    prefer=("-cpu_usage", "model", "os", "total_active_days", "ram_usage"),
)

_GROUP_SCORES_SCHEMA = "`group` string, date date, avg_sentiment_score double"

# Maps each satisfaction table to the column it groups by in addition to the date.
SATISFACTION_TABLES = {
    TableSpec(
        "sentiment_by_department", _GROUP_SCORES_SCHEMA, key=("group", "date")
    ): "department",
    TableSpec(
        "sentiment_by_job_title", _GROUP_SCORES_SCHEMA, key=("group", "date")
    ): "job_title",
    TableSpec(
        "sentiment_by_device_model", _GROUP_SCORES_SCHEMA, key=("group", "date")
    ): "model",
    TableSpec(
        "sentiment_by_date", "date date, avg_sentiment_score double", key=("date",)
    ): None,
}
SATISFACTION_DIMENSIONS = tuple(filter(None, SATISFACTION_TABLES.values()))

CROSS_FEED_TABLES = (RISKY_USERS, COMPLAINT_CONTEXT, *SATISFACTION_TABLES)

ALL_TABLES = (
    USER_ACTIVITY,
    OS_USAGE,
    MODEL_LOAD,
    RISKY_DEVICES,
    CRASH_RATE_SUMS,
    APPLICATION_USAGE,
    CRASH_RATE_MEANS,
    HEAVY_APPLICATIONS,
    RISKY_APPLICATIONS,
    *CROSS_FEED_TABLES,
)


def build_feed_indicators(
    feed: Feed, df: DataFrame, as_of: date | None
) -> dict[TableSpec, DataFrame]:
    """Build the indicators that depend only on this feed from its cleaned batch or stream."""
    if feed is USERS:
        return {
            USER_ACTIVITY: usage.aggregate_activity_by_department(df),
            OS_USAGE: usage.count_os_usage(df),
        }
    if feed is DEVICES:
        return {
            MODEL_LOAD: usage.aggregate_load_by_model(df),
            RISKY_DEVICES: risk.risky_devices(df, as_of),
        }
    if feed is APPLICATIONS:
        return {
            CRASH_RATE_SUMS: usage.crash_totals(df),
            APPLICATION_USAGE: usage.days_used(df),
            CRASH_RATE_MEANS: usage.compute_mean_crash_rate(df),
            HEAVY_APPLICATIONS: usage.get_top_application_days(df),
            RISKY_APPLICATIONS: risk.find_risky_applications(df, as_of),
        }
    return {}


def read_measures(
    spark: SparkSession, root: str, specs: Iterable[TableSpec]
) -> DataFrame:
    """Read the given tables under ``root`` and combine them with ``unpivot_measures``."""
    return unpivot_measures(
        {spec: KeyedTable(spark, root, spec).rows() for spec in specs}
    )


def unpivot_measures(
    tables: Mapping[TableSpec, DataFrame], *extra_cols: str
) -> DataFrame:
    """Unpivot and union tables for dashboards, with one row per input row and numeric column.

    The columns are ``table_name``, ``group_key`` (the string part of the key, '' if there is none),
    ``date``, ``measure``, ``amount`` and any ``extra_cols`` passed through from the input.
    """
    unpivoted = {
        spec.name: _unpivot(df, spec, extra_cols) for spec, df in tables.items()
    }
    return union_with_label("table_name", unpivoted)


def _unpivot(df: DataFrame, spec: TableSpec, extra_cols: Sequence[str]) -> DataFrame:
    *group_cols, date_col = spec.key
    numeric_cols = [
        field.name for field in spec.schema if isinstance(field.dataType, NumericType)
    ]
    wide_df = df.select(
        (col(*group_cols) if group_cols else lit("")).alias("group_key"),
        col(date_col).alias("date"),
        *extra_cols,
        *(col(name).cast("double") for name in numeric_cols),
    )
    long_df = wide_df.unpivot(
        ["group_key", "date", *extra_cols], numeric_cols, "measure", "amount"
    )
    return long_df.select("group_key", "date", "measure", "amount", *extra_cols)
