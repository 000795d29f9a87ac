"""Device health: load outliers, sustained overload, disk forecasts and replacement candidates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from deskgauge.functions.days import subtract_one_month, to_utc_date
from deskgauge.functions.rules import UPTIME_LIMIT_DAYS, is_overloaded
from deskgauge.indicators.risk import risky_devices
from deskgauge.operators.cleaning import filter_dated_records
from deskgauge.operators.joins import lookup
from deskgauge.operators.ranking import exact_quantiles, add_row_numbers
from deskgauge.operators.reshape import union_all
from deskgauge.scratch import materialize

# Tukey's fence: this many interquartile ranges above the upper quartile.
IQR_MULTIPLIER = 1.5
_OUTLIER_TOLERANCE = 1e-9
# Disk usage growth below this many percentage points per day is treated as flat.
MIN_DAILY_GROWTH = 1e-6
# Lower bound of each uptime bucket, in days. The last bucket is the one the risk rule flags.
UPTIME_BUCKETS = (0, 1, 7, 30, UPTIME_LIMIT_DAYS + 1)


def detect_load_outliers(devices: DataFrame) -> DataFrame:
    """Return devices whose peak CPU usage exceeds the upper Tukey fence for their model and day."""
    peer_keys = ["model", "date"]
    daily_peaks = materialize(
        devices.select(
            "device_id", "model", col("record_date").alias("date"), "cpu_usage"
        )
        .groupBy("device_id", *peer_keys)
        .agg(F.max("cpu_usage").alias("cpu_usage"))
        .dropna()
    )
    quartiles = exact_quantiles(
        daily_peaks, peer_keys, "cpu_usage", {"q1": 0.25, "q3": 0.75}
    )
    upper_fence = col("q3") + IQR_MULTIPLIER * (col("q3") - col("q1"))
    return (
        lookup(daily_peaks, quartiles, peer_keys)
        .filter(col("cpu_usage") - upper_fence > _OUTLIER_TOLERANCE)
        .select(*daily_peaks.columns, "q1", "q3", col("count").alias("peers"))
    )


def find_overload_episodes(devices: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive overloaded days per device. Missing days do not end a run."""
    device_window = Window.partitionBy("device_id")
    # Gaps and islands: days in one episode share the same running count of non-overloaded days.
    episode_id = count_if(~col("overloaded")).over(device_window.orderBy("record_date"))
    daily_load = (
        filter_dated_records(devices)
        .groupBy("device_id", "record_date")
        .agg(
            F.max("cpu_usage").alias("cpu_usage"), F.max("ram_usage").alias("ram_usage")
        )
        .withColumn("overloaded", is_overloaded())
        .withColumns(
            {
                "episode": episode_id,
                "last_day": F.max("record_date").over(device_window),
            }
        )
    )
    return (
        daily_load.filter("overloaded")
        .groupBy("device_id", "episode")
        .agg(
            F.min("record_date").alias("start_date"),
            F.max("record_date").alias("end_date"),
            count("*").alias("overloaded_days"),
            F.max("cpu_usage").alias("peak_cpu"),
            F.max("ram_usage").alias("peak_ram"),
            bool_or(col("record_date") == col("last_day")).alias("ongoing"),
        )
        .filter(col("overloaded_days") >= min_days)
        .drop("episode")
    )


def forecast_disk_usage(
    devices: DataFrame, as_of: date, history_days: int = 30, min_days: int = 5
) -> DataFrame:
    """Forecast days until each device's disk is full by linear regression on recent daily usage."""
    daily_usage = (
        devices.withColumn("day", datediff("record_date", lit(as_of)))
        .filter(
            col("day").between(-history_days, -1) & col("disk_usage").between(0, 100)
        )
        .groupBy("device_id", "day")
        .agg(avg("disk_usage").alias("usage"))
    )
    growth = col("daily_growth")
    days_to_full = greatest(try_divide(100 - col("usage_now"), growth), lit(0.0))
    return (
        daily_usage.groupBy("device_id")
        .agg(
            count("*").alias("days_used"),
            regr_slope("usage", "day").alias("daily_growth"),
            regr_intercept("usage", "day").alias("usage_now"),
        )
        .filter(col("days_used") >= min_days)
        .withColumn("days_to_full", when(growth > MIN_DAILY_GROWTH, days_to_full))
    )


def aggregate_load_by_uptime(devices: DataFrame) -> DataFrame:
    """Aggregate readings by OS and uptime bucket to show whether load increases with uptime.

    Uptime is the days from the last boot to the reading. Buckets are labelled by their lower bound.
    """
    uptime = datediff("record_date", to_utc_date("last_boot"))
    bucket = coalesce(
        *(when(uptime >= start, start) for start in reversed(UPTIME_BUCKETS))
    )
    return (
        devices.filter(uptime >= 0)
        .groupBy("os", bucket.alias("uptime_from_days"))
        .agg(
            count("*").alias("readings"),
            avg("cpu_usage").alias("avg_cpu_usage"),
            avg("ram_usage").alias("avg_ram_usage"),
            avg(is_overloaded().cast("int")).alias("overloaded_share"),
        )
    )


def rank_replacement_candidates(devices: DataFrame, as_of: date) -> DataFrame:
    """Rank last month's risky devices by priority and flag those also at risk the month before."""
    risk_records = union_all(
        [
            risky_devices(devices, as_of).select("device_id", "score_risk", "date"),
            risky_devices(devices, subtract_one_month(as_of)).select("device_id"),
        ]
    )
    candidates = (
        risk_records.groupBy("device_id")
        .agg(
            F.max("score_risk").alias("max_score"),
            count_distinct("date").alias("risky_days"),
            F.max("date").alias("last_risky_date"),
            bool_or(col("date").isNull()).alias("listed_before"),
        )
        .filter(col("risky_days") > 0)
    )
    order_by = [desc("max_score"), desc("risky_days"), asc("device_id")]
    return add_row_numbers(candidates, "priority", order_by)
