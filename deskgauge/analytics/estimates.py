"""Approximate distinct counts and percentiles using bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from deskgauge.feeds import DEVICE_METRICS
from deskgauge.functions.days import month_start
from deskgauge.functions.rules import is_active, is_crashing
from deskgauge.operators.cleaning import filter_dated_records

# HyperLogLog sketches with 2**14 registers: at most 16 KB, standard error about 0.8 percent.
SKETCH_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_application_reach(applications: DataFrame) -> DataFrame:
    """Estimate distinct users and crash-affected users per application and month."""
    users_hll = _build_hll_sketch(col("user_id"))
    affected_hll = _build_hll_sketch(when(is_crashing(), col("user_id")))
    return (
        filter_dated_records(applications)
        .groupBy("id", month_start("record_date").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(users_hll).alias("approx_users"),
            hll_sketch_estimate(affected_hll).alias("approx_affected_users"),
        )
    )


def active_user_sketches(users: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of active users per department and day."""
    return (
        filter_dated_records(users)
        .filter(is_active())
        .groupBy("department", col("record_date").alias("date"))
        .agg(_build_hll_sketch(col("id")).alias("sketch"))
    )


def estimate_rolling_active_users(
    sketches: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Merge daily sketches to estimate distinct users per department over rolling calendar days."""
    department_window = Window.partitionBy("department").orderBy(unix_date("date"))

    def estimate_users(days: int) -> Column:
        merged = hll_union_agg("sketch").over(
            department_window.rangeBetween(1 - days, 0)
        )
        return hll_sketch_estimate(merged).alias(f"users_{days}d")

    return sketches.select("department", "date", *map(estimate_users, window_days))


def estimate_usage_percentiles(devices: DataFrame) -> DataFrame:
    """Estimate CPU, memory and disk usage percentiles per device model."""

    def summarize_metric(metric: str) -> Column:
        estimates = percentile_approx(
            metric, list(PERCENTILES.values()), PERCENTILE_ACCURACY
        )
        return struct(
            lit(metric).alias("metric"),
            count(metric).alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )

    summaries = array(*map(summarize_metric, DEVICE_METRICS)).alias("summaries")
    return (
        devices.groupBy("model")
        .agg(summaries)
        .select("model", inline("summaries"))
        .filter(col("readings") > 0)
    )


def _build_hll_sketch(values: Column) -> Column:
    return hll_sketch_agg(values, SKETCH_PRECISION)
