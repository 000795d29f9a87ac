"""Device fleet analytics: inventory, encryption compliance, replacements and device sharing."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    struct,
)

from deskgauge.analytics.workforce import get_latest_daily_user_records
from deskgauge.feeds import USER_DAY
from deskgauge.functions.days import to_utc_date, week_start
from deskgauge.functions.rules import is_unencrypted
from deskgauge.operators.cleaning import filter_dated_records
from deskgauge.operators.components import connected_components
from deskgauge.operators.joins import as_of_join, lookup
from deskgauge.operators.selection import latest_per_key
from deskgauge.scratch import materialize


def build_device_inventory(devices: DataFrame, as_of: date) -> DataFrame:
    """Return each device's latest state, user and reporting history before ``as_of``.

    Readings are ordered by event date, so a late-arriving reading never overrides a newer one.
    """
    state_cols = ("hostname", "os", "model", "is_encrypted", "user_id")
    latest_reading = F.max(
        struct("record_date", "msg_offset", *state_cols, "last_boot")
    )
    history = (
        devices.filter(col("record_date") < as_of)
        .groupBy("device_id")
        .agg(
            latest_reading.alias("latest"),
            F.min("record_date").alias("first_date"),
            count_distinct("record_date").alias("days_reported"),
            count_distinct("user_id").alias("holders"),
        )
    )
    return history.select(
        "device_id",
        *(f"latest.{name}" for name in state_cols),
        col("latest.record_date").alias("last_date"),
        datediff(lit(as_of), to_utc_date("latest.last_boot")).alias("days_since_boot"),
        "first_date",
        "days_reported",
        "holders",
    )


def encryption_compliance(devices: DataFrame, users: DataFrame) -> DataFrame:
    """Count devices by encryption status per week and department.

    Each device counts once per week, using its latest reading and that reading's user's department.
    """
    week = week_start("record_date").alias("week")
    readings = filter_dated_records(devices).select(
        "device_id", week, *USER_DAY, "msg_offset", "is_encrypted"
    )
    count_exprs = {
        "devices": count("*"),
        "encrypted": count_if("is_encrypted"),
        "unencrypted": count_if(is_unencrypted()),
        "undetermined": count_if(col("is_encrypted").isNull()),
    }
    user_day_counts = (
        latest_per_key(readings, ["device_id", "week"], ["record_date", "msg_offset"])
        .groupBy(*USER_DAY)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        as_of_join(
            user_day_counts,
            get_latest_daily_user_records(users, "department"),
            *USER_DAY,
        )
        .groupBy(week_start("record_date").alias("week_start"), "department")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn("encrypted_share", col("encrypted") / col("devices"))
    )


def compute_replacement_effects(
    devices: DataFrame, sentiments: DataFrame, min_days: int = 5
) -> DataFrame:
    """Compare CPU load and satisfaction before and after a user's primary device is replaced.

    The primary device for a day is the one in the user's latest reading. A replacement is a switch
    to a device first used after the previous device's last day. Devices that were primary on fewer
    than ``min_days`` days, such as loaners, are excluded.
    """
    readings = filter_dated_records(devices).select(
        *USER_DAY, "msg_offset", "device_id", "cpu_usage"
    )
    scores = sentiments.groupBy(*USER_DAY).agg(avg("score_sentiment").alias("score"))
    usage = (
        latest_per_key(readings, USER_DAY, ["msg_offset"])
        .join(scores, USER_DAY, "left")
        .groupBy("user_id", "device_id")
        .agg(
            count("*").alias("days"),
            F.min("record_date").alias("first_day"),
            F.max("record_date").alias("last_day"),
            avg("cpu_usage").alias("cpu"),
            avg("score").alias("score"),
        )
        .filter(col("days") >= min_days)
    )
    previous = lag(struct("device_id", "last_day", "cpu", "score"))
    return (
        usage.withColumn(
            "old", previous.over(Window.partitionBy("user_id").orderBy("first_day"))
        )
        .filter(col("old.last_day") < col("first_day"))
        .select(
            "user_id",
            col("first_day").alias("replaced_on"),
            col("old.device_id").alias("old_device"),
            col("device_id").alias("new_device"),
            col("old.cpu").alias("cpu_before"),
            col("cpu").alias("cpu_after"),
            col("old.score").alias("score_before"),
            col("score").alias("score_after"),
        )
    )


def find_device_sharing_groups(devices: DataFrame) -> DataFrame:
    """Group users into connected components by shared devices, with user and device counts.

    The group ID is the group's lowest ``user_id``. Each device links its users to its lowest
    ``user_id``, which gives the same components as all pairs with only one edge per user.
    """
    device_users = materialize(
        devices.groupBy("device_id", "user_id").agg(
            bool_or(is_unencrypted()).alias("exposed")
        )
    )
    per_device = device_users.groupBy("device_id").agg(
        F.min("user_id").alias("first_user"), bool_or("exposed").alias("exposed")
    )
    edges = lookup(device_users.drop("exposed"), per_device, ["device_id"])
    components = connected_components(edges.select("user_id", "first_user")).toDF(
        "user_id", "root"
    )

    # Attribute each device only to its lowest user_id so that group totals do not double count.
    is_first_user = col("user_id") == col("first_user")
    members = materialize(
        edges.groupBy("user_id")
        .agg(
            count_if(is_first_user).alias("devices"),
            count_if(is_first_user & col("exposed")).alias("exposed"),
        )
        .join(components, "user_id", "left")
        .withColumn("group_id", coalesce("root", "user_id"))
    )
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_users"),
        F.sum("devices").alias("group_devices"),
        F.sum("exposed").alias("unencrypted_devices"),
    )
    return lookup(members.select("user_id", "group_id"), group_totals, ["group_id"])
