"""Workforce analytics: position history, retention, user-day facts and reclaimable assets."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from deskgauge.feeds import USER_DAY
from deskgauge.functions.days import to_utc_date, week_start
from deskgauge.functions.rules import is_active, is_unencrypted
from deskgauge.operators.cleaning import with_user_id, filter_dated_records
from deskgauge.operators.reshape import union_all
from deskgauge.operators.selection import latest_per_key


def get_latest_daily_user_records(users: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest record per user and day."""
    records = filter_dated_records(with_user_id(users)).select(
        *USER_DAY, "msg_offset", *columns
    )
    return latest_per_key(records, USER_DAY, ["msg_offset"]).drop("msg_offset")


def build_position_history(users: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's department and job title.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for the current version.
    Missing days do not close a version, and returning to a previous position starts a new one.
    """
    user_window = Window.partitionBy("user_id").orderBy("record_date")
    position = struct("department", "job_title")
    changes = (
        get_latest_daily_user_records(users, "department", "job_title")
        .withColumns(
            {
                "changed": ~position.eqNullSafe(lag(position).over(user_window)),
                "earlier_days": row_number().over(user_window) - 1,
                "all_days": count("*").over(Window.partitionBy("user_id")),
            }
        )
        .filter("changed")
    )
    next_version_index = coalesce(lead("earlier_days").over(user_window), "all_days")
    return changes.select(
        "user_id",
        col("record_date").alias("valid_from"),
        lead("record_date").over(user_window).alias("valid_to"),
        "department",
        "job_title",
        (next_version_index - col("earlier_days")).alias("snapshots"),
    )


def compute_weekly_retention(users: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and lapsed users for each week with activity."""
    user_window = Window.partitionBy("id").orderBy("week")
    days_since_previous = datediff("week", lag("week").over(user_window))
    days_until_next = datediff(lead("week").over(user_window), "week")
    active_weeks = (
        filter_dated_records(users)
        .filter(is_active())
        .select("id", week_start("record_date").alias("week"))
        .distinct()
        .select(
            "week",
            when(days_since_previous.isNull(), "first_time")
            .when(days_since_previous == 7, "retained")
            .otherwise("returned")
            .alias("arrival"),
            when(~days_until_next.eqNullSafe(7), "lapsed").alias("departure"),
        )
    )
    # Emit a transition for each active week, plus a lapse in the next week if the user is inactive.
    transitions = active_weeks.select(
        "week", posexplode(array("arrival", "departure")).alias("weeks_later", "move")
    )
    transition = col("move")
    statuses = ("first_time", "retained", "returned", "lapsed")
    return (
        transitions.groupBy(
            date_add("week", col("weeks_later") * 7).alias("week_start")
        )
        .agg(
            count_if(transition != "lapsed").alias("active_users"),
            *(count_if(transition == status).alias(status) for status in statuses),
        )
        .filter(col("active_users") > 0)
    )


def user_day_facts(
    users: DataFrame, devices: DataFrame, applications: DataFrame, sentiments: DataFrame
) -> DataFrame:
    """Build one wide row per user and day found in any feed. Duplicate input rows have no effect.

    The feeds are aggregated to user-day grain before the join to avoid fan-out.
    """

    def aggregate_per_entity(
        df: DataFrame, id_column: str, count_column: str, *aggs: Column
    ) -> DataFrame:
        aggregated = filter_dated_records(df).groupBy(*USER_DAY, id_column).agg(*aggs)
        return aggregated.drop(id_column).withColumn(count_column, lit(True))

    def agg_max(name: str) -> Column:
        return F.max(name).alias(name)

    unencrypted = bool_or(is_unencrypted()).alias("unencrypted")
    device_aggs = [agg_max("cpu_usage"), agg_max("ram_usage"), unencrypted]
    daily_entities = union_all(
        [
            aggregate_per_entity(devices, "device_id", "devices", *device_aggs),
            aggregate_per_entity(
                applications, "id", "applications", agg_max("crash_rate")
            ),
            aggregate_per_entity(
                sentiments,
                "sentiment_id",
                "responses",
                F.min("score_sentiment").alias("score"),
            ),
        ]
    )
    count_columns = ("devices", "applications", "responses")
    activity = daily_entities.groupBy(*USER_DAY).agg(
        *(count(name).alias(name) for name in count_columns),
        *(
            F.max(name).alias(f"max_{name}")
            for name in ("cpu_usage", "ram_usage", "crash_rate")
        ),
        F.min("score").alias("min_score"),
        bool_or("unencrypted").alias("any_unencrypted"),
    )
    return (
        get_latest_daily_user_records(users, "department")
        .join(activity, USER_DAY, "full")
        .fillna({**dict.fromkeys(count_columns, 0), "any_unencrypted": False})
        .withColumnRenamed("record_date", "date")
    )


def find_reclaimable_assets(
    users: DataFrame,
    devices: DataFrame,
    applications: DataFrame,
    as_of: date,
    idle_days: int = 21,
) -> DataFrame:
    """Count the reclaimable assets of users inactive for at least ``idle_days`` before ``as_of``.

    A user's assets are the devices whose latest reading is theirs and their reported applications.
    """

    def filter_before_as_of(df: DataFrame) -> DataFrame:
        return df.filter(col("record_date") < as_of)

    order_columns = ["record_date", "msg_offset"]
    inactive_users = (
        filter_before_as_of(with_user_id(users))
        .groupBy("user_id")
        .agg(
            F.max(struct(*order_columns, "department"))["department"].alias(
                "department"
            ),
            datediff(lit(as_of), to_utc_date(F.max("last_seen"))).alias("days_absent"),
        )
        .filter(col("days_absent") >= idle_days)
    )
    readings = filter_before_as_of(devices).select(
        "device_id", *order_columns, "user_id", "is_encrypted"
    )
    device_counts = (
        latest_per_key(readings, ["device_id"], order_columns)
        .groupBy("user_id")
        .agg(
            count("*").alias("devices"), count_if(is_unencrypted()).alias("unencrypted")
        )
    )
    app_counts = (
        filter_before_as_of(applications)
        .groupBy("user_id")
        .agg(count_distinct("id").alias("applications"))
    )
    return (
        inactive_users.join(device_counts, "user_id", "left")
        .join(app_counts, "user_id", "left")
        .fillna(0)
    )
