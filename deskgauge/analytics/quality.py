"""Data quality metrics for silent data loss from cleaning, same-day joins and late-data cutoffs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from deskgauge.feeds import USER_DAY, Feed
from deskgauge.functions.days import to_utc_date
from deskgauge.functions.parsing import is_not_blank, parse
from deskgauge.operators.cleaning import with_user_id, filter_dated_records
from deskgauge.operators.reshape import union_with_label

_NUMERIC_TYPES = ("int", "double")


def profile_columns(records: Mapping[Feed, DataFrame]) -> DataFrame:
    """Profile each raw feed's fields: missing, unparseable and distinct counts, and numeric range.

    Each feed is scanned once. Values are grouped first, so each distinct value is parsed only once.
    """
    unpivoted = union_with_label(
        "feed", {feed.name: _unpivot_fields(df, feed) for feed, df in records.items()}
    )
    counts = unpivoted.groupBy("feed", "field", "type", "text").agg(
        F.sum("rows").alias("rows")
    )

    text = col("text")
    has_value = is_not_blank(col("text"))
    types = sorted(
        {type_name for feed in records for type_name in feed.fields.values()}
    )
    is_null = coalesce(
        *(when(col("type") == t, parse(text, t).isNull()) for t in types)
    )
    numeric_value = coalesce(
        *(when(col("type") == t, parse(text, t).cast("double")) for t in _NUMERIC_TYPES)
    )
    return counts.groupBy("feed", "field").agg(
        F.sum("rows").alias("row_count"),
        _sum_if(~has_value, "rows").alias("missing"),
        _sum_if(has_value & is_null, "rows").alias("unreadable"),
        count_if(has_value).alias("distinct_values"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )


def join_coverage(
    users: DataFrame, devices: DataFrame, applications: DataFrame, sentiments: DataFrame
) -> DataFrame:
    """Count the responses per day that the satisfaction indicators' joins drop or duplicate.

    A response's weight is its join fan-out: same-day user records times same-day device readings.
    """

    def count_by_user_day(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*USER_DAY).agg(count("*").alias(count_col))

    users = with_user_id(users)
    known_users = users.select("user_id").distinct().withColumn("known", lit(True))
    joined_counts = (
        count_by_user_day(sentiments, "rows")
        .join(count_by_user_day(users, "user_rows"), USER_DAY, "left")
        .join(count_by_user_day(devices, "device_rows"), USER_DAY, "left")
        .join(count_by_user_day(applications, "application_rows"), USER_DAY, "left")
        .join(known_users, "user_id", "left")
    )
    weight = coalesce(col("user_rows") * col("device_rows"), lit(0))
    conditions = {
        "unknown_user": isnull("known"),
        "no_user_row": isnull("user_rows"),
        "no_device_row": isnull("device_rows"),
        "no_application_row": isnull("application_rows"),
        "counted": weight > 0,
        "overweighted": weight > 1,
    }
    return joined_counts.groupBy(col("record_date").alias("date")).agg(
        F.sum("rows").alias("responses"),
        *(
            _sum_if(condition, "rows").alias(name)
            for name, condition in conditions.items()
        ),
        F.sum(weight * col("rows")).alias("total_weight"),
    )


def compute_arrival_delays(records: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each feed's cleaned records by the delay in days between event date and arrival.

    ``share_arrived`` is the cumulative share by delay, which shows how much more data a later
    cutoff would capture. Records from clocks that run ahead have a negative delay.
    """
    delay = datediff(to_utc_date("arrived_at"), "record_date").alias("delay_days")
    feed_window = Window.partitionBy("feed")
    cumulative_count = F.sum("row_count").over(feed_window.orderBy("delay_days"))
    return (
        union_with_label(
            "feed",
            {
                feed.name: filter_dated_records(df).select(delay)
                for feed, df in records.items()
            },
        )
        .groupBy("feed", "delay_days")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "share_arrived", cumulative_count / F.sum("row_count").over(feed_window)
        )
    )


def _unpivot_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot to one row per record and field, with zero-count rows so empty feeds still appear."""
    counted = records.select(*feed.fields, lit(1).alias("rows"))
    placeholder = records.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("rows")
    )
    field_structs = [
        struct(
            lit(name).alias("field"), lit(dtype).alias("type"), col(name).alias("text")
        )
        for name, dtype in feed.fields.items()
    ]
    padded = counted.unionByName(placeholder, allowMissingColumns=True)
    return padded.select(inline(array(*field_structs)), "rows")


def _sum_if(condition: Column, value_col: str) -> Column:
    return F.sum(when(condition, col(value_col)).otherwise(0))
