"""Satisfaction scores and the technical context of negative feedback.

Each response is weighted by the number of (user record, device reading) pairs for the same user
and day, and is excluded if either is missing. The combinations are counted, never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from deskgauge.feeds import USER_DAY
from deskgauge.functions.rules import is_negative
from deskgauge.operators.cleaning import with_user_id, filter_dated_records
from deskgauge.operators.joins import lookup, spread_join
from deskgauge.operators.reshape import repeat_rows, union_all
from deskgauge.scratch import stage

CONTEXT_COLUMNS = ("model", "os", "total_active_days", "cpu_usage", "ram_usage")


def score_totals(
    sentiments: DataFrame,
    users: DataFrame,
    devices: DataFrame,
    dimensions: Sequence[str],
) -> DataFrame:
    """Aggregate weighted score totals by day and ``dimensions`` (user or device columns).

    Returns the number of ``combinations``, the number with a non-null score (``scored``) and their
    ``score_sum``. Input rows are weighted by their ``copies`` column, if present.
    """
    users = with_user_id(users)

    def count_by_user_day(rows: DataFrame, count_col: str) -> DataFrame:
        group_cols = [column for column in dimensions if column in rows.columns]
        return rows.groupBy(*USER_DAY, *group_cols).agg(
            F.sum(_row_multiplicity(rows)).alias(count_col)
        )

    score = col("score_sentiment")
    copies = _row_multiplicity(sentiments)
    response_totals = sentiments.groupBy(*USER_DAY).agg(
        F.sum(copies).alias("combinations"),
        F.sum(copies * score.isNotNull().cast("int")).alias("scored"),
        F.sum(copies * score.cast("double")).alias("score_sum"),
    )
    # Use a decimal because the product of a shared account's three counts can overflow 64 bits.
    weight = col("user_rows").cast("decimal(38, 0)") * col("device_rows")
    total_cols = ("combinations", "scored", "score_sum")
    return (
        response_totals.join(count_by_user_day(users, "user_rows"), USER_DAY)
        .join(count_by_user_day(devices, "device_rows"), USER_DAY)
        .groupBy(*dimensions, col("record_date").alias("date"))
        .agg(*(F.sum(col(column) * weight).alias(column) for column in total_cols))
    )


def compute_mean_scores(totals: DataFrame, dimension: str | None) -> DataFrame:
    """Roll up ``score_totals`` to daily means, optionally by a dimension aliased as ``group``."""
    group_cols = [col(dimension).alias("group")] if dimension else []
    return totals.groupBy(*group_cols, "date").agg(
        F.sum("combinations").alias("combinations"),
        try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_sentiment_score"),
    )


def aggregate_satisfaction_by(
    sentiments: DataFrame, users: DataFrame, devices: DataFrame, dimension: str | None
) -> DataFrame:
    """Compute the mean score per day and ``dimension`` (department, job_title, model or None)."""
    totals = score_totals(sentiments, users, devices, [dimension] if dimension else [])
    return compute_mean_scores(totals, dimension).drop("combinations")


def join_negative_feedback_context(
    users: DataFrame, devices: DataFrame, applications: DataFrame, sentiments: DataFrame
) -> DataFrame:
    """Join negative responses to device readings and application records on user and day.

    Returns one row per combination. The user must appear in ``users``, on any date. Duplicates are
    collapsed into counts before any join, and both feeds are filtered to the days with complaints
    before they are joined to each other.
    """
    complaints = (
        filter_dated_records(sentiments)
        .filter(is_negative())
        .groupBy(*USER_DAY)
        .agg(count("*").alias("responses"))
        .join(with_user_id(users).select("user_id").distinct(), "user_id", "left_semi")
    )
    device_cols = ["model", "os", "cpu_usage", "ram_usage"]
    app_cols = ["total_active_days"]
    record_counts = union_all(
        [
            devices.groupBy(*USER_DAY, *device_cols).agg(
                count("*").alias("device_rows")
            ),
            applications.groupBy(*USER_DAY, *app_cols).agg(
                count("*").alias("application_rows")
            ),
        ]
    )
    context_df = stage(lookup(record_counts, complaints, USER_DAY), "complaint-context")
    device_counts = context_df.select(
        *USER_DAY, *device_cols, "responses", "device_rows"
    )
    app_counts = context_df.select(*USER_DAY, *app_cols, "application_rows")
    device_counts = device_counts.filter("device_rows > 0")
    app_counts = app_counts.filter("application_rows > 0")
    copies = col("responses") * col("device_rows") * col("application_rows")
    joined_counts = spread_join(device_counts, app_counts, USER_DAY).select(
        "user_id",
        col("record_date").alias("date"),
        *CONTEXT_COLUMNS,
        copies.alias("copies")
    )
    return repeat_rows(joined_counts, "copies")


def _row_multiplicity(rows: DataFrame) -> Column:
    return col("copies") if "copies" in rows.columns else lit(1)
