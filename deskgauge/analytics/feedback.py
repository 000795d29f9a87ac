"""Survey scores and comments, aggregated by campaign, by organisation and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    unix_date,
)

from deskgauge.analytics.workforce import get_latest_daily_user_records
from deskgauge.feeds import USER_DAY
from deskgauge.functions.days import month_start
from deskgauge.functions.parsing import is_not_blank
from deskgauge.functions.rules import is_negative
from deskgauge.functions.text import terms
from deskgauge.indicators.satisfaction import score_totals
from deskgauge.operators.cleaning import filter_dated_records
from deskgauge.operators.joins import as_of_join, lookup
from deskgauge.operators.ranking import exact_quantiles
from deskgauge.operators.selection import latest_per_key
from deskgauge.scratch import materialize


def final_responses(sentiments: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``sentiment_id`` and the given columns for the latest version of each response."""
    versions = sentiments.select("sentiment_id", "msg_offset", *columns)
    return latest_per_key(versions, ["sentiment_id"], ["msg_offset"]).drop("msg_offset")


def scored(responses: DataFrame) -> DataFrame:
    """Return the responses with a non-null score."""
    return responses.filter(col("score_sentiment").isNotNull())


def answered_days(sentiments: DataFrame) -> DataFrame:
    """Return one row per scored user-day, flagged ``negative`` if any of its scores is negative."""
    any_negative = bool_or(is_negative()).alias("negative")
    return scored(filter_dated_records(sentiments)).groupBy(*USER_DAY).agg(any_negative)


def campaign_results(sentiments: DataFrame) -> DataFrame:
    """Aggregate response counts, scores and comment counts per campaign and question."""
    group_keys = ["campaign_name", "question"]
    has_comment = is_not_blank(col("comment")).alias("has_comment")
    responses = materialize(
        final_responses(
            sentiments, *group_keys, "user_id", "score_sentiment", has_comment
        )
    )
    totals = responses.groupBy(*group_keys).agg(
        count("*").alias("responses"),
        count_distinct("user_id").alias("respondents"),
        count("score_sentiment").alias("scored"),
        count_if(is_negative()).alias("negative"),
        avg("score_sentiment").alias("avg_score"),
        count_if("has_comment").alias("commented"),
    )
    medians = exact_quantiles(
        responses, group_keys, "score_sentiment", {"median_score": 0.5}
    )
    *first_cols, last_col = totals.columns
    return lookup(totals, medians, group_keys, "left").select(
        *first_cols, "median_score", last_col
    )


def satisfaction_cube(sentiments: DataFrame, users: DataFrame) -> DataFrame:
    """Build a satisfaction cube over department, job title and month.

    Each response counts once, under the position its author held at the time. ``rolled_up`` is the
    grouping ID, a bitmask of rolled-up dimensions: 4 for department, 2 for job title, 1 for month.
    """
    responses = scored(
        filter_dated_records(final_responses(sentiments, *USER_DAY, "score_sentiment"))
    )
    daily_totals = responses.groupBy(*USER_DAY).agg(
        count("*").alias("responses"),
        F.sum("score_sentiment").alias("score_sum"),
        count_if(is_negative()).alias("negative"),
    )
    positions = get_latest_daily_user_records(users, "department", "job_title")
    dimensions = ("department", "job_title", "month_start")
    # Pre-aggregate to the cube's finest grain to avoid expanding every user-day into eight rows.
    base_totals = (
        as_of_join(daily_totals, positions, *USER_DAY)
        .withColumn("month_start", month_start("record_date"))
        .groupBy(*dimensions)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("responses", "score_sum", "negative")
            )
        )
    )
    response_count = F.sum("responses")
    cube = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        response_count.alias("responses"),
        (F.sum("score_sum") / response_count).alias("avg_score"),
        (F.sum("negative") / response_count).alias("negative_share"),
    )
    return cube.select(
        "rolled_up", *dimensions, "responses", "avg_score", "negative_share"
    )


def satisfaction_trend(
    sentiments: DataFrame, users: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute each department's rolling mean score over 7 calendar days and the preceding 7."""
    window = Window.partitionBy("department").orderBy(unix_date("date"))
    current_7d = window.rangeBetween(-6, 0)
    previous_7d = window.rangeBetween(-13, -7)
    score_count = F.sum("scored")
    score_sum = F.sum("score_sum")
    totals = score_totals(sentiments, users, devices, ["department"]).filter(
        col("scored") > 0
    )
    return totals.select(
        "department",
        "date",
        score_count.over(current_7d).cast("bigint").alias("combinations_7d"),
        (score_sum.over(current_7d) / score_count.over(current_7d)).alias(
            "avg_score_7d"
        ),
        (score_sum.over(previous_7d) / score_count.over(previous_7d)).alias(
            "avg_score_previous"
        ),
    )


def count_negative_terms(sentiments: DataFrame) -> DataFrame:
    """For each term in a negative comment, count the scored and negative comments containing it."""
    comments = scored(final_responses(sentiments, "score_sentiment", "comment"))
    total_count = count("*")
    negative_count = count_if(is_negative())
    return (
        comments.withColumn("term", explode(array_distinct(terms("comment"))))
        .groupBy("term")
        .agg(
            total_count.alias("comments"),
            negative_count.alias("negative_comments"),
            (negative_count / total_count).alias("negative_share"),
        )
        .filter(col("negative_comments") > 0)
    )
