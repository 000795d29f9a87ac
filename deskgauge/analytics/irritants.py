"""Device models, applications and metrics associated with user dissatisfaction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count_if,
    covar_pop,
    desc,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from deskgauge.analytics.feedback import answered_days, scored
from deskgauge.feeds import APPLICATION_METRICS, DEVICE_METRICS, USER_DAY
from deskgauge.functions.rules import is_negative
from deskgauge.indicators import risk
from deskgauge.operators.cleaning import with_user_id, filter_dated_records
from deskgauge.operators.joins import lookup
from deskgauge.operators.ranking import add_row_numbers
from deskgauge.operators.reshape import union_with_label, union_all
from deskgauge.scratch import stage

# Means of equal values can differ by floating-point error; a smaller relative range counts as zero.
_RELATIVE_RANGE_TOLERANCE = 1e-12


def rank_dissatisfaction_factors(
    sentiments: DataFrame, devices: DataFrame, applications: DataFrame
) -> DataFrame:
    """Rank device models and application names by excess negative user-days.

    A scored user-day is exposed to every model and application the user had that day. Within each
    ``kind``, ``place`` ranks by negative days above the number expected from the baseline rate, so
    a widespread factor with a mild effect can outrank a rare one with a severe effect.
    """
    scored_days = stage(answered_days(sentiments), "answered-days")
    total_days, total_negative = scored_days.agg(
        F.count("*"), count_if("negative")
    ).first()
    factors = {
        "model": devices.select(*USER_DAY, col("model").alias("factor")),
        "application": applications.select(*USER_DAY, col("name").alias("factor")),
    }
    exposed = col("exposed_days")
    negative = col("negative_days")
    exposures = (
        union_with_label("kind", factors).filter(col("factor").isNotNull()).distinct()
    )
    factor_stats = (
        lookup(exposures, scored_days, USER_DAY)
        .groupBy("kind", "factor")
        .agg(
            F.count("*").alias("exposed_days"),
            count_if("negative").alias("negative_days"),
        )
        .withColumns(
            {
                "negative_rate": negative / exposed,
                "other_rate": try_divide(
                    total_negative - negative, total_days - exposed
                ),
                # Scale the excess by total_days to keep it an integer, so that ties are exact.
                "excess": _to_decimal(negative) * total_days
                - _to_decimal(exposed) * total_negative,
            }
        )
    )
    order_by = [desc("excess"), asc("factor")]
    return add_row_numbers(factor_stats, "place", order_by, group_by=["kind"]).drop(
        "excess"
    )


def compute_metric_correlations(
    sentiments: DataFrame, devices: DataFrame, applications: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of each metric with the score, using user-day means."""
    metrics = (*DEVICE_METRICS, *APPLICATION_METRICS)
    readings = union_all(
        [
            sentiments.select(*USER_DAY, "score_sentiment"),
            devices.select(*USER_DAY, *DEVICE_METRICS),
            applications.select(*USER_DAY, *APPLICATION_METRICS),
        ]
    )
    means = [avg(name).alias(name) for name in ("score_sentiment", *metrics)]
    user_days = scored(filter_dated_records(readings).groupBy(*USER_DAY).agg(*means))

    def summarize_metric(metric: str) -> Column:
        value = col(metric)
        score = when(value.isNotNull(), col("score_sentiment"))
        stddev_product = stddev_pop(value) * stddev_pop(score)
        correlation = try_divide(covar_pop(value, score), stddev_product)
        return struct(
            lit(metric).alias("metric"),
            F.count(value).alias("user_days"),
            when(_has_variance(value) & _has_variance(score), correlation).alias(
                "correlation"
            ),
        )

    summaries = user_days.agg(array(*map(summarize_metric, metrics)).alias("summaries"))
    return summaries.select(inline("summaries"))


def backtest_risk_rule(
    users: DataFrame,
    devices: DataFrame,
    applications: DataFrame,
    sentiments: DataFrame,
    follow_up_days: int = 7,
) -> DataFrame:
    """Per risk score, count the user-days followed by any feedback and by negative feedback."""
    signals = union_all(
        [
            with_user_id(users).select(*USER_DAY, lit(True).alias("recorded")),
            devices.select(*USER_DAY, risk.device_score()),
            applications.select(*USER_DAY, risk.crash_score()),
            sentiments.select(*USER_DAY, is_negative().alias("negative")),
        ]
    )
    max_signals = [
        F.max(name).alias(name) for name in signals.columns if name not in USER_DAY
    ]
    lookahead = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("record_date"))
        .rangeBetween(1, follow_up_days)
    )
    score = when(col("recorded"), col("device_score") + col("crash_score"))
    answered_count = F.count("outcome")
    negative_count = count_if("outcome")
    return (
        filter_dated_records(signals)
        .groupBy(*USER_DAY)
        .agg(*max_signals)
        .select(
            score.alias("score_risk"),
            F.max("negative").over(lookahead).alias("outcome"),
        )
        .filter(col("score_risk").isNotNull())
        .groupBy("score_risk")
        .agg(
            F.count("*").alias("user_days"),
            answered_count.alias("answered_days"),
            negative_count.alias("negative_days"),
            try_divide(negative_count, answered_count).alias("negative_rate"),
        )
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(18, 0)")


def _has_variance(value: Column) -> Column:
    return F.max(value) - F.min(value) > F.max(F.abs(value)) * _RELATIVE_RANGE_TOLERANCE
