"""Crash rate forecasting per application."""

import itertools
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, datediff, lit, median, when

from deskgauge.functions.rules import CRASH_RATE_LIMIT
from deskgauge.models.training import ModelStore, clip_metric
from deskgauge.scratch import materialize


class Blend(NamedTuple):
    """A weighted average of the median, recent and mean rates, shrunk towards the overall rate.

    The daily median is robust to transient incidents, while the recent mean tracks lasting change.
    The remaining weight goes to the historical mean. ``prior_rows`` weights the overall rate.
    """

    median_weight: float
    recent_weight: float
    prior_rows: float

    def forecast(self, overall_rate: float) -> Column:
        """Build the forecast expression from the history feature columns."""
        blended_rate = (
            self.median_weight * col("median")
            + self.recent_weight * col("recent")
            + (1 - self.median_weight - self.recent_weight) * col("mean")
        )
        row_count = col("history_rows")
        return clip_metric(
            (row_count * blended_rate + self.prior_rows * overall_rate)
            / (row_count + self.prior_rows),
            1,
        )


# Candidate blends. The first is the default when the history is too short to compare them.
BLENDS = [
    Blend(*weights, prior_rows)
    for weights, prior_rows in itertools.product(
        [(0.5, 0.0), (1.0, 0.0), (0.0, 0.0), (0.75, 0.25), (0.25, 0.75)], [0.0, 0.5]
    )
]


def forecast_crash_rates(
    applications: DataFrame, store: ModelStore, split_date: date, horizon_days: int
) -> DataFrame:
    """Forecast crash rates from the data before ``split_date``.

    Uses the blend with the lowest error in a backtest one horizon earlier.
    """
    daily_rates = materialize(
        applications.dropna(subset=["record_date", "crash_rate"])
        .groupBy("id", "record_date")
        .agg(count("*").alias("rows"), avg(clip_metric("crash_rate", 1)).alias("rate"))
    )
    backtest_date = split_date - timedelta(days=horizon_days)
    backtest, backtest_overall_rate = _build_history_features(
        daily_rates, backtest_date, horizon_days
    )
    errors = backtest.agg(
        *(
            _mean_absolute_error(blend.forecast(backtest_overall_rate))
            for blend in BLENDS
        )
    ).first()
    scores = [round(error or 0, 9) for error in errors]
    best_blend = BLENDS[scores.index(min(scores))]

    features, overall_rate = _build_history_features(
        daily_rates, split_date, horizon_days
    )
    forecast = best_blend.forecast(overall_rate)
    metrics = features.agg(
        count("actual").alias("held_out_applications"),
        _mean_absolute_error(forecast).alias("mean_absolute_error"),
        _mean_absolute_error(lit(overall_rate)).alias("error_of_overall_rate"),
    ).first()
    store.report(**metrics.asDict(), **best_blend._asdict())
    is_unstable = (forecast > CRASH_RATE_LIMIT).alias("unstable")
    return features.select(
        "id", "history_rows", forecast.alias("forecast_crash_rate"), is_unstable
    )


def _build_history_features(
    daily_rates: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, float]:
    """Return per-application rate features and the overall rate, both from before ``cutoff``.

    The ``actual`` column holds the observed rate over the horizon starting at ``cutoff``.
    """
    day_offset = datediff("record_date", lit(cutoff))
    is_past = day_offset < 0

    def mean_rate(in_period: Column) -> Column:
        row_count = when(in_period, col("rows"))
        return F.sum(row_count * col("rate")) / F.sum(row_count)

    features = daily_rates.groupBy("id").agg(
        F.sum(when(is_past, col("rows"))).alias("history_rows"),
        mean_rate(is_past).alias("mean"),
        median(when(is_past, col("rate"))).alias("median"),
        coalesce(
            mean_rate(day_offset.between(-horizon_days, -1)), mean_rate(is_past)
        ).alias("recent"),
        mean_rate(day_offset.between(0, horizon_days - 1)).alias("actual"),
    )
    return (
        features.filter(col("history_rows") > 0),
        daily_rates.agg(mean_rate(is_past)).first()[0] or 0.0,
    )


def _mean_absolute_error(forecast: Column) -> Column:
    return avg(F.abs(forecast - col("actual")))
