"""Query entry points that train and apply each model on a data directory.

Predictive models train on data up to two weeks before ``as_of`` and are evaluated on those two
held-out weeks. Models and reports are written to ``output``, or to scratch storage if it is unset.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from deskgauge.feeds import APPLICATIONS, DEVICES, FEEDS, SENTIMENTS
from deskgauge.models import (
    anomalies,
    comments,
    crash_forecast,
    dissatisfaction,
    overload,
    segments,
)
from deskgauge.models.training import ModelStore
from deskgauge.scratch import resolve_output_folder
from deskgauge.sources.dataset import REPORT_DATE, read_clean

HORIZON_DAYS = 14


def dissatisfaction_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Predict dissatisfaction probability per user and recent day, including non-respondents."""
    features = dissatisfaction.user_day_features(*read_clean(spark, data_dir, *FEEDS))
    store = _store(spark, output, "dissatisfaction_model")
    return dissatisfaction.predict_dissatisfaction(
        features, store, _split_date(as_of), HORIZON_DAYS
    )


def device_overload_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Predict each device's probability of being overloaded within two weeks."""
    (devices,) = read_clean(spark, data_dir, DEVICES)
    store = _store(spark, output, "device_overload_model")
    return overload.predict_overload(devices, store, _split_date(as_of), HORIZON_DAYS)


def app_crash_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Forecast each application's crash rate over two weeks and flag unstable applications."""
    (applications,) = read_clean(spark, data_dir, APPLICATIONS)
    store = _store(spark, output, "app_crash_forecast")
    return crash_forecast.forecast_crash_rates(
        applications, store, _split_date(as_of), HORIZON_DAYS
    )


def comment_score_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Predict the probability that a recent or unscored response is negative from its text."""
    store = _store(spark, output, "comment_score_model")
    return comments.score_comments(
        *read_clean(spark, data_dir, SENTIMENTS), store, _split_date(as_of)
    )


def comment_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the recurring topics of negative comments by week."""
    store = _store(spark, output, "comment_topics")
    return comments.weekly_topics(*read_clean(spark, data_dir, SENTIMENTS), store)


def device_usage_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each device's mean usage and assign it to one of five usage segments."""
    store = _store(spark, output, "device_usage_segments")
    return segments.segment_devices(*read_clean(spark, data_dir, DEVICES), store)


def device_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily anomaly scores from the metrics of each device and its users' applications."""
    store = _store(spark, output, "device_anomaly_scores")
    return anomalies.score_device_days(
        *read_clean(spark, data_dir, DEVICES, APPLICATIONS), store
    )


def _split_date(as_of: date) -> date:
    return as_of - timedelta(days=HORIZON_DAYS)


def _store(spark: SparkSession, output: str | None, name: str) -> ModelStore:
    return ModelStore(spark, resolve_output_folder(spark, output), name)
