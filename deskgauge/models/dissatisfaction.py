"""Daily dissatisfaction prediction for users, including those without a survey response."""

from datetime import date, timedelta

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, last, struct, unix_date, when

from deskgauge.feeds import APPLICATION_METRICS, DEVICE_METRICS, USER_DAY
from deskgauge.functions import rules
from deskgauge.models import training
from deskgauge.operators.cleaning import with_user_id, filter_dated_records
from deskgauge.operators.reshape import union_all
from deskgauge.scratch import materialize

BASELINE_DAYS = 28

_SIGNALS = (*DEVICE_METRICS, "overloaded", *APPLICATION_METRICS, "crashing")
_CATEGORICAL_FEATURES = ("has_device", "model", "department")
_FEATURES = [*_SIGNALS, *(f"usual_{name}" for name in _SIGNALS), *_CATEGORICAL_FEATURES]


def user_day_features(
    users: DataFrame, devices: DataFrame, applications: DataFrame, sentiments: DataFrame
) -> DataFrame:
    """Build same-day and rolling-average features for each user and day.

    Responses supply only the ``outcome`` label: whether any score was negative, or null if there
    was no score.
    """
    signals = union_all(
        [
            devices.select(
                *USER_DAY,
                *map(training.normalize_metric, DEVICE_METRICS),
                rules.is_overloaded().cast("int").alias("overloaded"),
                struct("cpu_usage", "model").alias("device"),
            ),
            applications.select(
                *USER_DAY,
                *map(training.normalize_metric, APPLICATION_METRICS),
                rules.is_crashing().cast("int").alias("crashing"),
            ),
            with_user_id(users).select(
                *USER_DAY, struct("msg_offset", "department").alias("position")
            ),
            sentiments.select(*USER_DAY, rules.is_negative().alias("outcome")),
        ]
    )
    user_days = (
        filter_dated_records(signals)
        .groupBy(*USER_DAY)
        .agg(
            *(avg(name).alias(name) for name in _SIGNALS),
            F.max("device")["model"].alias("model"),
            F.max("position")["department"].alias("department"),
            F.max("outcome").alias("outcome"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy(unix_date("record_date"))
    rolling_window = user_window.rangeBetween(1 - BASELINE_DAYS, 0)
    rolling_means = {
        f"usual_{name}": avg(name).over(rolling_window) for name in _SIGNALS
    }
    return (
        user_days.withColumns(
            {**rolling_means, "department": last("department", True).over(user_window)}
        )
        .withColumn("has_device", col("overloaded").isNotNull())
        .withColumns({name: coalesce(name, f"usual_{name}") for name in _SIGNALS})
        .fillna(0.0)
    )


def predict_dissatisfaction(
    features: DataFrame, store: training.ModelStore, split_date: date, horizon_days: int
) -> DataFrame:
    """Train on labelled days before ``split_date`` and score horizon days with a device reading."""
    day = col("record_date")
    should_score = (day < split_date + timedelta(days=horizon_days)) & col("has_device")
    is_needed = when(day < split_date, col("outcome").isNotNull()).otherwise(
        should_score
    )
    features = materialize(features.filter(is_needed))
    encoder = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=2**12
    )
    store.save(
        training.fit_classifier(
            features.filter(day < split_date), encoder, penalty=0.0002
        )
    )

    predictions = training.predict(store.load(), features.filter(day >= split_date))
    store.report(**training.evaluate_classifier(predictions))
    return predictions.select("user_id", day.alias("date"), "probability")
