"""Device overload prediction."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    lit,
    stddev_pop,
    when,
)

from deskgauge.functions.rules import is_overloaded
from deskgauge.models import training
from deskgauge.operators.cleaning import filter_dated_records
from deskgauge.scratch import materialize

_NON_FEATURE_COLUMNS = ("device_id", "history_days", "outcome")


def predict_overload(
    devices: DataFrame, store: training.ModelStore, split_date: date, horizon_days: int
) -> DataFrame:
    """Predict the overload probability over the horizon for devices seen before ``split_date``.

    The model is trained with a cutoff one horizon earlier, for which the labels are already known.
    """
    daily_load = materialize(
        filter_dated_records(devices)
        .groupBy("device_id", "record_date")
        .agg(
            F.max(training.normalize_metric("cpu_usage")).alias("cpu"),
            F.max(training.normalize_metric("ram_usage")).alias("ram"),
            bool_or(is_overloaded()).alias("overloaded"),
        )
    )
    train_df = materialize(
        _build_load_features(
            daily_load, split_date - timedelta(days=horizon_days), horizon_days
        )
    )
    feature_cols = [
        name for name in train_df.columns if name not in _NON_FEATURE_COLUMNS
    ]
    encoder = VectorAssembler(inputCols=feature_cols, outputCol="features")
    store.save(training.fit_classifier(train_df, encoder, penalty=0.0005))

    predictions = materialize(
        training.predict(
            store.load(), _build_load_features(daily_load, split_date, horizon_days)
        )
    )
    store.report(**training.evaluate_classifier(predictions))
    return predictions.select("device_id", "history_days", "probability")


def _build_load_features(
    daily_load: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build per-device load features from the data before ``cutoff``.

    The ``outcome`` label is null if the device did not report during the horizon.
    """
    day_offset = datediff("record_date", lit(cutoff))
    is_past = day_offset < 0
    is_recent = day_offset.between(-horizon_days, -1)
    overloaded = col("overloaded").cast("int")
    features: dict[str, Column] = {
        "overloaded_share": avg(when(is_past, overloaded)),
        "recently_overloaded_share": avg(when(is_recent, overloaded)),
        "reporting_share": count_if(is_recent) / horizon_days,
    }
    for metric in ("cpu", "ram"):
        past_load = when(is_past, col(metric))
        features |= {
            f"mean_{metric}": avg(past_load),
            f"peak_{metric}": F.max(past_load),
            f"spread_{metric}": stddev_pop(past_load),
            f"recent_{metric}": coalesce(
                avg(when(is_recent, past_load)), avg(past_load)
            ),
        }
    in_horizon = day_offset.between(0, horizon_days - 1)
    return (
        daily_load.groupBy("device_id")
        .agg(
            count_if(is_past).alias("history_days"),
            bool_or(when(in_horizon, col("overloaded"))).alias("outcome"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter(col("history_days") > 0)
        .fillna(0.0, list(features))
    )
