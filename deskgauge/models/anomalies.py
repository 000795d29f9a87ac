"""Multivariate anomaly scores for daily device metrics."""

import itertools
import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    from_json,
    get,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from deskgauge.feeds import APPLICATION_METRICS, DEVICE_METRICS, USER_DAY
from deskgauge.functions.evaluation import once
from deskgauge.models.training import ModelStore, normalize_metric
from deskgauge.operators.cleaning import filter_dated_records
from deskgauge.operators.joins import lookup
from deskgauge.scratch import materialize

METRICS = (*DEVICE_METRICS, *APPLICATION_METRICS)
# Scores are in standard deviations per metric, so a typical day scores about 1.
ANOMALY_THRESHOLD = 3.0
# Added to each variance to keep the covariance invertible with constant or duplicated metrics.
_RIDGE = 1e-6


class Baseline(NamedTuple):
    """Mean and covariance of ``METRICS`` under normal behaviour."""

    mean: np.ndarray
    covariance: np.ndarray


def device_days(devices: DataFrame, applications: DataFrame) -> DataFrame:
    """Average the normalized metrics of each device and its users' applications per day."""

    def average_by(
        df: DataFrame, keys: list[str], metrics: tuple[str, ...]
    ) -> DataFrame:
        return df.groupBy(*keys).agg(*(avg(metric).alias(metric) for metric in metrics))

    readings = filter_dated_records(devices).select(
        "device_id", *USER_DAY, *map(normalize_metric, DEVICE_METRICS)
    )
    app_usage = applications.select(
        *USER_DAY, *map(normalize_metric, APPLICATION_METRICS)
    )
    joined = lookup(
        readings, average_by(app_usage, USER_DAY, APPLICATION_METRICS), USER_DAY, "left"
    )
    return average_by(joined, ["device_id", "record_date"], METRICS)


def score_device_days(
    devices: DataFrame, applications: DataFrame, store: ModelStore
) -> DataFrame:
    """Score each device-day by its Mahalanobis distance from the baseline.

    This flags unusual combinations, such as high CPU with low memory usage, as well as extreme
    values. The baseline is refitted without the first fit's outliers so that they do not mask each
    other. ``main_metric`` is the largest contributor to the score. Only non-null metrics are
    scored, and a day without any scores 0.
    """
    daily_metrics = materialize(device_days(devices, applications))
    baseline = _fit_baseline(
        _score(daily_metrics, _fit_baseline(daily_metrics)).filter(~col("unusual"))
    )
    scored = _score(daily_metrics, baseline)
    summary = scored.agg(
        count("*").alias("device_days"), count_if("unusual").alias("unusual")
    )
    store.report(
        **summary.first().asDict(),
        **{
            f"normal_{metric}": float(mean)
            for metric, mean in zip(METRICS, baseline.mean)
        },
    )
    return scored.select(
        "device_id",
        col("record_date").alias("date"),
        "anomaly_score",
        "unusual",
        "main_metric",
    )


def _fit_baseline(daily_metrics: DataFrame) -> Baseline:
    pairs = itertools.combinations_with_replacement(METRICS, 2)
    moments = daily_metrics.agg(
        array(*map(avg, METRICS)), array(*itertools.starmap(covar_pop, pairs))
    ).first()
    mean, upper_triangle = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    covariance = np.zeros((len(METRICS), len(METRICS)))
    covariance[np.triu_indices(len(METRICS))] = upper_triangle
    # Nulls are dropped pairwise, so the matrix may need to be made positive definite.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    return Baseline(
        mean, eigenvectors * (np.abs(eigenvalues) + _RIDGE) @ eigenvectors.T
    )


def _score(df: DataFrame, baseline: Baseline) -> DataFrame:
    num_metrics = len(METRICS)
    present_mask = sum(
        col(name).isNotNull().cast("int") * 2**i for i, name in enumerate(METRICS)
    )
    deviations = {
        name: coalesce(col(name) - float(mean), lit(0.0))
        for name, mean in zip(METRICS, baseline.mean)
    }
    precisions = from_json(
        lit(json.dumps(_precision_matrices(baseline))), "array<array<double>>"
    )

    def contribution(i: int) -> Column:
        terms = (
            f"precision[{i * num_metrics + j}] * off.{name}"
            for j, name in enumerate(METRICS)
        )
        return expr(f"off.{METRICS[i]} * ({' + '.join(terms)})")

    contributions = col("contributions")
    squared_score = try_divide(
        sum(contributions[i] for i in range(num_metrics)), bit_count("present")
    )
    max_index = array_position(contributions, array_max(contributions)).cast("int") - 1
    centered = struct(
        *(deviation.alias(name) for name, deviation in deviations.items())
    )
    return (
        df.withColumns(
            {
                "present": present_mask,
                "off": centered,
                "precision": get(precisions, present_mask),
            }
        )
        .withColumn(
            "contributions", once(array(*map(contribution, range(num_metrics))))
        )
        .withColumn("anomaly_score", sqrt(greatest(squared_score, lit(0.0))))
        .withColumns(
            {
                "unusual": col("anomaly_score") > ANOMALY_THRESHOLD,
                "main_metric": when(
                    col("present") > 0, get(lit(list(METRICS)), max_index)
                ),
            }
        )
    )


def _precision_matrices(baseline: Baseline) -> list[list[float]]:
    """Return the zero-padded, flattened inverse covariance for each bitmask of non-null metrics."""
    inverses = np.zeros((2 ** len(METRICS), *baseline.covariance.shape))
    for mask, inverse in enumerate(inverses):
        present_indices = [i for i in range(len(METRICS)) if mask >> i & 1]
        block = np.ix_(present_indices, present_indices)
        inverse[block] = np.linalg.inv(baseline.covariance[block])
    return inverses.reshape(len(inverses), -1).tolist()
