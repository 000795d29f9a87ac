"""Shared utilities for model training, persistence, scoring and evaluation on held-out data."""

import logging
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, floor, lit, when

from deskgauge.sources.tables import Table

log = logging.getLogger(__name__)

SEED = 17
_ROC_BINS = 1_000
_ROWS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 4


@dataclass(frozen=True)
class ModelStore:
    """Storage for one model and its evaluation metrics, in the folder ``name`` under ``output``."""

    spark: SparkSession
    output: str
    name: str

    def save(self, model: PipelineModel) -> None:
        """Save the model, overwriting the previous one."""
        folder = self._part("model")
        folder.claim()
        model.write().overwrite().save(folder.path)

    def load(self) -> PipelineModel:
        """Load the saved model."""
        return PipelineModel.load(self._part("model").path)

    def report(self, **metrics: float | None) -> None:
        """Log evaluation metrics and save them alongside the model."""
        log.info("Quality of %s: %s", self.name, metrics)
        columns = [
            lit(value).cast("double").alias(name) for name, value in metrics.items()
        ]
        metrics_df = self.spark.range(1, numPartitions=1).select(*columns)
        self._part("quality").replace(
            metrics_df.unpivot([], list(metrics), "figure", "value")
        )

    def quality(self) -> dict[str, float | None]:
        """Return the most recently reported evaluation metrics."""
        return dict(self._part("quality").read("figure string, value double").collect())

    def _part(self, name: str) -> Table:
        return Table(self.spark, f"{self.output}/{self.name}", name)


def fit_classifier(
    train_df: DataFrame, encoder: Transformer, penalty: float
) -> PipelineModel:
    """Fit a logistic regression to the rows that have a boolean ``outcome``.

    ``encoder`` must produce ``features`` between 0 and 1. Unless both classes are present, returns
    a constant model that predicts the positive rate, or 0.5 if there are no labelled rows.
    """
    labelled = train_df.withColumn("label", col("outcome").cast("double")).dropna(
        subset="label"
    )
    positive_rate = labelled.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return _constant_model(
            f"DOUBLE({0.5 if positive_rate is None else positive_rate}) AS probability"
        )
    regression = LogisticRegression(
        regParam=penalty,
        standardization=False,
        maxIter=25,
        tol=1e-4,
        probabilityCol="chances",
    )
    return Pipeline(stages=[encoder, regression]).fit(labelled)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` using a model from ``fit_classifier``."""
    scored = model.transform(df)
    if "chances" in scored.columns:
        scored = scored.withColumn("probability", vector_to_array(col("chances"))[1])
    return scored.select(*df.columns, "probability")


def evaluate_classifier(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and Brier score over the rows with a non-null ``outcome``.

    The ROC curve is built from a fixed-size histogram to avoid sorting the predictions.
    """
    outcome = col("outcome")
    probability = col("probability")
    squared_error = (probability - outcome.cast("int")) ** 2
    bins = (
        predictions.filter(outcome.isNotNull())
        .groupBy(floor(probability * _ROC_BINS))
        .agg(count_if(outcome), count_if(~outcome), F.sum(squared_error))
        .collect()
    )
    positives = negatives = concordant_pairs = total_squared_error = 0
    for _, bin_positives, bin_negatives, bin_error in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        total_squared_error += bin_error
    row_count = positives + negatives
    return {
        "held_out_rows": row_count,
        "roc_area": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "brier_score": total_squared_error / row_count if row_count else None,
    }


def fit_clusters(
    df: DataFrame, key: str, encoders: list[Transformer], kmeans: KMeans
) -> PipelineModel:
    """Fit k-means deterministically to the ``features`` produced by ``encoders``.

    ``df`` should be materialized. Initialization samples per partition, so rows are repartitioned
    and sorted by their unique ``key`` to make the fit independent of input order and Spark cluster
    size.
    """
    row_count = df.count()
    if row_count == 0:
        return _constant_model(f"0 AS {kmeans.getPredictionCol()}")
    num_partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    partitioned = df.repartition(num_partitions, key).sortWithinPartitions(key)
    # The default solver fails when there are fewer distinct points than clusters.
    return Pipeline(stages=[*encoders, kmeans.setSeed(SEED).setSolver("row")]).fit(
        partitioned
    )


def _constant_model(select_expr: str) -> PipelineModel:
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {select_expr} FROM __THIS__")]
    )


def clip_metric(metric: Column | str, upper_bound: float) -> Column:
    """Clip a metric between 0 and ``upper_bound`` so that outliers cannot distort a model."""
    value = col(metric) if isinstance(metric, str) else metric
    return when(value < 0, 0.0).when(value > upper_bound, upper_bound).otherwise(value)


def normalize_metric(metric: str) -> Column:
    """Clip a device or application metric to its valid range and scale it to [0, 1]."""
    upper_bound = 1 if metric == "crash_rate" else 100
    return (clip_metric(metric, upper_bound) / upper_bound).alias(metric)
