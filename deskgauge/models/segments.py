"""Device usage segmentation for hardware sizing."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from deskgauge.models.training import ModelStore, fit_clusters
from deskgauge.scratch import materialize

_USAGE_FEATURES = {
    "avg_cpu": "cpu_usage",
    "avg_ram": "ram_usage",
    "avg_disk": "disk_usage",
}
# K-means converges when no centroid moves by more than this many percentage points.
_CONVERGENCE_TOLERANCE = 0.1


def mean_usage(devices: DataFrame) -> DataFrame:
    """Return the mean CPU, memory and disk usage of each device that has all three."""
    means = [avg(metric).alias(feature) for feature, metric in _USAGE_FEATURES.items()]
    return devices.groupBy("device_id").agg(*means).dropna()


def segment_devices(
    devices: DataFrame, store: ModelStore, num_segments: int = 5
) -> DataFrame:
    """Fit and save a k-means model of usage, and assign each device to its nearest cluster."""
    usage = materialize(mean_usage(devices))
    # Floating-point means vary with summation order. Round them to keep initialization stable.
    rounded_usage = usage.withColumns(
        {feature: F.round(feature, 6) for feature in _USAGE_FEATURES}
    )
    assembler = VectorAssembler(inputCols=list(_USAGE_FEATURES), outputCol="features")
    kmeans = KMeans(
        k=num_segments, maxIter=100, tol=_CONVERGENCE_TOLERANCE, predictionCol="segment"
    )
    model = fit_clusters(rounded_usage, "device_id", [assembler], kmeans)
    store.save(model)
    return assign_segments(usage, model)


def assign_segments(usage: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the nearest cluster as ``segment`` to ``mean_usage`` rows, e.g. for new devices."""
    return model.transform(usage).select(*usage.columns, "segment")
