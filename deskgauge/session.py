"""Spark session setup, and helpers for sharing one session between concurrent jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a few months of daily partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # One streaming job's queries generate more classes per trigger than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes plans four times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str = "deskgauge", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings, overridden by ``conf``."""
    conf = {**SESSION_SETTINGS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot or must not resize.

    Uses ``spark.sql.shuffle.partitions``, capped at one partition per core in local mode, where
    extra partitions would only add files and state stores.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else configured
    )


@contextmanager
def temporary_settings(
    spark: SparkSession,
    values: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Temporarily apply ``values`` to the session config, plus any ``defaults`` not already set."""
    with _SETTINGS_LOCK:
        requested_conf = {**(defaults or {}), **values}
        original_conf = {key: spark.conf.get(key, None) for key in requested_conf}
        changed_keys = [
            key for key in requested_conf if key in values or original_conf[key] is None
        ]
        for key in changed_keys:
            spark.conf.set(key, requested_conf[key])
        try:
            yield
        finally:
            for key in changed_keys:
                if original_conf[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_conf[key])


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, and return results in input order.

    This keeps executors busy during each action's final tasks and commit. If any action fails,
    its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
