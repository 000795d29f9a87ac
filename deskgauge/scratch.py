"""Scratch storage for intermediate results that must survive executor loss.

All data is written to the shared directory set by ``spark.checkpoint.dir``. The setting is optional
only in local mode, which falls back to a temporary directory that is removed on process exit.
"""

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from deskgauge.session import is_local
from deskgauge.sources import filesystem


@functools.cache
def _temporary_root() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="deskgauge-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{Path(temp_dir.name).as_posix()}"


def scratch_root(spark: SparkSession) -> str:
    """Return the root scratch directory, which is shared by all executors."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    root = configured_dir or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if is_local(spark):
        return _temporary_root()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in scratch storage."""
    return f"{scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output directory: ``output`` if given, otherwise a new scratch path."""
    return output or new_scratch_path(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint, truncating the lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to Parquet so that downstream reads benefit from column pruning."""
    return _round_trip_parquet(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``stage``, but delete the files when the context exits.

    Required for self-joins on a micro-batch: Spark uses a cached batch for only one side of the
    join, and re-executes the stream's stateful operators for each other side.
    """
    path = new_scratch_path(rows.sparkSession, label)
    try:
        yield _round_trip_parquet(rows, path)
    finally:
        filesystem.remove(rows.sparkSession, path)


def _round_trip_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
