"""Helpers for passing rows to Python workers in size-bounded Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

Item = TypeVar("Item")

BATCH_BYTES = 1 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def document_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def fingerprint(content: Column) -> Column:
    """Hash a string or binary column to a 16-byte join key (truncated SHA-256)."""
    return substring(unhex(sha2(content, 256)), 1, 16)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield each output batch's columns."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in map(list, func(batches)):
            if columns:
                yield pa.record_batch(columns, schema=arrow_schema)
        release_memory()

    return df.mapInArrow(run, schema)


def map_column(
    column: Column, func: Callable[[pa.Array], Iterable], result_type: str
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF, one batch at a time."""
    _limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(batch: pa.Array) -> pa.Array:
        return pa.array(func(batch), arrow_type)

    return arrow_udf(run, result_type)(column)


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def batch_by_weight(
    items: Iterable[Item], limit: int, weight_func: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total weight reaches ``limit``."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_func(item) + 1
        if total_weight >= limit:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def release_memory() -> None:
    """Release freed memory to the OS, since a reused worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as Spark's default suits short rows."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
