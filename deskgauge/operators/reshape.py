"""Helpers to union DataFrames and replicate rows by a count column."""

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence

from deskgauge.session import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames
    )


def union_with_label(label_col: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in frames.items()
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row by the positive count in ``count_col``, then drop that column.

    Each count is split into chunks that are repartitioned before being exploded, so a row with
    billions of copies is not expanded by a single task.
    """
    output_cols = [name for name in df.columns if name != count_col]
    chunk_starts = sequence(lit(0).cast("bigint"), col(count_col) - 1, lit(chunk_size))
    chunk_length = least(col(count_col) - col("_start"), lit(chunk_size)).cast("int")
    return (
        df.withColumn("_start", explode(chunk_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), *output_cols, "_start")
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_length)))
        .select(*output_cols)
    )
