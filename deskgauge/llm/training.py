"""Label preparation, fold assignment and size-limited sampling for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from deskgauge.llm.batches import document_id
from deskgauge.scratch import stage


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a training sample."""

    rows: int
    text_bytes: int


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def binary_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``: 1 if any row is positive. Ignore non-binary labels."""
    return (
        labels_df.select(document_id(), col(label_col).cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def balanced_sample(
    df: DataFrame, key: str, weight: Column, budget: float
) -> DataFrame:
    """Sample rows with a total weight of about ``budget``, split equally across ``label`` values.

    A class below its quota is kept in full. Sampling hashes ``key``, so it does not depend on
    partitioning.
    """
    totals_df = stage(
        df.groupBy("label").agg(F.sum(weight).alias("total")), "label-totals"
    )
    quota = budget / max(totals_df.count(), 1)
    return (
        df.join(totals_df, "label")
        .filter(uniform(key) * col("total") <= quota)
        .drop("total")
    )


def collect_text_sample(
    examples_df: DataFrame, limits: SampleLimits
) -> tuple[list[str], list]:
    """Collect distinct ``(text, label)`` examples within ``limits``, without truncating texts."""
    size = octet_length("text")
    budget_fraction = greatest(size / limits.text_bytes, lit(1 / limits.rows))
    sort_keys = [F.hash("text"), "text", "label"]
    window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sample = (
        balanced_sample(
            examples_df.filter(size <= limits.text_bytes), "text", budget_fraction, 1.0
        )
        .distinct()
        .orderBy(*sort_keys)
        .limit(limits.rows)
        .withColumn("bytes_so_far", F.sum(size).over(window))
        .filter(col("bytes_so_far") <= limits.text_bytes)
        .toArrow()
    )
    return sample["text"].to_pylist(), sample["label"].to_pylist()
