"""Exact ranks and quantiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from deskgauge.scratch import materialize


def add_cumulative_weight(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add each group's exclusive running total (``weight_before``) and total (``group_weight``).

    Rows are range-partitioned and summed within each partition. Only the subtotals, at most one
    row per group and partition, are accumulated across partitions.
    """
    # Range boundaries are sampled, so materialize the result before reading it twice. The struct
    # makes the group key null-safe and provides a key even when group_by is empty.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {
                "_group": struct(lit(0), *group_by),
                "_range": spark_partition_id(),
                "_weight": weight,
            }
        )
    )

    def sum_preceding(
        partition_cols: list[str], order_cols: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        running_total = F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - col("_weight")

    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_group",
            "_range",
            sum_preceding(["_group"], ["_range"]).alias("_offset"),
            F.sum("_weight").over(Window.partitionBy("_group")).alias("group_weight"),
        )
    )
    weight_before = col("_offset") + sum_preceding(["_group", "_range"], order_by)
    return partitioned.join(offsets, ["_group", "_range"]).select(
        *df.columns, weight_before.alias("weight_before"), "group_weight"
    )


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group as ``output_col``."""
    cumulative = add_cumulative_weight(df, group_by, order_by, lit(1))
    return cumulative.select(*df.columns, (col("weight_before") + 1).alias(output_col))


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the ``count`` and named quantiles of the non-null values in each group.

    With ``n`` sorted values indexed from 0, quantile ``p`` lies at position ``p * (n - 1)`` and
    is interpolated linearly. Duplicate values are pre-aggregated into counts before the shuffle.
    """
    histogram = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    cumulative = add_cumulative_weight(
        histogram, group_by, [col(value_col)], col("count")
    )
    start = col("weight_before")

    def value_at(index: Column) -> Column:
        return F.max(
            when(index.between(start, start + col("count") - 1), col(value_col))
        )

    def quantile(fraction: float) -> Column:
        position = (col("group_weight") - 1) * fraction
        lower = value_at(floor(position)).cast("double")
        upper = value_at(ceil(position)).cast("double")
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative.groupBy(*group_by).agg(
        F.sum("count").alias("count"),
        *(quantile(fraction).alias(name) for name, fraction in quantiles.items()),
    )
