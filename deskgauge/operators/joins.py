"""Skew-resistant joins and an as-of join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    last,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from deskgauge.operators.reshape import union_all
from deskgauge.scratch import stage
from deskgauge.session import get_shuffle_partitions

ROWS_PER_SALT_BUCKET = 500


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe key equality.

    Adaptive query execution (AQE) can split a hot key across tasks only if both sides of the join
    come directly from a shuffle, which an aggregate on the same key does not. Packing the join
    keys into a struct forces a separate shuffle of the lookup table. If the table turns out to be
    small, it is broadcast instead.
    """
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    key_struct = struct(*join_keys).alias("_key")
    return (
        df.select("*", key_struct)
        .join(lookup_df.select(key_struct, *value_cols), "_key", how)
        .drop("_key")
    )


def spread_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread their output across tasks.

    AQE detects skew by input size, so it misses keys whose output explodes. Both sides of such a
    key are split into salt buckets, and each pair of buckets becomes its own join key. The salt is
    a row hash, so aggregate duplicate rows into counts beforehand. Both inputs are read twice and
    should be cheap to read or materialized.
    """
    join_keys = list(join_keys)
    # Staging gives the hot-key table a known size, so Spark broadcasts it only if it is small.
    hot_keys = stage(_find_hot_keys(left, right, join_keys, rows_per_slice), "hot-keys")
    if hot_keys.isEmpty():
        return left.join(right, join_keys)

    salted_keys = [*join_keys, "_left", "_right"]
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.join(hot_keys, join_keys, "left")
            .fillna(1, ["_left_slices", "_right_slices"])
            .select(
                *df.columns,
                pmod(xxhash64(*df.columns), f"{side}_slices").alias(side),
                explode(sequence(lit(0), col(f"{other_side}_slices") - 1)).alias(
                    other_side
                ),
            )
            .repartition(num_partitions, *salted_keys)
        )

    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), salted_keys
    )
    return joined.drop("_left", "_right")


def _find_hot_keys(
    left: DataFrame, right: DataFrame, join_keys: list[str], rows_per_slice: int
) -> DataFrame:
    def count_buckets(is_side: Column) -> Column:
        return ceil(count_if(is_side) / rows_per_slice)

    is_left = col("_is_left")
    num_bucket_pairs = col("_left_slices") * col("_right_slices")
    return (
        left.select(*join_keys, lit(True).alias("_is_left"))
        .union(right.select(*join_keys, lit(False)))
        .groupBy(*join_keys)
        .agg(
            count_buckets(is_left).alias("_left_slices"),
            count_buckets(~is_left).alias("_right_slices"),
        )
        .filter(num_bucket_pairs > 1)
    )


def as_of_join(
    df: DataFrame, snapshots: DataFrame, join_key: str, date_col: str
) -> DataFrame:
    """Join each row to its key's latest snapshot on or before its date, with nulls if none exists.

    Both sides are unioned and forward-filled in one sorted pass, so each row matches at most one
    snapshot. Reduce both inputs to one row per key and date first, so that a key has at most two
    rows per calendar day.
    """
    value_cols = [
        name for name in snapshots.columns if name not in (join_key, date_col)
    ]
    timeline = union_all(
        [
            df.withColumn("_is_row", lit(True)),
            snapshots.select(
                join_key,
                date_col,
                struct(*value_cols).alias("_state"),
                lit(False).alias("_is_row"),
            ),
        ]
    )
    fill_window = (
        Window.partitionBy(join_key)
        .orderBy(date_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_state", last("_state", ignorenulls=True).over(fill_window)
        )
        .filter("_is_row")
        .select(*df.columns, "_state.*")
    )
