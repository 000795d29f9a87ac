"""Deduplication operators that select one row per key.

These use aggregates rather than ranking windows to benefit from partial aggregation: even a
heavily skewed key sends only one row per task through the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from deskgauge.functions.ordering import sort_key


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key."""
    return _select_per_key(
        df, key_cols, max_by(_non_key_struct(df, key_cols), struct(*order_by))
    )


def best_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the ``sort_key`` terms in ``order_by``."""
    return _select_per_key(
        df, key_cols, min_by(_non_key_struct(df, key_cols), sort_key(*order_by))
    )


def _non_key_struct(df: DataFrame, key_cols: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in key_cols))


def _select_per_key(
    df: DataFrame, key_cols: Sequence[str], agg_expr: Column
) -> DataFrame:
    selected_df = df.groupBy(*key_cols).agg(agg_expr.alias("chosen"))
    return selected_df.select(
        *(name if name in key_cols else f"chosen.{name}" for name in df.columns)
    )
