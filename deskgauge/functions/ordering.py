"""Struct sort keys for selecting the first row per group with a regular aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct


def sort_key(*sort_specs: str) -> Column:
    """Build a struct whose minimum corresponds to the first row in the given sort order.

    Each spec is a column name for ascending order, or ``-name`` for a numeric column in descending
    order. Nulls sort last in both directions, and strings sort by code point.
    """
    fields = []
    for position, spec in enumerate(sort_specs):
        column = col(spec.removeprefix("-"))
        fields.append(column.isNull().alias(f"missing_{position}"))
        fields.append(
            (-column if spec.startswith("-") else column).alias(f"value_{position}")
        )
    return struct(*fields)
