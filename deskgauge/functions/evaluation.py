"""Control over where the optimizer evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, however many downstream filters use it.

    Predicate pushdown inlines a derived column's expression at each reference in a filter.
    Wrapping the expression in a generator prevents this, as the filter cannot be pushed below it.
    """
    return explode(array(expr))
