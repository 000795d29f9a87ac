"""Connected components of an arbitrary graph.

Edges are contracted by alternating "large-star" and "small-star" steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). The number of iterations grows with the
logarithm of a component's size rather than with its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from deskgauge.operators.joins import lookup
from deskgauge.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component.

    ``edges`` must have two non-null columns of the same type. The result has a ``node`` and its
    ``root`` for every node that is not a root itself.
    """
    src, dst = edges.columns
    current_edges = materialize(
        edges.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        lookup(edges, _min_neighbours(edges), ["high"])
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    return (
        endpoints.groupBy("node")
        .agg(F.max("is_high").alias("is_high"), count("*").alias("degree"))
        .filter((col("is_high") == 1) & (col("degree") > 1))
        .isEmpty()
    )
