"""Tests that compare the generic operators with brute-force results on skewed inputs."""

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, desc, spark_partition_id, when

from deskgauge.operators.components import connected_components
from deskgauge.operators.joins import as_of_join, lookup, spread_join
from deskgauge.operators.ranking import exact_quantiles, add_row_numbers
from deskgauge.operators.reshape import repeat_rows
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    override_spark_conf,
    collect_rows,
)

# AQE would otherwise coalesce tiny inputs into one partition and hide cross-partition bugs.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_spread_join_matches_inner_join_and_distributes_hot_key(spark):
    left = [("hot", n) for n in range(60)] + [
        ("cold", 1),
        ("cold", 1),
        ("left", 2),
        (None, 3),
    ]
    right = [("hot", n) for n in range(45)] + [("cold", None), ("right", 2), (None, 3)]
    joined_df = spread_join(
        spark.createDataFrame(left, "key string, a int"),
        spark.createDataFrame(right, "key string, b int"),
        ["key"],
        rows_per_slice=5,
    )
    assert_same_rows(
        joined_df,
        [(k, a, b) for k, a in left for other, b in right if k and k == other],
    )
    assert get_largest_partition_fraction(joined_df) < 0.3


def test_aqe_splits_hot_key_in_lookup_join(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    skewed_df = spark.range(40_000, numPartitions=8).withColumn("key", key)
    low_skew_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with override_spark_conf(spark, low_skew_threshold_conf):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"], "left")
        assert len(joined_df.collect()) == 40_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = {"many": 1003, "one": 1, None: 10}
    df = spark.createDataFrame(list(counts.items()), "name string, copies bigint")
    repeated_df = repeat_rows(df, "copies", chunk_size=10)
    assert Counter(name for (name,) in collect_rows(repeated_df)) == counts
    assert get_largest_partition_fraction(repeated_df) < 0.3


def test_as_of_join_uses_latest_snapshot_even_if_value_is_null(spark):
    snapshots = [("a", 2, "first"), ("a", 4, None), ("a", 6, "last"), ("b", 1, "other")]
    rows = [("a", 1), ("a", 2), ("a", 3), ("a", 5), ("a", 9), ("c", 9)]
    joined_df = as_of_join(
        spark.createDataFrame(rows, "key string, day int"),
        spark.createDataFrame(snapshots, "key string, day int, value string"),
        "key",
        "day",
    )
    expected_values = [None, "first", "first", None, "last", None]
    assert_same_rows(
        joined_df, [(*row, value) for row, value in zip(rows, expected_values)]
    )


def test_rows_are_numbered_across_partitions(spark):
    groups = {"large": range(300), None: range(40), "single": range(1)}
    df = spark.createDataFrame(
        [(name, value) for name, values in groups.items() for value in values],
        "name string, value int",
    )
    with override_spark_conf(spark, NO_COALESCE_CONF):
        numbered_df = add_row_numbers(df, "place", [desc("value")], group_by=["name"])
    assert_same_rows(
        numbered_df,
        [
            (name, value, len(values) - value)
            for name, values in groups.items()
            for value in values
        ],
    )


def test_quantiles_are_exact_across_partitions(spark):
    rng = random.Random(5)
    groups = {
        "distinct": [rng.random() for _ in range(500)],
        None: [float(rng.randrange(4)) for _ in range(202)],
        "pair": [1.0, 2.0],
        "single": [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    fractions = {"least": 0.0, "lower": 0.25, "median": 0.5, "greatest": 1.0}
    with override_spark_conf(spark, NO_COALESCE_CONF):
        quantiles_df = exact_quantiles(
            spark.createDataFrame(rows, "name string, value double"),
            ["name"],
            "value",
            fractions,
        )
    assert_same_rows(
        quantiles_df,
        [
            (name, len(values), *np.quantile(values, list(fractions.values())).tolist())
            for name, values in groups.items()
        ],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        *((rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)),
        (900, 900),
    ]
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")),
        [(node, root) for node, root in roots.items() if node != root],
    )
