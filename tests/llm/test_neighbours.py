"""Test nearest-neighbour search against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pytest

from deskgauge.llm import neighbours, queries
from deskgauge.llm.centroid_graph import build_graph
from tests.llm.corpus import load_shared_rows, table
from tests.support import assert_same_rows, get_data_dir, override_spark_conf

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], float)).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        for rank, i in enumerate(top_k, 1):
            yield query_id, rank, int(ids[i]), float(scores[i])


def assert_recall(result, vectors, query_ids, k):
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(vectors, query_ids, k)
    }
    assert len(result) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in result}) >= 0.9 * len(
        expected
    )
    for row in result:
        exact_score = np.dot(
            *(np.array(vectors[vec_id], float) for vec_id in (row.query_id, row.vec_id))
        )
        assert row.score == pytest.approx(exact_score, rel=1e-12)


def test_recall_on_skewed_clusters_with_varying_norms(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 50)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 12))[rng.integers(40, size=3000)]
    points = (points + rng.normal(0, 0.3, points.shape)) * rng.uniform(
        0.5, 2, (3000, 1)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    query_df = vectors_df.filter("vec_id % 10 = 0")

    index = neighbours.build_index(vectors_df)
    assignments = [row.lists for row in index.vectors.collect()]
    assert len(assignments) == 3000 and {1, 2} <= set(map(len, assignments)) <= {
        1,
        2,
        3,
        4,
    }
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        result = neighbours.search(
            index,
            query_df,
            10,
            neighbours.tune_distance_ratio(index, query_df, 10, 0.97),
        )
        assert_recall(result.collect(), vectors, range(0, 3000, 10), 10)


def test_inverted_lists_are_balanced_and_graph_finds_centroids_without_full_scan():
    points = np.random.default_rng(2).normal(size=(20_000, 6)).astype(np.float32)
    graph = build_graph(points, 500)
    nearest_centroids = (
        (graph.centroids**2).sum(axis=1) - 2 * points @ graph.centroids.T
    ).argmin(axis=1)
    assert max(Counter(nearest_centroids).values()) < 2.5 * 40
    graph_distances = np.vstack(list(graph.distances(points[:500], 1.0)))
    assert np.mean(graph_distances.argmin(axis=1) == nearest_centroids[:500]) > 0.98
    assert np.isfinite(graph_distances).mean() < 0.5


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    vectors = {vec_id: [float(vec_id % 7 - 3), 1.0] for vec_id in range(40)} | {
        40: [2.0, 0.0]
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [*(vectors | {40: [2.0]}).items(), *enumerate(invalid, 50)]
    rows += [(None, [9.0, 9.0]), (1, vectors[1])]
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    result = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df, 99, ratio=1.0
    )
    assert_same_rows(result, brute_force_neighbours(vectors, vectors, 99))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    assert neighbours.find_nearest_neighbours(vectors_df, vectors_df, 5).count() == 0


def test_embedding_neighbours_query_meets_recall_target(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in load_shared_rows("embeddings", "sf0.1")
    }
    result = queries.embedding_neighbours(spark, get_data_dir("sf0.1")).collect()
    assert_recall(
        result, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
