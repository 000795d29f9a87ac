"""Approximate nearest neighbour search by inner product, using balanced posting lists.

The index follows Chen et al., "SPANN" (2021). Vectors are assigned to the posting lists of balanced
centroids, and boundary vectors are replicated. A query finds centroids through an in-memory graph
and probes the lists whose centroids are within a ratio of the nearest centroid's distance. The
ratio is tuned against brute force on sampled queries, so recall holds across data distributions.

Inner product search is reduced to distance search by adding a coordinate that equalises all norms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    col,
    dense_rank,
    exists,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from deskgauge.llm.batches import map_batches, map_column
from deskgauge.llm.centroid_graph import CentroidGraph, build_graph
from deskgauge.llm.training import uniform
from deskgauge.scratch import stage

MAX_LISTS = 16_384
SAMPLE_ROWS = 200_000
SAMPLE_ROWS_PER_LIST = 100
TUNING_QUERIES = 200
MIN_LISTS_SCANNED = 4
# Approximate number of vectors and of queries per tile, regardless of list size or query skew.
TILE_ROWS = 1_024

_SEARCH_RESULT_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_FULL_SCAN_RATIO = 1e30


@dataclass(frozen=True)
class VectorSpace:
    """The zero-padded dimension (``width``) and maximum norm (``radius``) of the vectors."""

    width: int
    radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to a double-precision matrix with one row per vector."""
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(lengths), lengths.max(initial=self.width)))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return matrix[:, : self.width]

    def stored_points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Map indexed vectors onto the unit sphere."""
        scaled = self.matrix(vectors) / self.radius
        extra_coordinate = np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))
        return np.column_stack([scaled, extra_coordinate]).astype(np.float32)

    def query_points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Map queries onto the unit sphere, where closer points have larger inner products."""
        matrix = self.matrix(vectors)
        scaled = matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-300)
        return np.pad(scaled, ((0, 0), (0, 1))).astype(np.float32)


@dataclass(frozen=True)
class VectorIndex:
    """Valid vectors with their posting list assignments (``lists``), and the centroid graph."""

    vectors: DataFrame
    space: VectorSpace
    graph: CentroidGraph


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector."""
    max_value = array_max("embedding")
    min_value = array_min("embedding")
    return rows.select(col("vec_id").cast("long"), "embedding").filter(
        col("vec_id").isNotNull()
        & ~exists("embedding", isnull)
        & (max_value < math.inf)
        & (min_value > -math.inf)
        & ((max_value != 0) | (min_value != 0))
    )


def build_index(
    rows: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    replicas: int = 4,
    boundary_ratio: float = 1.1,
) -> VectorIndex:
    """Index all valid rows, fitting centroids on a sample of at most ``sample_rows``.

    Each vector is assigned to up to ``replicas`` posting lists whose centroids are within
    ``boundary_ratio`` times the nearest centroid's distance. Shorter vectors are zero-padded.
    """
    vectors = filter_valid_vectors(rows)
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    count, width, radius = vectors.agg(
        F.count("*"), F.max(size("embedding")), sqrt(F.max(squared_norm))
    ).first()
    space = VectorSpace(width or 1, radius or 1.0)
    num_lists = min(math.isqrt(count) + 1, MAX_LISTS)
    sample = _sample_vectors(
        vectors, count, min(sample_rows, num_lists * SAMPLE_ROWS_PER_LIST)
    )
    points = space.stored_points(
        sample["embedding"] if len(sample) else pa.array([[0.0]])
    )
    graph = build_graph(points, num_lists)

    def assign_lists(batch: pa.Array) -> list[np.ndarray]:
        return list(graph.homes(space.stored_points(batch), boundary_ratio, replicas))

    assigned = vectors.withColumn(
        "lists", map_column(col("embedding"), assign_lists, "array<long>")
    )
    return VectorIndex(stage(assigned, "vector-index"), space, graph)


def tune_distance_ratio(
    index: VectorIndex, queries: DataFrame, k: int, recall: float
) -> float:
    """Return the minimum distance ratio that meets ``recall`` on up to ``TUNING_QUERIES`` queries.

    Ground truth comes from a single brute-force pass over all vectors.
    """
    space = index.space
    queries = filter_valid_vectors(queries)
    sample = _sample_vectors(queries, queries.count(), TUNING_QUERIES)
    if not len(sample):
        return 1.0

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (_search_top_k(sample, batch, space, k) for batch in batches)

    ground_truth = _merge_top_k(
        map_batches(index.vectors.drop("lists"), search_batches, _SEARCH_RESULT_SCHEMA),
        k,
    )
    true_neighbours = index.vectors.join(broadcast(ground_truth), "vec_id").select(
        "query_id", "vec_id", "lists"
    )
    distance_blocks = index.graph.distances(
        space.query_points(sample["embedding"]), _FULL_SCAN_RATIO
    )
    ratios = dict(
        zip(
            sample["vec_id"].to_pylist(),
            _compute_probe_ratios(np.vstack(list(distance_blocks))),
        )
    )
    required_ratios = [
        ratios[row.query_id][row.lists].min()
        for row in true_neighbours.distinct().collect()
    ]
    return (
        float(np.quantile(required_ratios, recall, method="higher"))
        if required_ratios
        else 1.0
    )


def search(index: VectorIndex, queries: DataFrame, k: int, ratio: float) -> DataFrame:
    """Return each query's top ``k`` matches by inner product: ``query_id, rank, vec_id, score``.

    Scores are exact, in double precision, and ties go to the smaller ``vec_id``. A query's own id
    is excluded. Extra lists are probed until they are guaranteed to hold ``k`` other vectors, so
    fewer are returned only if the index has fewer. Duplicate rows count once and invalid rows are
    ignored. Queries with the same id share one result set.
    """
    space = index.space
    graph = index.graph
    vectors = _prune_duplicate_vectors(index.vectors, k)
    primary_assignments = vectors.select(
        col("lists")[0].alias("list"), "vec_id"
    ).distinct()
    list_sizes = _count_rows_per_list(primary_assignments, graph)

    def select_probe_lists(batch: pa.Array) -> list[np.ndarray]:
        selected = []
        for distances in graph.distances(space.query_points(batch), ratio):
            order = np.argsort(distances, axis=1, kind="stable")
            needs_candidates = list_sizes[order].cumsum(axis=1) - list_sizes[order] <= k
            should_probe = needs_candidates | (
                np.take_along_axis(_compute_probe_ratios(distances), order, axis=1)
                <= ratio
            )
            selected.extend(row[mask] for row, mask in zip(order, should_probe))
        return selected

    probe_lists = map_column(col("embedding"), select_probe_lists, "array<long>")
    routed_queries = stage(
        filter_valid_vectors(queries).withColumn("lists", probe_lists), "vector-queries"
    )

    def search_tile(query_batch: pa.Table, stored: pa.Table) -> pa.Table:
        return pa.table(
            _search_top_k(query_batch, stored, space, k),
            ["query_id", "vec_ids", "scores"],
        )

    query_groups, vector_groups = (
        side.groupBy("list", "block", "shard")
        for side in _build_search_tiles(routed_queries, vectors, graph)
    )
    return _merge_top_k(
        query_groups.cogroup(vector_groups).applyInArrow(
            search_tile, _SEARCH_RESULT_SCHEMA
        ),
        k,
    )


def find_nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Index ``rows (vec_id, embedding)``, tune for ``recall`` and run ``search`` on the queries."""
    index = build_index(rows)
    return search(index, queries, k, tune_distance_ratio(index, queries, k, recall))


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per embedding: duplicates tie, and one may be the query."""
    id_rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = vectors.withColumn("place", id_rank).filter(col("place") <= k + 1)
    return stage(candidates.drop("place").distinct(), "vector-contenders")


def _sample_vectors(vectors: DataFrame, total_rows: int, limit: int) -> pa.Table:
    """Sample approximately ``limit`` of the ``total_rows`` vectors, never exceeding ``limit``."""
    sampled = vectors.filter(
        uniform("vec_id", "embedding") * total_rows <= limit
    ).distinct()
    return (
        sampled.orderBy(F.hash("vec_id", "embedding"), "vec_id").limit(limit).toArrow()
    )


def _compute_probe_ratios(distances: np.ndarray) -> np.ndarray:
    """Return the minimum ratio to probe each list. The nearest few get 0 and are always probed."""
    kth = min(MIN_LISTS_SCANNED, distances.shape[1]) - 1
    always_probed = distances <= np.partition(distances, kth)[:, kth, None]
    return np.where(
        always_probed, 0, distances / distances.min(axis=1, keepdims=True).clip(1e-6)
    )


def _count_rows_per_list(rows: DataFrame, graph: CentroidGraph) -> np.ndarray:
    count_table = rows.groupBy("list").count().toArrow()
    counts = np.zeros(len(graph.centroids), int)
    counts[count_table["list"].to_numpy()] = count_table["count"].to_numpy()
    return counts


def _build_search_tiles(
    queries: DataFrame, vectors: DataFrame, graph: CentroidGraph
) -> Iterator[DataFrame]:
    """Split each list into query blocks and vector shards, replicated to cover every pair."""
    sides = {
        salt_col: rows.select("vec_id", "embedding", explode("lists").alias("list"))
        for salt_col, rows in (("block", queries), ("shard", vectors))
    }
    bucket_counts = {
        f"{salt_col}s": _count_rows_per_list(sides[salt_col], graph) // TILE_ROWS + 1
        for salt_col in sides
    }
    # Safe to broadcast: one row per list, so at most MAX_LISTS rows.
    tile_layout = queries.sparkSession.createDataFrame(
        pa.table({"list": np.arange(len(graph.centroids)), **bucket_counts})
    )
    for salt_col, replica_col in (("block", "shard"), ("shard", "block")):
        yield sides[salt_col].join(broadcast(tile_layout), "list").select(
            *sides[salt_col].columns,
            pmod(xxhash64("vec_id", "embedding"), f"{salt_col}s").alias(salt_col),
            explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(replica_col),
        )


def _search_top_k(
    query_batch: pa.Table, stored: pa.Table | pa.RecordBatch, space: VectorSpace, k: int
) -> list:
    """Return the top ``k`` stored vectors for each query in the batch."""
    query_ids = query_batch["vec_id"].to_numpy()
    vec_ids = stored["vec_id"].to_numpy()
    queries = space.matrix(query_batch["embedding"])
    vectors = space.matrix(stored["embedding"])
    approx_scores = np.where(
        query_ids[:, None] == vec_ids, -np.inf, queries @ vectors.T
    )
    is_candidate = approx_scores > -np.inf
    unique_indices = np.unique(vec_ids, return_index=True)[1]
    if len(unique_indices) > k:
        tolerance = 1e-12 * space.radius * np.linalg.norm(queries, axis=1)
        is_candidate &= (
            approx_scores
            >= (np.partition(approx_scores[:, unique_indices], -k)[:, -k] - tolerance)[
                :, None
            ]
        )

    # Matrix multiplication rounds differently across tiles. Rescore candidates one dimension at a
    # time so identical vectors get identical scores in every tile.
    query_indices, vector_indices = np.nonzero(is_candidate)
    scores = np.zeros(len(query_indices))
    for query_coords, vector_coords in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_coords[query_indices] * vector_coords[vector_indices]
    return _select_top_k(query_ids[query_indices], vec_ids[vector_indices], scores, k)


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> list:
    """Return ``_SEARCH_RESULT_SCHEMA`` columns of each query's sorted top ``k`` unique matches."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    is_new = np.ones(len(order), bool)
    is_new[1:] = np.any(
        [np.diff(column[order]) != 0 for column in (query_ids, vec_ids, scores)], 0
    )
    order = order[is_new]
    unique_query_ids, starts, counts = np.unique(
        query_ids[order], return_index=True, return_counts=True
    )
    order = order[np.arange(len(order)) - np.repeat(starts, counts) < k]
    offsets = np.append(0, counts.clip(max=k).cumsum())
    list_columns = (
        pa.ListArray.from_arrays(offsets, column[order]) for column in (vec_ids, scores)
    )
    return [pa.array(unique_query_ids), *list_columns]


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial results into a ranked top ``k``, one batch at a time."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        pending = None
        for batch in batches:
            if pending:
                batch = pa.concat_batches(
                    [pa.record_batch(pending, batch.schema), batch]
                )
            query_ids, vec_ids, scores = batch.columns
            flat_query_ids = np.repeat(
                query_ids.to_numpy(), vec_ids.value_lengths().to_numpy()
            )
            top_k = _select_top_k(
                flat_query_ids,
                vec_ids.flatten().to_numpy(),
                scores.flatten().to_numpy(),
                k,
            )
            pending = [column[-1:] for column in top_k]
            yield [column[:-1] for column in top_k]
        yield pending or []

    by_query = partial_results.repartition("query_id").sortWithinPartitions("query_id")
    return (
        map_batches(by_query, merge_batches, _SEARCH_RESULT_SCHEMA)
        .select("query_id", posexplode(arrays_zip("vec_ids", "scores")))
        .selectExpr(
            "query_id",
            "pos + 1 as rank",
            "col.vec_ids as vec_id",
            "col.scores as score",
        )
    )
