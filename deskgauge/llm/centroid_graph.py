"""Balanced clustering and an in-memory graph for approximate nearest-centroid search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

DEGREE = 16
BEAM_WIDTH = 8
ENTRY_POINTS = 16
SPLIT_ITERATIONS = 6
MAX_BATCH_ELEMENTS = 1 << 22


@dataclass(frozen=True)
class CentroidGraph:
    """A k-NN graph of centroids. Each also links to the next, so that all are reachable."""

    centroids: np.ndarray
    neighbours: np.ndarray

    def distances(self, points: np.ndarray, ratio: float) -> Iterator[np.ndarray]:
        """Yield point-to-centroid distances in batches, with infinity for unvisited centroids.

        The beam search expands every centroid that is among the ``BEAM_WIDTH`` nearest found so
        far, or within ``ratio`` times the distance of the nearest.
        """
        batch_size = max(1, MAX_BATCH_ELEMENTS // self.centroids.size)
        for start in range(0, len(points), batch_size):
            yield self._walk(points[start : start + batch_size], ratio)

    def homes(
        self, points: np.ndarray, ratio: float, replicas: int
    ) -> Iterator[np.ndarray]:
        """Assign each point to its nearest centroid, or to up to ``replicas`` near a boundary.

        Additional centroids must be within ``ratio`` times the distance of the nearest.
        """
        for distances in self.distances(points, 1.0):
            nearest = np.argsort(distances, axis=1, kind="stable")[:, :replicas]
            top_distances = np.take_along_axis(distances, nearest, axis=1)
            yield from (
                row[mask]
                for row, mask in zip(
                    nearest, top_distances <= ratio * top_distances[:, :1]
                )
            )

    def _walk(self, points: np.ndarray, ratio: float) -> np.ndarray:
        n_centroids = len(self.centroids)
        distances = np.full((len(points), n_centroids), np.inf, np.float32)
        expanded, frontier = np.zeros((2, *distances.shape), bool)
        frontier[:, :: max(1, n_centroids // ENTRY_POINTS)] = True
        kth = min(BEAM_WIDTH, n_centroids) - 1
        while frontier.any():
            row, node = np.nonzero(frontier)
            deltas = points[row] - self.centroids[node]
            distances[row, node] = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
            visited = np.isfinite(distances)
            radius = np.maximum(
                np.partition(distances, kth)[:, kth], ratio * distances.min(axis=1)
            )
            row, node = np.nonzero(visited & ~expanded & (distances <= radius[:, None]))
            expanded[row, node] = True
            frontier[row[:, None], self.neighbours[node]] = True
            frontier &= ~visited
        return distances


def build_graph(sample: np.ndarray, n_centroids: int) -> CentroidGraph:
    """Build a centroid graph from up to ``n_centroids`` equal-sized clusters of ``sample``."""
    distinct_points = np.unique(sample, axis=0)
    centroids = np.array(
        list(
            _fit_balanced_centroids(
                distinct_points, min(n_centroids, len(distinct_points))
            )
        )
    )
    n_centroids = len(centroids)
    squared_norms = (centroids**2).sum(axis=1)
    degree = min(DEGREE, n_centroids - 1)
    batches = np.array_split(
        centroids, n_centroids * n_centroids // MAX_BATCH_ELEMENTS + 1
    )
    nearest = [
        np.argpartition(squared_norms - 2 * batch @ centroids.T, degree)[
            :, : degree + 1
        ].copy()
        for batch in batches
    ]
    successors = (np.arange(n_centroids) + 1) % n_centroids
    return CentroidGraph(centroids, np.column_stack([np.vstack(nearest), successors]))


def _fit_balanced_centroids(
    points: np.ndarray, n_centroids: int
) -> Iterator[np.ndarray]:
    """Yield centroids from recursive bisecting k-means, constrained to equal cluster sizes."""
    centroid = points.mean(axis=0)
    if n_centroids == 1:
        yield centroid
        return
    split_idx = len(points) * (n_centroids // 2) // n_centroids
    direction = points[0] - centroid
    for _ in range(SPLIT_ITERATIONS):
        lower, upper = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_idx]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    yield from _fit_balanced_centroids(lower, n_centroids // 2)
    yield from _fit_balanced_centroids(upper, n_centroids - n_centroids // 2)
