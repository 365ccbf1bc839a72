"""Orchard's nearest-centroid search (1991), vectorised over a batch of integer vectors.

Each centroid has a neighbour list sorted by distance. The search scans the list of the current best centroid and
switches lists whenever it finds a closer one. By the triangle inequality, a centroid more than twice as far from
the current best as the query vector is cannot beat or tie it, so the search stops there. All distances are squared.
"""

import math
from typing import NamedTuple

import numpy as np


def to_exact_integers(vectors: np.ndarray) -> np.ndarray:
    """Cast integer-valued vectors to int64, or to Python ints if four times a squared distance could overflow."""
    if np.abs(vectors).max(initial=0) < math.isqrt((1 << 59) // vectors.shape[1]):
        return vectors.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(vectors)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


class NearestCentroids(NamedTuple):
    """Per-vector search results: nearest centroid, squared distance to it, and number of centroids visited."""

    clusters: np.ndarray
    distances: np.ndarray
    visits: np.ndarray


class OrchardIndex:
    """A search index of centroids, as returned by ``to_exact_integers``, and their sorted neighbour lists."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        pairwise_distances = np.stack(
            [_squared_norms(centroids - centroid) for centroid in centroids]
        )
        self._neighbours = np.argsort(pairwise_distances, axis=1, kind="stable").astype(
            np.int32
        )
        self._apart = np.take_along_axis(pairwise_distances, self._neighbours, axis=1)
        self._widest_axis = int(np.argmax(np.ptp(centroids, axis=0)))

    def _first_guesses(self, vectors: np.ndarray) -> np.ndarray:
        """Pick each vector's initial centroid by binary search along the axis with the largest centroid range."""
        coordinates = self.centroids[:, self._widest_axis]
        order = np.argsort(coordinates, kind="stable")
        return order[
            np.searchsorted(coordinates[order][:-1], vectors[:, self._widest_axis])
        ]

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find the nearest centroid for each vector from ``to_exact_integers``, breaking ties by lowest index."""
        active = np.arange(len(vectors))
        num_centroids = len(self.centroids)
        best = self._first_guesses(vectors)
        distances = _squared_norms(vectors - self.centroids[best])
        cursors = np.zeros(len(vectors), dtype=np.int64)
        visited = np.zeros((len(vectors), num_centroids), dtype=bool)
        visited[active, best] = True
        while len(active):
            active = active[cursors[active] < num_centroids]
            active = active[
                self._apart[best[active], cursors[active]] <= 4 * distances[active]
            ]
            candidates = self._neighbours[best[active], cursors[active]]
            cursors[active] += 1
            is_unvisited = ~visited[active, candidates]
            pending = active[is_unvisited]
            candidates = candidates[is_unvisited]
            visited[pending, candidates] = True
            new_distances = _squared_norms(
                vectors[pending] - self.centroids[candidates]
            )
            is_better = (new_distances < distances[pending]) | (
                (new_distances == distances[pending]) & (candidates < best[pending])
            )
            improved = pending[is_better]
            best[improved], distances[improved], cursors[improved] = (
                candidates[is_better],
                new_distances[is_better],
                0,
            )
        return NearestCentroids(best, distances, visited.sum(axis=1))
