"""Exact nearest-centroid search with triangle-inequality pruning.

Implements Orchard, "A fast nearest-neighbor search algorithm" (1991). Each centroid has a list of
the others sorted by distance. For each point, the search scans the list of the current best
centroid and restarts on a closer centroid's list as soon as it finds one. Visited centroids are
skipped. The search stops at the first entry whose distance from the best centroid is strictly more
than twice the point's, because no remaining entry can be closer or tie.
"""

from typing import NamedTuple

import numpy as np

# Points are batched so that the visited mask (points x centroids) fits in this many bytes.
_MAX_MASK_BYTES = 1 << 22


class NearestCentroids(NamedTuple):
    """Each point's nearest centroid, squared distance to it, and number of centroids evaluated."""

    cluster: np.ndarray
    distance: np.ndarray
    n_measured: np.ndarray


class OrchardIndex:
    """Index of integer centroids, each with a neighbour list sorted by distance."""

    def __init__(self, centroids: np.ndarray):
        self._centroids = centroids
        squared_distances = np.stack(
            [_squared_norms(centroids - centroid) for centroid in centroids]
        )
        self._neighbours = np.argsort(squared_distances, axis=1, kind="stable").astype(
            np.int32
        )
        # Doubling a distance quadruples its square; divide the other side by 4 to avoid overflow.
        self._needed = -(-np.sort(squared_distances, axis=1) // 4)
        self._widest = centroids.var(axis=0).argmax()

    def nearest(self, points: np.ndarray) -> NearestCentroids:
        """Find each point's nearest centroid, breaking ties by lowest index.

        ``points`` must not be empty.
        """
        batch_size = max(_MAX_MASK_BYTES // len(self._centroids), 1)
        results = [
            self._walk(points[start : start + batch_size])
            for start in range(0, len(points), batch_size)
        ]
        return NearestCentroids(*map(np.concatenate, zip(*results)))

    def _walk(self, points: np.ndarray) -> NearestCentroids:
        n_centroids = len(self._centroids)
        active = np.arange(len(points))
        best = self._first_guesses(points)
        best_dist = _squared_norms(points - self._centroids[best])
        cursor = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), n_centroids), bool)
        visited[active, best] = True
        while len(active):
            active = active[
                self._needed[best[active], cursor[active]] <= best_dist[active]
            ]
            neighbours = self._neighbours[best[active], cursor[active]]
            cursor[active] += 1

            unvisited = ~visited[active, neighbours]
            rows = active[unvisited]
            candidates = neighbours[unvisited]
            visited[rows, candidates] = True
            dist = _squared_norms(points[rows] - self._centroids[candidates])
            is_better = (dist < best_dist[rows]) | (
                (dist == best_dist[rows]) & (candidates < best[rows])
            )
            improved = rows[is_better]
            best[improved], best_dist[improved], cursor[improved] = (
                candidates[is_better],
                dist[is_better],
                0,
            )
            active = active[cursor[active] < n_centroids]
        return NearestCentroids(best, best_dist, visited.sum(axis=1))

    def _first_guesses(self, points: np.ndarray) -> np.ndarray:
        """Return each point's nearest centroid along the centroids' highest-variance dimension."""
        order = np.argsort(self._centroids[:, self._widest], kind="stable")
        coords = self._centroids[order, self._widest]
        return order[
            np.searchsorted(coords[:-1] + coords[1:], 2 * points[:, self._widest])
        ]


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)
