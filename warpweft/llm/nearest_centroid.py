"""Exact nearest-centroid search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

The index holds one list of centroids per dimension, sorted by that component. For each vector, the search scans all
lists outward from the vector's own values, always advancing on the nearer side, and computes the exact distance to each
centroid it visits. The next entries of the lists form the *frontier*. An unvisited centroid is at least as far away as
the frontier in every dimension, so the search stops once the frontier's sum of squared gaps exceeds the best distance.
It continues on equality, since a centroid with a lower index could still tie. The search is vectorized over a batch of
vectors. Each tracks only its best centroid and a visited marker per centroid, so unvisited ones cost almost nothing.

All arithmetic is exact: it uses 64-bit integers where they suffice, and slower arbitrary-precision integers otherwise.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np

MAX_LONG = np.iinfo(np.int64).max

# This many components fit in the CPU cache. Most visited markers are never accessed.
_CELLS_AT_ONCE, _MARKS_AT_ONCE = 16_000, 1 << 24


def max_safe_component(dimensions: int) -> int:
    """Return the largest component magnitude for which every squared distance fits in 64 bits."""
    return math.isqrt((MAX_LONG - 1) // dimensions) // 2


class NearestCentroidResult(NamedTuple):
    """Per vector: the nearest centroid's index, the squared distance to it, and the number of centroids compared."""

    cluster: np.ndarray
    distance: np.ndarray
    n_compared: np.ndarray


class CentroidIndex:
    """Search index over one or more ``centroids``, sorted along each dimension.

    Centroids and vectors must be arrays of 64-bit integers within ``max_safe_component``, or arrays of Python integers.
    """

    def __init__(self, centroids: np.ndarray):
        k, dimensions = centroids.shape
        self._centroids = centroids
        self._sorted = np.sort(centroids.T, axis=1)
        self._owners = np.pad(
            np.argsort(centroids.T, axis=1, kind="stable"), ((0, 0), (1, 1))
        ).ravel()
        self._list_marks = np.arange(
            1, dimensions + 1, dtype=np.min_scalar_type(dimensions)
        )
        self._pairs_at_once = max(1, _CELLS_AT_ONCE // dimensions)
        self._vectors_at_once = max(1, min(_MARKS_AT_ONCE // k, self._pairs_at_once))

    def nearest(self, vectors: np.ndarray) -> NearestCentroidResult:
        """Find the nearest centroid for each vector, breaking ties by the lowest centroid index."""
        dtype = np.result_type(vectors, self._centroids)
        # Pad both ends of each list with a sentinel that is never the nearer entry.
        sentinel, initial_distance = (
            (1 << 2_000, 1 << 4_000) if dtype == object else (1 << 40, MAX_LONG)
        )
        padding = np.full((len(self._sorted), 1), sentinel, dtype)
        search_batch = partial(
            self._walk,
            lists=np.hstack([-padding, self._sorted, padding]),
            unknown=initial_distance,
        )
        batches = np.split(
            vectors.astype(dtype),
            range(self._vectors_at_once, len(vectors), self._vectors_at_once),
        )
        return NearestCentroidResult(
            *map(np.concatenate, zip(*map(search_batch, batches)))
        )

    def _walk(
        self, vectors: np.ndarray, lists: np.ndarray, unknown: int
    ) -> NearestCentroidResult:
        (k, dimensions), values, centroid_ids, n = (
            self._centroids.shape,
            lists.ravel(),
            self._owners,
            len(vectors),
        )
        best = NearestCentroidResult(
            np.zeros(n, np.int32),
            np.full(n, unknown, lists.dtype),
            np.zeros(n, np.int32),
        )
        visited = np.zeros(n * k, self._list_marks.dtype)
        # After ``depth`` steps, the visited entries lie strictly between ``lower_idx`` and ``lower_idx + depth + 1``.
        lower_idx = np.column_stack(
            [
                sorted_list.searchsorted(components)
                for sorted_list, components in zip(lists, vectors.T)
            ]
        )
        lower_idx += np.arange(dimensions) * (k + 2) - 1
        active_ids, active_vectors = np.arange(n), vectors
        for depth in range(k):
            lower_gaps = active_vectors - values.take(lower_idx)
            upper_gaps = values[depth + 1 :].take(lower_idx) - active_vectors
            gaps, step_down = (
                np.minimum(lower_gaps, upper_gaps),
                lower_gaps <= upper_gaps,
            )
            if not (
                is_active := _squared_norms(gaps) <= best.distance[active_ids]
            ).all():
                active_ids, active_vectors, lower_idx, step_down = (
                    arr[is_active]
                    for arr in (active_ids, active_vectors, lower_idx, step_down)
                )
            if not len(active_ids):
                break
            pairs = active_ids[:, None] * k + centroid_ids.take(
                lower_idx + ~step_down * (depth + 1)
            )
            lower_idx -= step_down
            pairs = self._first_meetings(pairs, visited)
            for start in range(0, len(pairs), self._pairs_at_once):
                self._compare(
                    vectors,
                    *np.divmod(pairs[start : start + self._pairs_at_once], k),
                    best,
                )
        return best

    def _first_meetings(self, pairs: np.ndarray, visited: np.ndarray) -> np.ndarray:
        """Return the distinct unvisited pairs in ``pairs[vector, list]`` and mark them as visited.

        If several lists yield the same pair, only one list's marker is retained, which deduplicates the pair.
        """
        unvisited_idx = np.flatnonzero(visited.take(pairs) == 0)
        pairs, list_markers = pairs.take(unvisited_idx), np.tile(
            self._list_marks, len(pairs)
        ).take(unvisited_idx)
        visited[pairs] = list_markers
        return pairs[visited.take(pairs) == list_markers]

    def _compare(
        self,
        vectors: np.ndarray,
        vector_ids: np.ndarray,
        centroid_ids: np.ndarray,
        best: NearestCentroidResult,
    ) -> None:
        """Compute exact distances for the given vector-centroid pairs and update ``best`` in place."""
        distances = _squared_norms(vectors[vector_ids] - self._centroids[centroid_ids])
        previous_best = best.distance[vector_ids]
        np.minimum.at(best.distance, vector_ids, distances)
        best.cluster[vector_ids[distances < previous_best]] = len(self._centroids)
        is_best = distances == best.distance[vector_ids]
        np.minimum.at(
            best.cluster, vector_ids[is_best], np.int32(centroid_ids[is_best])
        )
        np.add.at(best.n_compared, vector_ids, np.int32(1))


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
