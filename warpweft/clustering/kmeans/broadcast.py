"""K-means on row strips when the column state is small enough to broadcast. Each round is one pass and one shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from warpweft.clustering.kmeans.geometry import (
    MOMENTS,
    ColumnSpace,
    AssignmentMetrics,
    centred_dot_product,
    column_moments,
    partial_squared_distance,
    exceeds_rounding_error,
    sampling_priority,
    cluster_dot_products,
)
from warpweft.clustering.kmeans.seeding import CANDIDATES_PER_CLUSTER
from warpweft.clustering.strips import Bucket, PartialSums, RowStrips, Strip
from warpweft.frames import from_arrow
from warpweft.kernels import sum_by_cell
from warpweft.matrix import SparseMatrix
from warpweft.operators.joins import fits_broadcast
from warpweft.operators.modularity import require_centrable
from warpweft.storage import checkpoint

# Memory per column: its id, moments, squared norm, distance and two labels.
_BYTES_PER_COLUMN = 56


def can_broadcast_points(matrix: SparseMatrix, k: int) -> bool:
    """Check the broadcast budget, including the dot product a task may hold per candidate and strip column."""
    return fits_broadcast(
        matrix.spark,
        matrix.cols.size * (_BYTES_PER_COLUMN + 8 * CANDIDATES_PER_CLUSTER * k),
    )


@contextmanager
def broadcast_space(
    matrix: SparseMatrix, k: int, center: bool
) -> Iterator[ColumnSpace]:
    col_ids = np.sort(matrix.cols.ids.toArrow()["id"].to_numpy())
    with closing(
        RowStrips(matrix, col_ids, max(CANDIDATES_PER_CLUSTER * k, len(MOMENTS)))
    ) as strips:
        yield _BroadcastColumnSpace(matrix.spark, strips, col_ids, k, center)


class _BroadcastColumnSpace:
    def __init__(
        self,
        spark: SparkSession,
        strips: RowStrips,
        col_ids: np.ndarray,
        k: int,
        center: bool,
    ):
        self._spark = spark
        self._strips = strips
        self._col_ids = col_ids
        self._k = k
        moments = strips.column_sums(
            lambda strip: column_moments(strip, strip.row_totals), len(MOMENTS)
        )
        totals, r_dots, self._squares = moments.T
        if center:
            require_centrable(totals.sum())
        self._sums = (totals, r_dots)
        self._divisor = totals.sum() if center else np.inf
        self._r_norm = r_dots.sum()
        points = np.array([totals / self._divisor, r_dots])
        self._points, self._norms = strips.share(points), centred_dot_product(
            self._squares, points, points, self._r_norm
        )

    def forget(self) -> None:
        self._gaps, self._nearest = self._norms, np.zeros(len(self._col_ids), np.int32)

    def draw(self, count: int, seed: int, round_idx: int) -> list[int]:
        eligible = exceeds_rounding_error(self._gaps, self._squares)
        ids = self._col_ids[eligible]
        return ids[
            np.argsort(
                -sampling_priority(ids, self._gaps[eligible], seed, round_idx),
                kind="stable",
            )[:count]
        ].tolist()

    def approach(self, candidates: list[int], n_new: int) -> np.ndarray:
        n_old = len(candidates) - n_new
        order = np.argsort(candidates)
        labels = np.full(len(self._col_ids), n_new, np.int32)
        labels[np.searchsorted(self._col_ids, candidates[n_old:])] = np.arange(n_new)

        def summarize(
            ids: np.ndarray, _: np.ndarray, distances: np.ndarray
        ) -> dict[str, np.ndarray]:
            is_candidate = np.isin(ids, candidates)
            return {
                "distance": distances.min(axis=1),
                "listed": ids[is_candidate],
                "lines": distances[is_candidate].ravel(),
            }

        pairwise, self._gaps = np.zeros((len(candidates), n_new)), (
            self._gaps if n_old else np.full(len(labels), np.inf)
        )
        for result in self._distances(
            labels,
            n_new,
            summarize,
            distance=np.float64,
            listed=np.int64,
            lines=np.float64,
        ):
            cols = result.positions
            new_distances = self._norms[cols] + result.distance
            self._nearest[cols] = np.where(
                new_distances < self._gaps[cols],
                n_old + result.nearest,
                self._nearest[cols],
            )
            self._gaps[cols] = np.minimum(new_distances, self._gaps[cols])
            pairwise[
                order[np.searchsorted(candidates, result.listed, sorter=order)]
            ] = result.lines.reshape(-1, n_new)
        candidate_positions = np.searchsorted(self._col_ids, candidates)
        self._gaps[candidate_positions] = 0.0
        return self._norms[candidate_positions, None] + pairwise

    def followers(self, n_candidates: int) -> np.ndarray:
        return np.bincount(self._nearest, minlength=max(1, n_candidates))

    def start(self, candidate_labels: np.ndarray) -> None:
        self._labels = candidate_labels[self._nearest]

    def measure(self) -> AssignmentMetrics:
        def summarize(
            _: np.ndarray, labels: np.ndarray, distances: np.ndarray
        ) -> dict[str, np.ndarray]:
            assigned_distances = distances[np.arange(len(distances)), labels]
            return {
                "to_own": assigned_distances,
                "saving": [(assigned_distances - distances.min(axis=1)).sum()],
            }

        self._nearest, distances, cost_reduction = (
            np.zeros_like(self._labels),
            self._norms.copy(),
            0.0,
        )
        for result in self._distances(
            self._labels, self._k, summarize, to_own=np.float64, saving=np.float64
        ):
            self._nearest[result.positions] = result.nearest
            distances[result.positions] += result.to_own
            cost_reduction += result.saving[0]
        # Force distance 0 for singleton clusters; a column with a large norm would otherwise show rounding error.
        self._to_own = np.where(
            np.bincount(self._labels)[self._labels] == 1, 0.0, distances.clip(min=0)
        )
        return AssignmentMetrics(
            np.count_nonzero(self._nearest != self._labels),
            cost_reduction,
            float(self._to_own.sum()),
        )

    def advance(self) -> None:
        self._labels = self._nearest

    def result(self) -> DataFrame:
        table = pa.table(
            {"id": self._col_ids, "label": self._labels, "sq_distance": self._to_own}
        )
        return checkpoint(from_arrow(self._spark, table))

    def _distances(
        self, labels: np.ndarray, k: int, summarize: Callable, **dtypes: type
    ) -> list[SimpleNamespace]:
        """Return, per bucket, each column's ``nearest`` of ``k`` centroids and the fields from ``summarize``.

        ``summarize`` receives the bucket's column ids, labels and ``partial_squared_distance`` values.
        """
        r_norm = self._r_norm
        points_bc = self._points
        labels_bc = self._strips.share(labels)
        sizes, totals, r_dots = (
            np.bincount(labels, values, k)[:k] for values in (None, *self._sums)
        )
        shares = totals / self._divisor

        def map_strip(strip: Strip) -> list[PartialSums]:
            cluster_sums = strip.weights_by_label(labels_bc.value, k)[:, :k]
            cells, sums = [], []
            for cluster, products in enumerate(
                cluster_dot_products(strip, cluster_sums)
            ):
                nonzero = np.flatnonzero(products != 0)
                cells.append(nonzero * k + cluster)
                sums.append(products[nonzero])
            cell_sums = sum_by_cell(
                np.concatenate(cells),
                np.concatenate(sums),
                len(strip.col_positions) * k,
            )
            return [PartialSums(0, *cell_sums, np.square(cluster_sums).sum(axis=0))]

        def reduce_bucket(bucket: Bucket) -> dict[str, np.ndarray]:
            cluster_stats = shares, r_dots, bucket.overall, sizes.clip(min=1)
            distances = partial_squared_distance(
                bucket.sums,
                points_bc.value[:, bucket.positions, None],
                cluster_stats,
                r_norm,
            )
            distances[:, sizes == 0] = np.inf
            summary = summarize(
                bucket.col_ids, labels_bc.value[bucket.positions], distances
            )
            return {"nearest": distances.argmin(axis=1), **summary}

        results = self._strips.reduce_by_column(
            map_strip, k, reduce_bucket, {"nearest": np.int32, **dtypes}
        )
        labels_bc.unpersist()
        return results
