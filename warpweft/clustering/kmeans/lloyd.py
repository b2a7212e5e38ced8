"""Lloyd's algorithm over a ``ColumnSpace``."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from warpweft.clustering.kmeans.broadcast import broadcast_space, can_broadcast_points
from warpweft.clustering.kmeans.geometry import ColumnSpace
from warpweft.clustering.kmeans.seeding import initialize_clusters
from warpweft.clustering.kmeans.shuffle import shuffle_space
from warpweft.functions.labels import DEFAULT_SEED, validate_num_clusters
from warpweft.matrix import SparseMatrix

log = logging.getLogger(__name__)


class KMeansRuns(NamedTuple):
    """The ``(id, label, sq_distance)`` DataFrame and the cost (sum of squared distances) of each run."""

    labels: tuple[DataFrame, ...]
    costs: tuple[float, ...]

    @property
    def best(self) -> int:
        """Index of the first run with the lowest cost. Costs that differ only by rounding error count as equal."""
        return next(
            run
            for run, cost in enumerate(self.costs)
            if cost <= min(self.costs) * (1 + 1e-12)
        )


def kmeans_runs(
    matrix: SparseMatrix,
    k: int,
    *,
    center: bool = True,
    max_iterations: int = 30,
    runs: int = 1,
    tolerance: float = 0.005,
    seeding_rounds: int = 3,
    seed: int = DEFAULT_SEED,
) -> KMeansRuns:
    """Cluster the columns ``runs`` times; ``sq_distance`` is a column's squared distance to its cluster's centroid.

    Each run is initialized with ``seeding_rounds`` rounds of :mod:`warpweft.clustering.kmeans.seeding`. It converges
    once the fraction of columns closer to another centroid and the relative cost reduction from reassigning them are
    both at most ``tolerance``.
    """
    validate_num_clusters(k)
    if max_iterations < 1 or runs < 1:
        raise ValueError("k-means needs at least one run of at least one iteration")

    def run_once(space: ColumnSpace, run_idx: int) -> tuple[DataFrame, float]:
        initialize_clusters(space, k, seeding_rounds, seed + run_idx)
        n_misassigned, cost_reduction, cost = space.measure()
        for iteration in range(1, max_iterations + 1):
            log.info(
                "k-means iteration %d: %d columns are nearer to another mean",
                iteration,
                n_misassigned,
            )
            if (
                n_misassigned <= tolerance * matrix.cols.size
                and cost_reduction <= tolerance * cost
            ):
                break
            space.advance()
            n_misassigned, cost_reduction, cost = space.measure()
        return space.result(), cost

    with (broadcast_space if can_broadcast_points(matrix, k) else shuffle_space)(
        matrix, k, center
    ) as column_space:
        return KMeansRuns(
            *zip(*(run_once(column_space, run_idx) for run_idx in range(runs)))
        )


def kmeans_col_labels(matrix: SparseMatrix, k: int, **options: object) -> DataFrame:
    """Return the column labels of the lowest-cost run. See ``kmeans_runs`` for the options."""
    runs = kmeans_runs(matrix, k, **options)
    return runs.labels[runs.best]
