"""Distances between columns of the modularity matrix, from sums over the sparse matrix.

A column ``b = a - (c / N) r`` is dense and as long as the matrix has rows, and so is each centre, which
rules out handing vectors to a k-means library. Lloyd's algorithm needs only inner products, though. With
a column's *share* ``s = c / N`` and *pull* ``u = a . r``,

    b . b' = a . a' - s u' - s' u + s s' (r . r)

The same holds for a sum of columns, so neither points nor centres are ever built.

Everything that decides a label is defined here once, for arrays and columns alike, so the result does not depend on
whether the columns are few enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame

from warpweft.clustering.strips import Strip
from warpweft.functions.portable import Numbers, hash_to_uniform

MOMENTS = "total", "pull", "squares"

_ROUNDING_TOLERANCE = 1e-14


def column_moments(strip: Strip, row_totals: np.ndarray) -> np.ndarray:
    """What a strip adds to the ``MOMENTS`` of each of its columns."""
    factors = 1.0, strip.per_entry(row_totals), strip.values
    return np.column_stack(
        [strip.col_sums(strip.values * factor) for factor in factors]
    )


def cluster_dot_products(strip: Strip, summed: np.ndarray) -> Iterator[np.ndarray]:
    """For each sum of columns in ``[row, cluster]``, what a strip adds to ``a . a'`` for each of its columns."""

    def products(rows: Strip, cluster: np.ndarray) -> np.ndarray:
        # Most clusters have cells in few rows.
        if 2 * np.count_nonzero(cluster) < len(cluster):
            rows = rows.select(cluster != 0)
            cluster = cluster[cluster != 0]
        return rows.col_sums(rows.values * rows.per_entry(cluster))

    return (products(strip, cluster) for cluster in summed.T)


def centred_dot_product(
    raw: Numbers,
    left: tuple[Numbers, Numbers],
    right: tuple[Numbers, Numbers],
    r_norm: float,
) -> Numbers:
    """``b . b'`` from ``raw = a . a'``, each side's ``(share, pull)``, and ``r_norm = r . r``."""
    (share, pull), (other_share, other_pull) = left, right
    return raw - pull * other_share - share * (other_pull - other_share * r_norm)


def partial_squared_distance(
    raw: Numbers,
    point: tuple[Numbers, Numbers],
    cluster: Sequence[Numbers],
    r_norm: float,
) -> Numbers:
    """The squared distance to a cluster's mean, less the point's own squared length.

    ``cluster`` holds the share, pull and raw square of the sum of its columns, and their number.
    """
    *summed, square, size = cluster
    mean_norm = centred_dot_product(square, summed, summed, r_norm) / size / size
    return mean_norm - 2 * centred_dot_product(raw, point, summed, r_norm) / size


def exceeds_rounding_error(gap: Numbers, squares: Numbers) -> Numbers:
    """Whether a squared distance is more than the rounding in a column whose cells have these summed ``squares``."""
    return gap > squares * _ROUNDING_TOLERANCE


def sampling_priority(ids: Numbers, gaps: Numbers, seed: int, turn: int) -> Numbers:
    """The columns with the highest priorities are a sample in proportion to their gaps (Ohlsson, 1998)."""
    return gaps / hash_to_uniform(ids, seed, turn)


class AssignmentMetrics(NamedTuple):
    """How many columns are nearer to another mean, what moving them would save, and the summed distance."""

    misplaced: int
    saving: float
    cost: float


class ColumnSpace(Protocol):
    """The columns of a matrix as labelled points. While seeding, each has a *gap* to its nearest candidate centre."""

    def forget(self) -> None:
        """Begin without candidates. A column's gap is then its squared length."""

    def draw(self, count: int, seed: int, turn: int) -> list[int]:
        """Up to ``count`` columns whose gap ``is_apart``, by descending ``priority`` and then by id."""

    def approach(self, candidates: list[int], n_new: int) -> np.ndarray:
        """Narrow the gaps by the last ``n_new`` candidates, and give each candidate's squared distances to those."""

    def followers(self, n_candidates: int) -> np.ndarray:
        """To how many columns each candidate is the nearest. A tie goes to the earlier one."""

    def start(self, clusters: np.ndarray) -> None:
        """Put each column in the cluster of its nearest candidate."""

    def measure(self) -> AssignmentMetrics:
        """Find each column's nearest cluster mean."""

    def advance(self) -> None:
        """Move each column to the mean that was measured as nearest."""

    def result(self) -> DataFrame:
        """``(id, label, sq_distance)`` as last measured. It outlives the space."""
