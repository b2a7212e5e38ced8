"""Types and interfaces shared by the sweep loop and the two sweep implementations.

Several fits can share each pass over the data. A *run* is one initialisation with its own number of
clusters. A *part* is one of several independent matrices stored as one: column ``j`` belongs to part
``j mod parts``, and each row has entries in a single part. Every run is fitted on every part, and arrays
of per-fit statistics are indexed ``[run, part]``.

A part can also be a block of a larger matrix that keeps that matrix's marginals. It then has a *border*: a row and a
column with negative ids that hold the sums of all entries outside the block. Both are pinned to an extra, reserved cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame

from warpweft.functions.labels import TieBreak
from warpweft.functions.portable import (
    ROUNDING_TOLERANCE,
    product_difference,
    hash_to_uniform,
)
from warpweft.matrix import SparseMatrix

# Score in batches to bound memory: scoring allocates several arrays the size of the weights, and over a dozen for ties.
_SCORE_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class FitProblem:
    """Inputs to a fit. ``starts`` holds each column's ``id`` and initial ``labels`` (one per run, null if unassigned)."""

    matrix: SparseMatrix
    starts: DataFrame
    ks: tuple[int, ...]
    parts: int
    center: bool
    tie: TieBreak
    bordered: bool = False

    @property
    def runs(self) -> int:
        return len(self.ks)

    @property
    def max_k(self) -> int:
        return max(self.ks) + self.bordered

    def chooser(self, totals: np.ndarray) -> ClusterAssigner:
        """Build the cluster assigner from the total weight of each part."""
        return ClusterAssigner(
            self.ks, self.tie is TieBreak.LAST, self.bordered
        ).centred_on(totals * self.center)


class ClusterAssigner(NamedTuple):
    """Assigns clusters by the score ``scale * S - r * sign * mass``, with one scale and sign per part.

    If the top two scores are within rounding error of each other, all scores for that row are recomputed exactly.
    """

    ks: tuple[int, ...]
    last_wins: bool
    bordered: bool
    scale: np.ndarray = np.ones(1)
    signs: np.ndarray = np.zeros(1)

    def centred_on(self, totals: np.ndarray) -> ClusterAssigner:
        """Return a copy centred on the per-part ``totals``. Parts with a total of 0 are not centred."""
        return self._replace(
            scale=np.where(totals == 0, 1.0, np.abs(totals)), signs=np.sign(totals)
        )

    def __call__(
        self,
        ids: np.ndarray,
        weights: np.ndarray,
        totals: np.ndarray,
        parts: np.ndarray,
        masses: np.ndarray,
        run: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best cluster and its score for each row of the per-cluster ``weights``."""
        if len(ids) > (batch_size := max(1, _SCORE_BATCH_SIZE // self.ks[run])):
            batches = (
                slice(start, start + batch_size)
                for start in range(0, len(ids), batch_size)
            )
            results = (
                self(
                    ids[batch], weights[batch], totals[batch], parts[batch], masses, run
                )
                for batch in batches
            )
            return tuple(map(np.concatenate, zip(*results)))
        if len(self.scale) == 1:
            parts = np.zeros(1, np.intp)
        k = self.ks[run]
        tie_order = slice(k - 1, None, -1) if self.last_wins else slice(k)
        masses = (masses * self.signs[:, None])[parts, tie_order]
        best_idx, scaled_scores = _exact_argmax(
            weights[:, tie_order], self.scale[parts, None], totals[:, None], masses
        )
        labels = np.arange(k)[tie_order][best_idx]
        if self.bordered:
            labels[ids < 0] = max(self.ks)
        return labels, scaled_scores / self.scale[parts]

    def for_columns(
        self,
        ids: np.ndarray,
        weights: np.ndarray,
        old_labels: np.ndarray,
        row_masses: np.ndarray,
        run: int,
        sampled: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign columns. A sample is centred on its own marginals and relabels only columns with a positive score."""
        assigner = (
            self.centred_on(row_masses.sum(axis=1) * np.abs(self.signs))
            if sampled
            else self
        )
        labels, scores = assigner(
            ids, weights, weights.sum(axis=1), ids % len(self.scale), row_masses, run
        )
        return np.where(scores > 0, labels, old_labels) if sampled else labels, scores


def sum_cluster_weights(
    labels: np.ndarray, parts: np.ndarray, totals: np.ndarray, n_parts: int, k: int
) -> np.ndarray:
    """Sum row or column ``totals`` into an array indexed ``[part, label]``. Label ``k`` means unassigned."""
    return (
        np.bincount(parts * (k + 1) + labels, totals, n_parts * (k + 1))
        .astype(float)
        .reshape(n_parts, k + 1)
    )


def _exact_argmax(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and value of the first maximum of ``a * b - c * d`` in each row."""
    approx = a * b
    approx -= c * d
    row_idx = np.arange(len(approx))
    best_idx = approx.argmax(axis=1)
    maxima, approx[row_idx, best_idx] = approx[row_idx, best_idx], -np.inf
    tolerance = ROUNDING_TOLERANCE * (
        np.abs(maxima) + np.abs(c[:, 0]) * np.abs(d).max(axis=1)
    )
    if len(
        near_ties := np.flatnonzero(
            approx[row_idx, approx.argmax(axis=1)] > maxima - tolerance
        )
    ):
        rounded, residual = product_difference(
            *(np.broadcast_to(term, approx.shape)[near_ties] for term in (a, b, c, d))
        )
        maxima[near_ties] = rounded.max(axis=1)
        best_idx[near_ties] = np.where(
            rounded == maxima[near_ties, None], residual, -np.inf
        ).argmax(axis=1)
    return best_idx, maxima


class RowSample(NamedTuple):
    """The fraction of rows a sweep trains on (``share``) and a disjoint holdout that it only scores (``probe_share``).

    For a given seed, a larger sample contains every smaller one, and the holdout (probe) set stays the same.
    """

    share: float
    probe_share: float
    seed: int

    def masks(self, row_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        draws = hash_to_uniform(row_ids, self.seed)
        return draws < self.share, draws > 1 - self.probe_share


class SweepStats(NamedTuple):
    """Per-fit statistics for one sweep. Masses are the total weight in each cluster, indexed ``[run, part, g]``.

    After a sampled sweep, ``sampling[run]`` holds the sample's row count and the sum of the holdout rows' best scores.
    """

    row_masses: np.ndarray
    within_after_rows: np.ndarray
    within_after_cols: np.ndarray
    cols_moved: np.ndarray
    sampling: np.ndarray


class Sweeper(Protocol):
    """Holds the matrix and the current labels, and updates the labels one sweep at a time."""

    totals: np.ndarray
    col_masses: np.ndarray

    def prepare(self) -> None:
        """Partition the matrix, and compute the per-part ``totals`` and the ``col_masses`` for the initial labels."""

    def sweep(self, active: np.ndarray, sample: RowSample | None = None) -> SweepStats:
        """Relabel the rows (or a sample) and then the columns of the ``active`` fits, and update ``col_masses``."""

    def row_labels(self, runs: list[int]) -> DataFrame:
        """Return ``(run, id, label, score)`` for every row. Valid until the next sweep."""

    def col_labels(self, runs: list[int]) -> DataFrame:
        """Return ``(run, id, label, score, total)`` for every column. Valid until the next sweep."""

    def close(self) -> None:
        """Release caches and temporary files."""
