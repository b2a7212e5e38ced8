"""The sweep loop and its convergence check.

A sweep assigns each row to its best cluster given the column labels, then each column to its best cluster
given the new row labels. The criterion is the excess weight of the diagonal blocks, measured between those two
steps. It never decreases from one sweep to the next.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, lit, when

from warpweft.clustering.broadcast_sweeper import (
    BroadcastSweeper,
    can_broadcast_columns,
)
from warpweft.clustering.problem import FitProblem, RowSample, Sweeper
from warpweft.clustering.settings import FitSettings, Method
from warpweft.clustering.shuffle_sweeper import ShuffleSweeper
from warpweft.frames import create_small_df
from warpweft.functions.labels import label_or_null, validate_num_clusters
from warpweft.matrix import SparseMatrix
from warpweft.operators.blocks import excess_weight
from warpweft.operators.modularity import require_centrable

log = logging.getLogger(__name__)


@dataclass
class FitProgress:
    """The convergence state of one fit. Criteria are exact fractions, so rounding error cannot delay convergence.

    ``final_criterion`` is measured after the column update of the last sweep.
    """

    total: float
    criteria: list[Fraction] = field(default_factory=list)
    final_criterion: Fraction = Fraction(0)
    converged: bool = False

    @property
    def sweeps(self) -> int:
        return len(self.criteria)

    @property
    def modularity(self) -> float | None:
        return float(self.final_criterion) / self.total if self.total else None

    def history(self, spark: SparkSession) -> DataFrame:
        """Return ``(iteration, criterion, delta, converged)`` with one row per sweep."""
        deltas = [None] + [
            float(after - before)
            for before, after in zip(self.criteria, self.criteria[1:])
        ]
        rows = [
            (
                iteration,
                float(criterion),
                delta,
                self.converged and iteration == self.sweeps - 1,
            )
            for iteration, (criterion, delta) in enumerate(zip(self.criteria, deltas))
        ]
        return create_small_df(
            spark,
            rows,
            "iteration int, criterion double, delta double, converged boolean",
        )

    def to_json(self) -> dict:
        return {
            "total": self.total,
            "criteria": [str(criterion) for criterion in self.criteria],
            "final_criterion": str(self.final_criterion),
            "converged": self.converged,
        }

    @classmethod
    def from_json(cls, data: dict) -> FitProgress:
        criteria = [Fraction(criterion) for criterion in data["criteria"]]
        return cls(
            data["total"],
            criteria,
            Fraction(data["final_criterion"]),
            data["converged"],
        )


def to_single_run_labels(labels: DataFrame) -> DataFrame:
    """Convert ``(id, label)`` to the ``(id, labels)`` initial labels of a single run."""
    return labels.select("id", array("label").alias("labels"))


class SweepRunner:
    """Run one or more fits of a matrix in lockstep. Use as a context manager.

    ``initial_labels`` holds ``(id, labels)``: each column's initial cluster per run. A column that is missing, or
    whose label is null or out of range, starts unassigned. ``ks`` gives the number of clusters per run and
    defaults to one run with ``settings.k``. For ``parts`` and ``bordered``, see :mod:`warpweft.clustering.problem`. A
    part that cannot be centred is skipped, whereas a whole matrix that cannot be centred raises an error.
    """

    def __init__(
        self,
        matrix: SparseMatrix,
        initial_labels: DataFrame,
        settings: FitSettings,
        ks: Sequence[int] | None = None,
        parts: int | None = None,
        bordered: bool = False,
    ):
        ks = tuple(ks or [settings.k])
        validate_num_clusters(min(ks))
        valid_labels = array(
            *(label_or_null(k, f"labels[{run}]") for run, k in enumerate(ks))
        )
        if bordered:
            valid_labels = when(
                col("id") < 0, array_repeat(lit(max(ks)), len(ks))
            ).otherwise(valid_labels)
        # Use a sort-merge join: there is one record per column, and a broadcast would collect them all at full width.
        initial_labels = matrix.cols.complete(initial_labels.hint("merge")).select(
            "id", valid_labels.alias("labels")
        )
        self.settings = settings
        self.progress: dict[tuple[int, int], FitProgress] = {}
        self._whole_matrix = parts is None
        self._problem = FitProblem(
            matrix,
            initial_labels,
            ks,
            parts or 1,
            settings.center,
            settings.tie,
            bordered,
        )

    def __enter__(self) -> SweepRunner:
        problem = self._problem
        use_broadcast = (
            self.settings.method is not Method.BLOCK and can_broadcast_columns(problem)
        )
        log.info("column labels are %s", "broadcast" if use_broadcast else "shuffled")
        self._sweeper: Sweeper = (
            BroadcastSweeper(problem) if use_broadcast else ShuffleSweeper(problem)
        )
        try:
            self._sweeper.prepare()
            if problem.center and self._whole_matrix:
                require_centrable(self._sweeper.totals[0])
        except BaseException:
            self._sweeper.close()
            raise
        for run, part in np.ndindex(problem.runs, problem.parts):
            self.progress[run, part] = FitProgress(float(self._sweeper.totals[part]))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._sweeper.close()

    @property
    def finished(self) -> bool:
        return not any(map(self._is_active, self.progress.values()))

    def resume(self, saved_progress: FitProgress) -> None:
        """Resume a single fit whose column labels were passed as ``initial_labels``."""
        self.progress[0, 0] = saved_progress

    def finish(self) -> None:
        while not self.finished:
            self.step()

    def step(self) -> None:
        """Run one sweep of every active fit."""
        active = np.zeros((self._problem.runs, self._problem.parts), bool)
        for fit, progress in self.progress.items():
            active[fit] = self._is_active(progress)
        old_masses = self._sweeper.col_masses
        stats = self._sweeper.sweep(active)

        def compute_criterion(
            fit: tuple[int, int], within_weights: np.ndarray, col_masses: np.ndarray
        ) -> Fraction:
            if not self.settings.center:
                return Fraction(within_weights[fit])
            return excess_weight(
                within_weights[fit],
                stats.row_masses[fit],
                col_masses[fit],
                self.progress[fit].total,
            )

        for fit, progress in self.progress.items():
            if not active[fit]:
                continue
            self._record(
                fit, compute_criterion(fit, stats.within_after_rows, old_masses)
            )
            progress.final_criterion = compute_criterion(
                fit, stats.within_after_cols, self._sweeper.col_masses
            )
            if self._is_active(progress) and not stats.cols_moved[fit]:
                # No column label changed, so the next sweep would be identical. Record it without running it.
                self._record(fit, progress.criteria[-1])
                progress.converged = True

    def step_on_sample(self, sample: RowSample) -> tuple[int, float]:
        """Warm-start a single fit by updating its column labels from a row sample. This does not count as a sweep.

        Returns the number of sampled rows and the criterion of the probe rows under the labels before the update.
        """
        [(n_rows, criterion)] = self._sweeper.sweep(
            np.ones((1, 1), bool), sample
        ).sampling
        return int(n_rows), float(criterion)

    def row_labels(self, run: int | None = None) -> DataFrame:
        """Return ``(run, id, label, score)`` for one run or all runs. Materialize it before the next sweep or exit."""
        return self._sweeper.row_labels(self._runs(run))

    def col_labels(self, run: int | None = None) -> DataFrame:
        """Return column labels in the same format as ``row_labels``, plus each column's sum as ``total``."""
        return self._sweeper.col_labels(self._runs(run))

    def _runs(self, run: int | None) -> list[int]:
        return list(range(self._problem.runs)) if run is None else [run]

    def _is_active(self, progress: FitProgress) -> bool:
        can_run = progress.total != 0 or not self.settings.center
        return (
            can_run
            and not progress.converged
            and progress.sweeps <= self.settings.max_iterations
        )

    def _record(self, fit: tuple[int, int], criterion: Fraction) -> None:
        progress = self.progress[fit]
        log.info(
            "run %d, part %d, sweep %d: criterion %.6f",
            *fit,
            progress.sweeps,
            criterion,
        )
        if progress.criteria and self.settings.method is not Method.GRAPH:
            progress.converged = (
                abs(criterion - progress.criteria[-1]) <= self.settings.epsilon
            )
        progress.criteria.append(criterion)
