"""Faster fitting by progressive sampling: the early sweeps, where most labels change, use only a fraction of the rows.

The matrix is partitioned once. The sample doubles with every sweep, up to a limit, while the criterion keeps improving
on a holdout set (the *probe*) that is never sampled. A full sweep then labels everything, and is repeated while it still
yields a significant gain, as happens after a small or unrepresentative sample. The same rule applies at every matrix size.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from warpweft.clustering.model import CoClustering
from warpweft.clustering.problem import RowSample
from warpweft.clustering.settings import FitSettings
from warpweft.clustering.sweeps import SweepRunner, to_single_run_labels
from warpweft.functions.labels import DEFAULT_SEED
from warpweft.matrix import SparseMatrix

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SamplingSettings:
    """Row fractions for the first sample, the largest sample and the holdout set, plus stopping thresholds.

    Sampling stops once a sweep's relative gain in the holdout criterion is at most ``probe_gain``. The fit stops once
    the relative gain in the criterion from a full sweep's column update is at most ``final_gain``.
    """

    first_share: float = 0.1
    max_share: float = 0.4
    probe_share: float = 0.1
    probe_gain: float = 0.1
    final_gain: float = 0.02
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 < self.first_share <= self.max_share <= 1 - self.probe_share < 1:
            raise ValueError(
                f"shares must be positive, and the largest sample must leave room for the probe: {self}"
            )


class SampledFit(NamedTuple):
    """Result of a sampled fit.

    The model's history covers only the full sweeps. ``sampled_rows`` is the size of the last and largest sample.
    """

    model: CoClustering
    sampled_rows: int
    probe_criteria: list[float]


def fit_on_sample(
    matrix: SparseMatrix,
    settings: FitSettings,
    start: DataFrame,
    sampling: SamplingSettings = SamplingSettings(),
) -> SampledFit:
    """Co-cluster ``matrix`` from the initial column labels ``start``. ``max_iterations`` limits each of the two phases."""
    with SweepRunner(matrix, to_single_run_labels(start), settings) as runner:
        fraction, probe_criteria = sampling.first_share, []
        for _ in range(settings.max_iterations + 1):
            sampled_rows, criterion = runner.step_on_sample(
                RowSample(fraction, sampling.probe_share, sampling.seed)
            )
            log.info(
                "sweep on %d rows, from a criterion of %.6f on the probe",
                sampled_rows,
                criterion,
            )
            fraction, probe_criteria = min(2 * fraction, sampling.max_share), [
                *probe_criteria,
                criterion,
            ]
            if len(probe_criteria) > 1 and criterion - probe_criteria[
                -2
            ] <= sampling.probe_gain * abs(criterion):
                break

        progress = runner.progress[0, 0]
        while not runner.finished:
            runner.step()
            if progress.final_criterion - progress.criteria[
                -1
            ] <= sampling.final_gain * abs(progress.final_criterion):
                break
        log.info(
            "%d rows sampled; modularity on all rows %s",
            sampled_rows,
            progress.modularity,
        )
        return SampledFit(
            CoClustering.from_sweeps(runner), sampled_rows, probe_criteria
        )
