"""Exact PCA of a tall matrix stored as ``(i, vec)`` rows.

Spark aggregates the rows into a second-moment matrix in one pass; only that small square matrix is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from warpweft.frames import create_small_df
from warpweft.operators.vectors import filter_complete_vectors
from warpweft.packing import Batches, from_list_array, sum_over_batches, to_list_array

# The covariance matrix takes 32 MB at this width.
MAX_WIDTH = 2_048


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model. ``loadings`` has one orthonormal column per component, ordered by descending variance."""

    means: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``(component, variance, variance_share, loadings)``, with components numbered from 1."""
        rows = [
            (
                component,
                variance,
                variance / self.total_variance if self.total_variance else None,
                loadings,
            )
            for component, (variance, loadings) in enumerate(
                zip(self.variances, self.loadings.T.tolist()), start=1
            )
        ]
        return create_small_df(
            spark,
            rows,
            "component int, variance double, variance_share double, loadings array<double>",
        )

    def project(self, vectors: DataFrame) -> DataFrame:
        """Return ``(i, scores, residual)``: each centred row's component scores and squared reconstruction error."""
        means, loadings = self.means, self.loadings

        def project_batches(batches: Batches) -> Batches:
            for batch in batches:
                centred = from_list_array(batch["vec"], len(means)) - means
                scores = centred @ loadings
                residual = np.square(centred - scores @ loadings.T).sum(axis=1)
                yield pa.record_batch(
                    {
                        "i": batch["i"],
                        "scores": to_list_array(scores),
                        "residual": residual,
                    }
                )

        valid_df = filter_complete_vectors(vectors, len(means)).filter(
            lit(len(self.variances) > 0)
        )
        return valid_df.mapInArrow(
            project_batches, "i long, scores array<double>, residual double"
        )


def principal_components(
    vectors: DataFrame, width: int, n_components: int
) -> PrincipalComponents:
    """Compute the leading eigenvectors of the sample covariance matrix.

    Rows without exactly ``width`` finite values are ignored. Returns no components if fewer than two rows remain.
    """
    if width > MAX_WIDTH:
        raise ValueError(
            f"{width} columns are too many for a full covariance; use wide_principal_components"
        )
    valid_df = filter_complete_vectors(vectors, width).select("vec")
    first_rows = valid_df.take(2)
    if len(first_rows) < 2:
        return PrincipalComponents(
            np.zeros(width), np.zeros((width, 0)), np.zeros(0), 0.0
        )

    # Shift the data by one of its rows to avoid catastrophic cancellation when column means are large.
    origin = np.array(first_rows[0].vec)
    moments = _second_moments(valid_df, origin)
    n, sums = moments[-1, -1], moments[-1, :-1]
    covariance = (moments[:-1, :-1] - np.outer(sums, sums) / n) / (n - 1)

    variances, loadings = np.linalg.eigh(covariance)
    variances = variances[::-1][:n_components]
    loadings = loadings[:, ::-1][:, :n_components]
    # Eigenvector signs are arbitrary; make the largest-magnitude element positive for reproducibility.
    loadings *= np.sign(
        loadings[np.abs(loadings).argmax(axis=0), np.arange(len(variances))]
    )
    return PrincipalComponents(
        origin + sums / n, loadings, variances.clip(min=0), covariance.trace()
    )


def _second_moments(vectors: DataFrame, origin: np.ndarray) -> np.ndarray:
    """Compute ``X' X``, where ``X`` is the vectors minus ``origin`` with a column of ones appended."""
    size = len(origin) + 1

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        shifted = np.column_stack(
            [from_list_array(batch["vec"], size - 1) - origin, np.ones(batch.num_rows)]
        )
        return shifted.T @ shifted

    return sum_over_batches(vectors, compute_batch_moments, (size, size))
