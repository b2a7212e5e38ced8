"""Scoring of rows against column clusters, without materialising the modularity matrix.

Let ``S`` be a row's weight in a cluster, ``r`` the row sum, ``C`` the cluster's weight over all rows and
``N`` the grand total. The row's modularity cells in that cluster then sum to ``S - r C / N``. Clusters are
compared on ``N S - r C``. The four sums are exact for integer weights, and the products are computed exactly when the
top two clusters are close, so ties do not depend on the magnitude of the total or on Spark's summation order. To score
columns, pass the transposed matrix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
    zip_with,
)

from warpweft.functions.labels import (
    TieBreak,
    argmax,
    label_or_null,
    validate_num_clusters,
)
from warpweft.functions.numeric import double_array, generate_array, zeros
from warpweft.functions.portable import ROUNDING_TOLERANCE, product_difference
from warpweft.matrix import SparseMatrix
from warpweft.operators.modularity import require_centrable
from warpweft.operators.vectors import sum_by_position
from warpweft.storage import checkpoint


@dataclass(frozen=True)
class ClusterScorer:
    """Computes cluster scores from ``(total, vec)``, a row's sum and its weight per cluster.

    ``scale`` is ``|N|`` and ``masses`` holds each cluster's ``C`` times the sign of ``N``.
    """

    k: int
    scale: Column
    masses: Column

    @classmethod
    def centred(cls, total: float, masses: Sequence[float]) -> ClusterScorer:
        require_centrable(total)
        sign = math.copysign(1.0, total)
        return cls(
            len(masses), lit(abs(total)), double_array(sign * mass for mass in masses)
        )

    @classmethod
    def uncentred(cls, k: int) -> ClusterScorer:
        return cls(k, lit(1.0), zeros(k))

    @classmethod
    def from_columns(cls, col_totals: DataFrame, k: int) -> ClusterScorer:
        """Build a centred scorer from the ``(label, total)`` weights of both labelled and unlabelled columns."""
        masses = dict(col_totals.groupBy(label_or_null(k)).sum("total").collect())
        return cls.centred(
            math.fsum(masses.values()), [masses.get(g, 0.0) for g in range(k)]
        )

    def _scaled(self, weights: DataFrame) -> DataFrame:
        with_constants = weights.withColumns(
            {"_scale": self.scale, "_masses": self.masses}
        )
        return with_constants.withColumn(
            "_scaled",
            generate_array(self.k, "_scale * vec[{0}] - total * _masses[{0}]"),
        )

    def score(self, weights: DataFrame) -> DataFrame:
        """Add a ``scores`` array column with one element per cluster."""
        return self._scaled(weights).select(
            *weights.columns,
            generate_array(self.k, "_scaled[{0}] / _scale").alias("scores"),
        )

    def assign(self, weights: DataFrame, tie: TieBreak) -> DataFrame:
        """Add the best ``label`` and its ``score``. Clusters in which a row has no entries are also candidates."""
        magnitude = "abs(array_max(_scaled)) + abs(total) * greatest(array_max(_masses), -array_min(_masses))"
        is_near_tie = expr(
            f"get(sort_array(_scaled, false), 1) > array_max(_scaled) - {ROUNDING_TOLERANCE!r}D * ({magnitude})"
        )
        scaled = self._scaled(weights).withColumn(
            "_exact", when(is_near_tie, _exact_scores())
        )
        label = coalesce(argmax("_exact", tie), argmax("_scaled", tie))
        score = expr("coalesce(array_max(_exact).nearest, array_max(_scaled)) / _scale")
        return scaled.select(
            *weights.columns, label.alias("label"), score.alias("score")
        )

    def challenge(self, weights: DataFrame, tie: TieBreak) -> DataFrame:
        """Add ``best_label`` and its ``gain`` over the current ``label``. The gain is 0 only for exactly equal scores."""
        scaled = (
            self._scaled(weights)
            .withColumn("_exact", _exact_scores())
            .withColumn("_best", array_max("_exact"))
        )
        gain = "(_best.nearest - _exact[label].nearest) + (_best.remainder - _exact[label].remainder)"
        new_columns = argmax("_exact", tie).alias("best_label"), expr(
            f"({gain}) / _scale AS gain"
        )
        return scaled.select(*weights.columns, *new_columns)


def _exact_scores() -> Column:
    def exact_score(weight: Column, mass: Column) -> Column:
        nearest, remainder = product_difference(
            weight, col("_scale"), col("total"), mass
        )
        return struct(nearest.alias("nearest"), remainder.alias("remainder"))

    return zip_with("vec", "_masses", exact_score)


def nullify_invalid_labels(
    labels: DataFrame, k: int, output_col: str = "label"
) -> DataFrame:
    """Return ``(id, output_col)``, replacing any label that is not one of the ``k`` clusters with null."""
    validate_num_clusters(k)
    return labels.select("id", label_or_null(k).alias(output_col))


def sum_row_weights_by_cluster(
    matrix: SparseMatrix, col_labels: DataFrame, k: int, center: bool
) -> tuple[DataFrame, ClusterScorer]:
    """Return ``(id, total, vec)`` per row, and a scorer. Row ids are checked after aggregation to save a join on entries."""
    entries = matrix.cols.restrict(
        matrix.stored, "j", nullify_invalid_labels(col_labels, k)
    ).withColumnRenamed("i", "id")
    weights = matrix.rows.complete(sum_by_position(entries, ["id"], "label", k))
    weights = weights.fillna({"total": 0.0}).withColumn(
        "vec", coalesce("vec", zeros(k))
    )
    if not center:
        return weights, ClusterScorer.uncentred(k)
    weights = checkpoint(weights)
    sums = weights.selectExpr(
        "coalesce(sum(total), 0D)", *(f"sum(vec[{g}])" for g in range(k))
    ).first()
    return weights, ClusterScorer.centred(sums[0], sums[1:])


def row_scores(
    matrix: SparseMatrix, col_labels: DataFrame, k: int, *, center: bool = True
) -> DataFrame:
    """Return ``(id, scores)`` with every row's score for each of the ``k`` clusters."""
    weights, scorer = sum_row_weights_by_cluster(matrix, col_labels, k, center)
    return scorer.score(weights).select("id", "scores")


def assign_rows(
    matrix: SparseMatrix,
    col_labels: DataFrame,
    k: int,
    *,
    center: bool = True,
    tie: TieBreak = TieBreak.LAST,
) -> DataFrame:
    """Return ``(id, label, score)`` with each row's best cluster, given the column labels."""
    weights, scorer = sum_row_weights_by_cluster(matrix, col_labels, k, center)
    return scorer.assign(weights, tie).select("id", "label", "score")


def assign_cols(
    matrix: SparseMatrix,
    row_labels: DataFrame,
    k: int,
    *,
    center: bool = True,
    tie: TieBreak = TieBreak.LAST,
) -> DataFrame:
    """Return ``(id, label, score)`` with each column's best cluster, given the row labels."""
    return assign_rows(matrix.transposed(), row_labels, k, center=center, tie=tie)


def find_misclassified_rows(
    matrix: SparseMatrix, row_labels: DataFrame, k: int
) -> DataFrame:
    """Return ``(id, label, best_label, gain)`` for labelled rows that score higher in another cluster.

    Each column is first assigned to its best cluster, given the row labels.
    """
    weights, scorer = sum_row_weights_by_cluster(
        matrix, assign_cols(matrix, row_labels, k), k, center=True
    )
    labelled_weights = weights.join(
        nullify_invalid_labels(row_labels, k).dropna(), "id"
    )
    return (
        scorer.challenge(labelled_weights, TieBreak.LAST)
        .select("id", "label", "best_label", "gain")
        .filter("gain > 0")
    )
