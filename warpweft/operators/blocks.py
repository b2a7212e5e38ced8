"""Metrics over the blocks formed by the row and column clusters of a labelled matrix.

Spark aggregates the entries to one sum per pair of clusters; the rest is computed on the driver from that k x k table.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from warpweft.frames import create_small_df, union_with_side_column
from warpweft.matrix import SparseMatrix
from warpweft.operators.modularity import require_centrable
from warpweft.operators.scoring import nullify_invalid_labels


def excess_weight(
    observed: float,
    row_masses: Iterable[float],
    col_masses: Iterable[float],
    total: float,
) -> Fraction:
    """Return observed minus expected block weight, using exact arithmetic to avoid rounding errors on large sums."""
    expected = sum(
        Fraction(r) * Fraction(c) for r, c in zip(row_masses, col_masses, strict=True)
    )
    return Fraction(observed) - expected / Fraction(total)


class BlockWeights:
    """The total weight per pair of clusters. The last row and column represent unassigned ids."""

    def __init__(self, blocks: Iterable[Row], k: int):
        self.k = k
        self.weights = np.zeros((k + 1, k + 1))
        for block in blocks:
            self.weights[block.row_label, block.col_label] = block.weight
        self.total = float(self.weights.sum())
        self.row_masses = self.weights.sum(axis=1)[:k]
        self.col_masses = self.weights.sum(axis=0)[:k]

    def excess(self, g: int, h: int) -> Fraction:
        require_centrable(self.total)
        return excess_weight(
            self.weights[g, h], [self.row_masses[g]], [self.col_masses[h]], self.total
        )

    @property
    def criterion(self) -> float:
        return float(sum(self.excess(g, g) for g in range(self.k)))


def join_entry_labels(
    matrix: SparseMatrix, row_labels: DataFrame, col_labels: DataFrame, k: int
) -> DataFrame:
    """Join the entries to their ``row_label`` and ``col_label``. Unassigned ids get the label ``k``."""
    entries = matrix.annotated(
        nullify_invalid_labels(row_labels, k, "row_label"),
        nullify_invalid_labels(col_labels, k, "col_label"),
    )
    return entries.fillna(k, ["row_label", "col_label"])


def _block_weights(
    matrix: SparseMatrix, row_labels: DataFrame, col_labels: DataFrame, k: int
) -> BlockWeights:
    blocks = join_entry_labels(matrix, row_labels, col_labels, k).groupBy(
        "row_label", "col_label"
    )
    return BlockWeights(blocks.agg(F.sum("v").alias("weight")).collect(), k)


def block_summary(
    matrix: SparseMatrix, row_labels: DataFrame, col_labels: DataFrame, k: int
) -> DataFrame:
    """Return each of the k * k blocks' observed ``weight`` and its ``excess`` over that expected under independence."""
    blocks = _block_weights(matrix, row_labels, col_labels, k)
    rows = [
        (g, h, blocks.weights[g, h], float(blocks.excess(g, h)))
        for g, h in np.ndindex(k, k)
    ]
    return create_small_df(
        matrix.spark, rows, "row_label int, col_label int, weight double, excess double"
    )


def criterion(
    matrix: SparseMatrix, row_labels: DataFrame, col_labels: DataFrame, k: int
) -> DataFrame:
    """Return a single row with the diagonal blocks' excess weight, the matrix total and their ratio (modularity)."""
    blocks = _block_weights(matrix, row_labels, col_labels, k)
    row = (blocks.criterion, blocks.total, blocks.criterion / blocks.total)
    return create_small_df(
        matrix.spark, [row], "criterion double, total double, modularity double"
    )


def cluster_profile(
    matrix: SparseMatrix, row_labels: DataFrame, col_labels: DataFrame, k: int
) -> DataFrame:
    """Return the size, density, weight and modularity contribution of each diagonal block."""
    # Only diagonal blocks need cell counts, so the others are aggregated map-side before the first shuffle.
    cell_keys = [
        expr(f"IF(row_label = col_label AND row_label < {k}, {index_col}, 0)")
        for index_col in "ij"
    ]
    entries = join_entry_labels(matrix, row_labels, col_labels, k)
    cells = entries.groupBy("row_label", "col_label", *cell_keys).agg(
        F.sum("v").alias("v")
    )
    agg_exprs = [F.sum("v").alias("weight"), count_if(col("v") != 0).alias("cells")]
    block_stats = cells.groupBy("row_label", "col_label").agg(*agg_exprs).collect()
    blocks = BlockWeights(block_stats, k)
    cell_counts = {
        block.row_label: block.cells
        for block in block_stats
        if block.row_label == block.col_label
    }

    assignments = union_with_side_column(
        row=matrix.rows.complete(nullify_invalid_labels(row_labels, k)),
        col=matrix.cols.complete(nullify_invalid_labels(col_labels, k)),
    )
    sizes = {
        (side, label): n
        for side, label, n in assignments.groupBy("side", "label").count().collect()
    }

    def build_profile_row(g: int) -> tuple:
        n_rows = sizes.get(("row", g), 0)
        n_cols = sizes.get(("col", g), 0)
        n_cells = cell_counts.get(g, 0)
        density = n_cells / (n_rows * n_cols) if n_rows and n_cols else None
        modularity = float(blocks.excess(g, g)) / blocks.total
        return g, n_rows, n_cols, n_cells, density, blocks.weights[g, g], modularity

    schema = "label int, n_rows long, n_cols long, cells long, density double, weight double, modularity double"
    return create_small_df(matrix.spark, map(build_profile_row, range(k)), schema)
