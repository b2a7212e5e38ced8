"""Reindexing of matrix rows and columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from warpweft.matrix import Axis, SparseMatrix, filter_finite_entries, nonzero_cells
from warpweft.operators.joins import lookup_join
from warpweft.operators.numbering import number_rows
from warpweft.operators.scoring import nullify_invalid_labels
from warpweft.storage import checkpoint


class ReindexedMatrix(NamedTuple):
    """Nonzero cells ``(i, j, new_i, new_j, v)``, with the id mappings ``(i, new_i)`` and ``(j, new_j)``."""

    cells: DataFrame
    row_map: DataFrame
    col_map: DataFrame
    n_rows: int
    n_cols: int


def compact_ids(entries: DataFrame) -> ReindexedMatrix:
    """Map the ids that have a nonzero cell to contiguous zero-based indices, in ascending order."""
    cells = checkpoint(nonzero_cells(filter_finite_entries(entries)))
    row_map = number_rows(cells.select("i").distinct(), ["i"], "new_i")
    col_map = number_rows(cells.select("j").distinct(), ["j"], "new_j")
    n_rows, n_cols = row_map.count(), col_map.count()
    cells = lookup_join(
        lookup_join(cells, row_map, "i", max_rows=n_rows), col_map, "j", max_rows=n_cols
    )
    return ReindexedMatrix(
        cells.select("i", "j", "new_i", "new_j", "v"), row_map, col_map, n_rows, n_cols
    )


def order_by_cluster(
    matrix: SparseMatrix, row_labels: DataFrame, col_labels: DataFrame, k: int
) -> ReindexedMatrix:
    """Reorder rows and columns by cluster, so that co-clusters form diagonal blocks. Unlabelled ids sort last."""

    def build_id_map(axis: Axis, labels: DataFrame, output_col: str) -> DataFrame:
        axis_labels = axis.complete(nullify_invalid_labels(labels, k))
        return number_rows(
            axis_labels, [asc_nulls_last("label"), "id"], output_col
        ).drop("label")

    row_map = build_id_map(matrix.rows, row_labels, "new_i")
    col_map = build_id_map(matrix.cols, col_labels, "new_j")
    cells = matrix.cols.join(
        matrix.rows.join(nonzero_cells(matrix.stored), "i", row_map), "j", col_map
    )
    return ReindexedMatrix(
        cells.select("i", "j", "new_i", "new_j", "v"),
        row_map.withColumnRenamed("id", "i"),
        col_map.withColumnRenamed("id", "j"),
        matrix.rows.size,
        matrix.cols.size,
    )
