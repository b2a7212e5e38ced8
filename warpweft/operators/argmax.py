"""Row-wise argmax of a sparse matrix, and conversion between labels and one-hot matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from warpweft.functions.labels import TieBreak, label_or_null
from warpweft.matrix import SparseMatrix
from warpweft.operators.joins import lookup_join
from warpweft.operators.numbering import number_rows
from warpweft.storage import checkpoint


def row_argmax(matrix: SparseMatrix) -> DataFrame:
    """Return ``(i, max_value, first_j, last_j)``: each row's maximum and the first and last columns containing it.

    Missing cells are treated as 0.
    """
    cells = checkpoint(matrix.cells)
    candidates = cells.unionByName(
        _outermost_non_negative(matrix, cells.filter("v < 0"))
    )
    # The bitwise complement reverses the order of ids and, unlike negation, cannot overflow.
    row_maxima = candidates.groupBy("i").agg(
        expr("max(struct(v, ~j AS flipped)) AS first"),
        expr("max(struct(v, j)) AS last"),
    )
    return row_maxima.selectExpr(
        "i", "last.v AS max_value", "~first.flipped AS first_j", "last.j AS last_j"
    )


def _outermost_non_negative(
    matrix: SparseMatrix, negative_cells: DataFrame
) -> DataFrame:
    """Return a zero entry at each row's first and last non-negative column.

    Such a column is at an end of the axis or adjacent to a negative cell, so only those positions are checked.
    """
    n_cols = matrix.cols.size
    positions = number_rows(matrix.cols.ids, ["id"], "place")
    adjacent = matrix.cols.join(negative_cells, "j", positions).select(
        "i", "place", expr("explode(array(-1, 0, 1))")
    )
    adjacent = adjacent.selectExpr("i", "place + col AS place", "col = 0 AS taken")
    boundaries = matrix.rows.ids.selectExpr(
        "id AS i", f"explode(array(0L, {n_cols - 1}L)) AS place", "false AS taken"
    )
    candidates = adjacent.unionByName(boundaries).filter(
        col("place").between(0, n_cols - 1)
    )
    non_negative = (
        candidates.groupBy("i", "place")
        .agg(F.max("taken").alias("taken"))
        .filter("NOT taken")
    )
    outermost = non_negative.groupBy("i").agg(
        explode(array(F.min("place"), F.max("place"))).alias("place")
    )
    with_col_ids = lookup_join(
        outermost,
        positions,
        "place",
        max_rows=n_cols,
        hot=lambda: dict.fromkeys([0, n_cols - 1], matrix.rows.size),
    )
    return with_col_ids.selectExpr("i", "id AS j", "0D AS v")


def indicator_entries(labels: DataFrame, k: int) -> DataFrame:
    """One-hot encode ``labels`` as matrix entries, skipping ids without a valid label."""
    valid_df = labels.filter(label_or_null(k).isNotNull())
    return valid_df.selectExpr("id AS i", "bigint(label) AS j", "1D AS v")


def indicator_matrix(labels: DataFrame, k: int) -> SparseMatrix:
    """Build the one-hot matrix with a row for each id in ``labels`` and a column for each cluster."""
    return SparseMatrix.declared(
        indicator_entries(labels, k), labels.select("id"), labels.sparkSession.range(k)
    )


def labels_from_indicator(matrix: SparseMatrix) -> DataFrame:
    """Decode an ``indicator_matrix`` into ``(id, label)``. Rows without a positive cell get a null label."""
    positive_by_row = matrix.cells.filter("v > 0").groupBy(col("i").alias("id"))
    return matrix.rows.complete(
        positive_by_row.agg(expr("int(max_by(j, (v, j))) AS label"))
    )


def labels_from_matrix(
    matrix: SparseMatrix, tie_break: TieBreak = TieBreak.LAST
) -> DataFrame:
    """Decode a score matrix with one column per cluster into ``(id, label)``. Missing cells score 0."""
    return row_argmax(matrix).selectExpr(
        "i AS id", f"int({TieBreak(tie_break)}_j) AS label"
    )
