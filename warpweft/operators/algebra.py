"""Slices, sums and other single-pass operations on sparse matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from warpweft.functions.numeric import sum_or_zero
from warpweft.matrix import SparseMatrix, nonzero_cells
from warpweft.storage import checkpoint


def first_rows(entries: DataFrame, n_rows: int) -> DataFrame:
    """Return the entries of rows 0 to ``n_rows - 1``. The predicate is pushed down to the scan."""
    return entries.filter(col("i").between(0, n_rows - 1))


def scale(entries: DataFrame, factor: float) -> DataFrame:
    return entries.withColumn("v", col("v") * factor)


def grand_total(df: DataFrame, value_col: str = "v") -> float:
    return df.agg(sum_or_zero(value_col)).first()[0]


def add(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add two tables of entries element-wise and return the nonzero cells."""
    return nonzero_cells(left.unionByName(right))


def row_sums(matrix: SparseMatrix, factor: float = 1.0) -> DataFrame:
    """Return ``(id, total)`` with each row's sum times ``factor``, or 0 for an empty row."""
    entries = matrix.cols.restrict(matrix.stored, "j")
    sums = entries.groupBy(col("i").alias("id")).agg(
        (F.sum("v") * factor).alias("total")
    )
    return matrix.rows.complete(sums).fillna({"total": 0.0})


def col_sums(matrix: SparseMatrix, factor: float = 1.0) -> DataFrame:
    return row_sums(matrix.transposed(), factor)


def centring_row_sums(matrix: SparseMatrix) -> DataFrame:
    """Return ``(id, total, scaled)``. ``scaled`` is the row sum times -1/N, or null if the grand total N is 0."""
    sums = checkpoint(row_sums(matrix))
    return sums.withColumn(
        "scaled", try_divide(0.0 - col("total"), lit(grand_total(sums, "total")))
    )


def trace(matrix: SparseMatrix) -> DataFrame:
    """Return a single row with the sum of the diagonal."""
    diagonal = SparseMatrix(matrix.stored.filter("i = j"), matrix.rows, matrix.cols)
    return diagonal.entries.agg(sum_or_zero("v").alias("trace"))


def describe_matrix(matrix: SparseMatrix, n_source_rows: int) -> DataFrame:
    """Return a single row of exact summary statistics. ``n_source_rows`` is the source table's row count."""
    cells = matrix.entries.groupBy("i", "j").agg(
        count("*").alias("entries"), F.sum("v").alias("total")
    )
    axis_ids = expr(
        "inline(array(struct(true AS is_row, i AS id), struct(false AS is_row, j AS id)))"
    )
    stats_by_id = (
        cells.select(axis_ids, "entries", "total")
        .groupBy("is_row", "id")
        .agg(
            count("*").alias("cells"),
            F.sum("entries").alias("entries"),
            F.sum("total").alias("total"),
        )
    )
    counts = stats_by_id.selectExpr(
        "coalesce(sum(entries) FILTER (WHERE is_row), 0) AS entries",
        "coalesce(sum(cells) FILTER (WHERE is_row), 0) AS cells",
        "count_if(is_row) AS used_rows",
        "count_if(NOT is_row) AS used_cols",
        "coalesce(sum(total) FILTER (WHERE is_row), 0D) AS total",
    )
    return counts.select(
        lit(matrix.rows.size).cast("long").alias("n_rows"),
        lit(matrix.cols.size).cast("long").alias("n_cols"),
        "entries",
        (n_source_rows - col("entries")).alias("ignored"),
        "cells",
        "used_rows",
        "used_cols",
        "total",
    )
