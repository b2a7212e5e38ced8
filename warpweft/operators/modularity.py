"""Element-wise computation of the modularity matrix ``B = A - r c' / N``.

``r`` and ``c`` are the row and column sums of ``A`` and ``N`` is its total, so ``r c' / N`` is the expected
weight of each cell if rows and columns were independent. ``B`` is dense, so it is materialised only for
export, never for scoring or fitting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    struct,
    try_element_at,
    xxhash64,
)

from warpweft.functions.numeric import double_array
from warpweft.matrix import SparseMatrix, nonzero_cells
from warpweft.operators.algebra import col_sums, grand_total, row_sums
from warpweft.operators.joins import lookup_join
from warpweft.operators.vectors import filter_complete_vectors, entries_from_dense
from warpweft.partitioning import task_count
from warpweft.storage import checkpoint

# Dense rows are generated in bands (hash buckets) of about this many columns. Tasks are sized by output cell count.
_BAND_COLUMNS = 512
_MIN_TASK_CELLS = 25_000
MAX_TASK_CELLS = 8_000_000


def require_centrable(total: float) -> None:
    if total == 0 or not math.isfinite(total):
        raise ValueError(f"a matrix whose total is {total:g} cannot be centred")


def _compare(cells: DataFrame, observed: Column, total: float) -> DataFrame:
    """Compute expected and excess weights. Dividing last gives exactly 0 when integer weights match the expectation."""
    product = col("row_sum") * col("col_sum")
    expected = product / total
    excess = (total * observed - product) / total
    return cells.select(
        "i",
        "j",
        observed.alias("observed"),
        expected.alias("expected"),
        excess.alias("excess"),
    )


def _compute_marginals(matrix: SparseMatrix) -> tuple[DataFrame, DataFrame, float]:
    col_totals = checkpoint(col_sums(matrix).withColumnRenamed("total", "col_sum"))
    total = grand_total(col_totals, "col_sum")
    require_centrable(total)
    return row_sums(matrix).withColumnRenamed("total", "row_sum"), col_totals, total


def stored_cell_excess(matrix: SparseMatrix) -> DataFrame:
    """Return ``(i, j, observed, expected, excess)`` for the nonzero cells of ``A`` only."""
    row_totals, col_totals, total = _compute_marginals(matrix)
    cells = matrix.cols.join(
        matrix.rows.join(nonzero_cells(matrix.stored), "i", row_totals), "j", col_totals
    )
    return _compare(cells, col("v"), total)


def all_cell_excess(
    matrix: SparseMatrix, band_columns: int = _BAND_COLUMNS
) -> DataFrame:
    """Return ``(i, j, observed, expected, excess)`` for every cell, including those not stored in ``A``.

    Columns are hashed into bands. Each (row, band) pair is joined to that band's column sums and its own stored
    cells, then exploded after the last shuffle, so the dense result is never shuffled.
    """
    row_totals, col_totals, total = _compute_marginals(matrix)
    n_bands = math.ceil(matrix.cols.size / band_columns)
    n_partitions = task_count(
        matrix.spark,
        matrix.rows.size * matrix.cols.size,
        _MIN_TASK_CELLS,
        MAX_TASK_CELLS,
    )
    band = pmod(xxhash64("j"), lit(n_bands)).alias("band")
    bands = col_totals.withColumnRenamed("id", "j").groupBy(band)
    bands = bands.agg(collect_list(struct("j", "col_sum")).alias("band_cols"))
    stored = (
        matrix.cells.select("*", band)
        .repartition(n_partitions, "i", "band")
        .groupBy("i", "band")
    )
    stored = stored.agg(
        map_from_entries(collect_list(struct("j", "v"))).alias("stored")
    )

    row_bands = row_totals.selectExpr(
        "id AS i", "row_sum", f"explode(sequence(0L, {n_bands - 1}L)) AS band"
    )
    row_bands = row_bands.repartition(n_partitions, "i", "band").join(
        stored.hint("merge"), ["i", "band"], "left"
    )
    row_bands = lookup_join(
        row_bands, bands, "band", max_rows=n_bands, payload_bytes=32 * band_columns
    )
    cells = row_bands.select("i", "row_sum", "stored", inline("band_cols"))
    return _compare(cells, coalesce(try_element_at("stored", "j"), lit(0.0)), total)


def modularity_matrix(matrix: SparseMatrix) -> DataFrame:
    """Return ``(i, j, v)`` for every cell of ``B`` that is not exactly 0."""
    return all_cell_excess(matrix).selectExpr("i", "j", "excess AS v").filter("v != 0")


def expected_weights(vectors: DataFrame, width: int) -> DataFrame:
    """Return ``r c' / N`` as ``(i, j, expected)`` for a tall matrix stored as ``(i, vec)``.

    Rows that do not contain exactly ``width`` finite values are ignored.
    """
    valid_df = filter_complete_vectors(vectors, width)
    sums_by_col = dict(entries_from_dense(valid_df).groupBy("j").sum("v").collect())
    total = math.fsum(sums_by_col.values())
    require_centrable(total)
    col_sums_array = double_array(sums_by_col.get(j, 0.0) for j in range(width))
    row_totals = valid_df.select(
        "i", aggregate("vec", lit(0.0), lambda acc, x: acc + x).alias("row_sum")
    )
    cells = row_totals.select(
        "i", "row_sum", posexplode(col_sums_array).alias("j", "col_sum")
    )
    return cells.select(
        "i",
        col("j").cast("long"),
        (col("row_sum") * col("col_sum") / total).alias("expected"),
    )
