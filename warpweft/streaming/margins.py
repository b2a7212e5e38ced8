"""Streaming job that incrementally updates row and column sums."""

from __future__ import annotations

from pyspark.sql import DataFrame

from warpweft.frames import union_with_side_column
from warpweft.matrix import SparseMatrix
from warpweft.operators.algebra import col_sums, row_sums
from warpweft.streaming.job import CountUpdateStream


class MarginalSumStream(CountUpdateStream):
    """Maintains the marginal sums used for centring, initialised from ``matrix``, along with update counts."""

    schema = "side string, id long, total double, n_updates long"
    keys = ("side", "id")

    def __init__(self, base_path: str, matrix: SparseMatrix):
        super().__init__(base_path, matrix.rows.ids, matrix.cols.ids)
        sums_df = union_with_side_column(row=row_sums(matrix), col=col_sums(matrix))
        self.table.initialise(sums_df.selectExpr("*", "0L AS n_updates"))

    def merge(self, accepted_df: DataFrame, version: int) -> None:
        unpivot_expr = "stack(2, 'row', i, 'col', j) AS (side, id)"
        self.table.add(
            version,
            accepted_df.selectExpr(unpivot_expr, "v AS total", "1L AS n_updates"),
        )
