"""Streaming jobs that incrementally update stored matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from warpweft.matrix import SparseMatrix
from warpweft.sources.matrix_text import DeclaredShapes
from warpweft.streaming.job import CountUpdateStream, TableStream


class MatrixUpsertStream(CountUpdateStream):
    """Stores the nonzero cells of ``matrix`` and upserts micro-batches of count updates into them.

    New cells are inserted, existing cells are incremented and cells that reach 0 are deleted. Each update is
    applied once, even if it is redelivered in a later batch. Invalid updates are quarantined.
    """

    schema = "i long, j long, v double"
    keys = ("i", "j")

    def __init__(self, base_path: str, matrix: SparseMatrix):
        super().__init__(base_path, matrix.rows.ids, matrix.cols.ids)
        if not self.table.has_version(0):
            self.table.initialise(matrix.cells, matrix.rows.n_entries)

    def merge(self, accepted_df: DataFrame, version: int) -> None:
        self.table.add(
            version, accepted_df.select("i", "j", "v"), delete_if=col("v") == 0
        )


class MatrixIngestStream(TableStream):
    """Parses a stream of ``(matrix, line)`` text records and sums their values per cell.

    Lines are validated against the ``(matrix, n_rows, n_cols)`` shapes in ``shapes_df``. Invalid lines are
    quarantined with a rejection reason.
    """

    schema = "matrix string, i long, j long, v double, n_lines long"
    keys = ("matrix", "i", "j")

    def __init__(self, base_path: str, shapes_df: DataFrame):
        super().__init__(shapes_df.sparkSession, base_path)
        self._shapes = DeclaredShapes(shapes_df)

    def check(self, batch_df: DataFrame) -> DataFrame:
        return self._shapes.check(batch_df).frame.selectExpr(
            "*", "reason IS NULL AS usable"
        )

    def merge(self, accepted_df: DataFrame, version: int) -> None:
        self.table.add(
            version, accepted_df.selectExpr(*self.keys, "v", "1L AS n_lines")
        )
