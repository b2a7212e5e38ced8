"""Convert an edge list with arbitrary ids to the zero-based matrix file that the other jobs read."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from warpweft.operators.reindex import ReindexedMatrix, compact_ids
from warpweft.sources.matrix_text import write_entries
from warpweft.storage import require_paths_absent, write_json

log = logging.getLogger(__name__)


def write_compact_matrix(entries: DataFrame, results_path: str) -> ReindexedMatrix:
    """Write the reindexed ``matrix`` as text, along with ``shape.json`` and the id mapping tables.

    ``row_ids`` and ``col_ids`` are used to map labels back to the original ids.
    """
    spark = entries.sparkSession
    require_paths_absent(spark, results_path)
    compacted = compact_ids(entries)
    write_entries(
        compacted.cells.selectExpr("new_i AS i", "new_j AS j", "v"),
        f"{results_path}/matrix",
    )
    compacted.row_map.toDF("id", "index").write.parquet(f"{results_path}/row_ids")
    compacted.col_map.toDF("id", "index").write.parquet(f"{results_path}/col_ids")
    write_json(
        spark,
        f"{results_path}/shape.json",
        {"n_rows": compacted.n_rows, "n_cols": compacted.n_cols},
    )
    log.info(
        "wrote a %d x %d matrix to %s", compacted.n_rows, compacted.n_cols, results_path
    )
    return compacted
