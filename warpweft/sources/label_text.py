"""Read and write label files, which hold one label per line and identify each row by its line number.

Labels are range-partitioned across part files whose file name order matches the line order, so
``cat part-*`` produces the complete file and no single task has to write all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from warpweft.functions.labels import label_or_null
from warpweft.operators.numbering import number_rows
from warpweft.storage import require_paths_absent

# Sentinel written for a missing label, so that subsequent lines stay aligned with their rows.
NO_LABEL = -1


def write_labels(labels: DataFrame, k: int, path: str) -> None:
    """Write the labels of ``(id, label)`` rows to a new directory, in ascending id order."""
    require_paths_absent(labels.sparkSession, path)
    line = coalesce(label_or_null(k), lit(NO_LABEL)).cast("string")
    labels.orderBy("id").select(line).write.text(path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read a label file as ``(line_no, label)``, numbering lines from 0 across all part files."""
    lines = spark.read.text(path).selectExpr(
        "try_cast(regexp_extract(_metadata.file_name, '^part-([0-9]+)') AS long) AS part",
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "int(value) AS label",
    )
    return number_rows(lines, ["part", "file", "block", "position"], "line_no").select(
        "line_no", "label"
    )
