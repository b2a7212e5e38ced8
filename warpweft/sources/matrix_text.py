"""Read, validate and write matrices as headerless ``i,j,value`` text with zero-based indices.

The shape is declared separately from the files. Fields after the third are ignored and quoting is not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    inline,
    lit,
    raise_error,
    split,
    struct,
    when,
)

from warpweft.frames import create_small_df
from warpweft.functions.numeric import is_finite
from warpweft.functions.text import parse_decimal, parse_index
from warpweft.operators.joins import lookup_join
from warpweft.storage import checkpoint, list_child_names, require_paths_absent

# With CRLF line endings, the carriage return is treated as trailing whitespace after the value.
_LINE_SEPARATOR = "\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into a ``line`` column."""
    return spark.read.text(path, lineSep=_LINE_SEPARATOR).withColumnRenamed(
        "value", "line"
    )


@dataclass(frozen=True)
class ValidatedLines:
    """Lines with their parsed ``i``, ``j`` and ``v``, and a rejection ``reason`` that is null for valid lines.

    The reason is the first failed check among ``too_few_fields``, ``bad_index``, ``bad_value`` and
    ``out_of_shape``. The raw text in ``line`` is kept only for rejected lines.
    """

    frame: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.frame.filter("reason IS NULL").drop("line", "reason")

    @property
    def rejected(self) -> DataFrame:
        return self.frame.filter("reason IS NOT NULL").drop("i", "j", "v")


def check_lines(
    lines: DataFrame, shape: tuple[Column | int, Column | int] | None = None
) -> ValidatedLines:
    """Parse and validate ``line``. Omitting ``shape`` skips the bounds check; a null bound rejects every index."""
    fields = col("_fields")
    parsed = lines.withColumn("_fields", split("line", ",", 4)).withColumns(
        {
            "i": parse_index(get(fields, 0)),
            "j": parse_index(get(fields, 1)),
            "v": parse_decimal(get(fields, 2)),
        }
    )
    i, j = col("i"), col("j")
    in_bounds = (
        lit(True)
        if shape is None
        else (i >= 0) & (i < shape[0]) & (j >= 0) & (j < shape[1])
    )
    reason = (
        when(get(fields, 2).isNull(), "too_few_fields")
        .when(i.isNull() | j.isNull(), "bad_index")
        .when(~is_finite("v").eqNullSafe(True), "bad_value")
        .when(~in_bounds.eqNullSafe(True), "out_of_shape")
    )
    # The generator blocks predicate pushdown. Without it, each downstream filter would parse the line again.
    result_columns = inline(array(struct("i", "j", "v", reason.alias("reason"))))
    validated = parsed.select(*lines.columns, result_columns)
    return ValidatedLines(
        validated.withColumn("line", when(col("reason").isNotNull(), col("line")))
    )


def get_effective_shapes(declarations: DataFrame) -> DataFrame:
    """Return ``(matrix, n_rows, n_cols)`` with each matrix's largest declared dimensions, as matrices can grow."""
    return declarations.groupBy("matrix").agg(
        F.max("n_rows").alias("n_rows"), F.max("n_cols").alias("n_cols")
    )


class DeclaredShapes:
    """A lookup of matrix shapes by name, built from a table of ``(matrix, n_rows, n_cols)`` declarations."""

    def __init__(self, declarations: DataFrame):
        self._shapes = checkpoint(get_effective_shapes(declarations))
        size_stats = self._shapes.selectExpr(
            "count(*)", "coalesce(max(octet_length(matrix)), 0)"
        )
        self._count, self._name_bytes = size_stats.first()

    def check(self, lines: DataFrame) -> ValidatedLines:
        """Validate each ``(matrix, line)`` row against its matrix's shape. Rows of undeclared matrices are rejected."""
        joined = lookup_join(
            lines,
            self._shapes,
            "matrix",
            "left",
            max_rows=self._count,
            payload_bytes=self._name_bytes,
        )
        validated = check_lines(joined, (col("n_rows"), col("n_cols")))
        return ValidatedLines(
            validated.frame.select(*lines.columns, "i", "j", "v", "reason")
        )


def read_partitioned_matrices(
    spark: SparkSession, path: str, declarations: DataFrame, rejected_path: str
) -> DataFrame:
    """Read ``(matrix, i, j, v)`` from ``path/matrix=NAME`` partitions, validating each against its declared shape.

    Invalid lines are written to ``rejected_path`` with their rejection reason.
    """
    require_paths_absent(spark, rejected_path)
    schema = "value string, matrix string"
    if any(name.startswith("matrix=") for name in list_child_names(spark, path)):
        lines = spark.read.schema(schema).text(path, lineSep=_LINE_SEPARATOR)
    else:
        lines = create_small_df(spark, [], schema)
    validated = DeclaredShapes(declarations).check(
        lines.selectExpr("matrix", "value AS line")
    )
    validated.rejected.write.parquet(rejected_path)
    return validated.accepted


def read_entries(
    spark: SparkSession, path: str, shape: tuple[int, int] | None = None
) -> DataFrame:
    """Read ``(i, j, v)`` entries from trusted files. An invalid line fails the job that reads it.

    Partition directories named ``COLUMN=VALUE`` add a leading column.
    """
    validated = check_lines(read_lines(spark, path), shape).frame
    error_expr = raise_error(
        concat_ws(": ", lit(f"bad line in {path}"), "reason", "line")
    )
    return validated.filter(
        when(col("reason").isNull(), True).otherwise(error_expr)
    ).drop("line", "reason")


def write_entries(
    entries: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``(i, j, v)`` to a new directory, with enough precision for doubles to round-trip exactly."""
    require_paths_absent(entries.sparkSession, path)
    entries.select(*partition_by, concat_ws(",", "i", "j", "v")).write.partitionBy(
        list(partition_by)
    ).text(path)
