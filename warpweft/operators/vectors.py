"""Conversions between matrix entries and row vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from warpweft.functions.numeric import MAX_UNROLLED, is_finite, zeros
from warpweft.matrix import SparseMatrix


def sum_by_position(
    df: DataFrame, keys: Sequence[str], position_col: str, width: int
) -> DataFrame:
    """Sum column ``v`` into an array of ``width`` elements per key, returning ``(*keys, total, vec)``.

    Values of ``position_col`` must be below ``width`` or null; rows with a null position count only towards ``total``.
    Sums are partially aggregated before the shuffle, so hot keys do not cause skew.
    """
    if width <= MAX_UNROLLED:
        sum_exprs = ", ".join(
            f"sum(IF({position_col} = {p}, v, 0D))" for p in range(width)
        )
        return df.groupBy(*keys).agg(
            F.sum("v").alias("total"), expr(f"array({sum_exprs})").alias("vec")
        )
    position_sums = df.groupBy(*keys, col(position_col).cast("int").alias("_at")).agg(
        F.sum("v").alias("v")
    )
    sorted_pairs = sort_array(
        collect_list(when(col("_at").isNotNull(), struct("_at", "v")))
    )
    sparse_vectors = position_sums.groupBy(*keys).agg(
        F.sum("v").alias("total"), sorted_pairs.alias("filled")
    )
    return sparse_vectors.select(
        *keys, "total", _fill_gaps(col("filled"), width).alias("vec")
    )


def _fill_gaps(pairs: Column, width: int) -> Column:
    """Expand ascending ``(_at, v)`` pairs to a zero-filled dense array in ``O(width)`` time."""

    def gap_start(index: Column) -> Column:
        return coalesce(get(pairs, index - 1)["_at"] + 1, lit(0))

    segments = transform(
        pairs, lambda x, index: array_append(zeros(x["_at"] - gap_start(index)), x["v"])
    )
    return concat(flatten(segments), zeros(width - gap_start(size(pairs))))


def dense_rows(matrix: SparseMatrix) -> DataFrame:
    """Return ``(i, vec)`` for each row that has an entry. Column ids must be contiguous and zero-based."""
    return sum_by_position(matrix.entries, ["i"], "j", matrix.cols.size).select(
        "i", "vec"
    )


def sparse_rows(cells: DataFrame) -> DataFrame:
    """Return ``(i, indices, weights)`` for each row, in ascending column order. The cells must be distinct."""
    cells_by_row = cells.groupBy("i").agg(
        sort_array(collect_list(struct("j", "v"))).alias("cells")
    )
    return cells_by_row.selectExpr("i", "cells.j AS indices", "cells.v AS weights")


def entries_from_dense(vectors: DataFrame) -> DataFrame:
    """Explode ``(i, vec)`` into entries, dropping zeros, nulls and non-finite values."""
    exploded = vectors.select("i", posexplode("vec").alias("j", "v"))
    return exploded.filter(is_finite("v") & (col("v") != 0)).selectExpr(
        "i", "bigint(j) AS j", "v"
    )


def entries_from_sparse(vectors: DataFrame) -> DataFrame:
    """Explode ``(i, indices, weights)`` into entries. This is the inverse of ``sparse_rows``."""
    return vectors.select("i", inline(arrays_zip("indices", "weights")).alias("j", "v"))


def filter_complete_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Keep the ``(i, vec)`` rows whose vector has exactly ``width`` elements, all finite."""
    # array_contains returns null rather than false when the array contains a null, so those rows are dropped too.
    has_no_nan = ~array_contains("vec", float("nan"))
    has_finite_bounds = is_finite("array_min(vec)") & is_finite("array_max(vec)")
    return vectors.filter(
        (size("vec") == width) & has_no_nan & has_finite_bounds
    ).select("i", "vec")
