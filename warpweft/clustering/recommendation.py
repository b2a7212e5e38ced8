"""Popularity-based column recommendations within each row's cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from warpweft.clustering.model import CoClustering
from warpweft.matrix import SparseMatrix
from warpweft.operators.joins import lookup_join
from warpweft.operators.numbering import number_rows
from warpweft.storage import checkpoint


def recommend(matrix: SparseMatrix, model: CoClustering, n: int) -> DataFrame:
    """Recommend up to ``n`` columns per row, chosen from those in its cluster where it has no entry.

    Returns ``(i, rank, j, label, users)``. Columns are ranked by ``users``, the number of rows in the cluster with an
    entry in that column, and then by id. A row with entries in ``m`` of its cluster's columns needs only the top
    ``m + n`` as candidates, so the cost scales with the number of entries.
    """
    rows = model.rows.select("id", "label")
    cols = model.cols.select("id", "label")
    in_cluster_entries = matrix.annotated(rows, cols.toDF("id", "col_label")).filter(
        "label = col_label"
    )
    interactions = checkpoint(in_cluster_entries.select("i", "j").distinct())

    def add_interaction_count(df: DataFrame, key: str, count_col: str) -> DataFrame:
        return (
            df.toDF(key, "label")
            .join(
                interactions.groupBy(key).agg(count("*").alias(count_col)), key, "left"
            )
            .fillna(0)
        )

    ranked_cols = number_rows(
        add_interaction_count(cols, "j", "users"),
        ["label", desc("users"), "j"],
        "place",
    )
    cluster_bounds = ranked_cols.groupBy("label").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    rows_with_bounds = lookup_join(
        add_interaction_count(rows, "i", "m"),
        cluster_bounds,
        "label",
        max_rows=model.settings.k,
    )
    candidates = rows_with_bounds.selectExpr(
        "i", f"explode(sequence(first, least(last, first + m + {n - 1:d}))) AS place"
    )
    unseen = lookup_join(
        candidates, ranked_cols, "place", max_rows=matrix.cols.size
    ).join(interactions, ["i", "j"], "left_anti")
    rank = row_number().over(Window.partitionBy("i").orderBy("place"))
    return unseen.select("i", rank.alias("rank"), "j", "label", "users").filter(
        col("rank") <= n
    )
