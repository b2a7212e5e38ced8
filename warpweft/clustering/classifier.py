"""Classify rows into known classes using a small set of labelled training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from warpweft.matrix import SparseMatrix
from warpweft.operators.scoring import assign_cols, assign_rows, nullify_invalid_labels


def classify_rows(matrix: SparseMatrix, training_df: DataFrame, k: int) -> DataFrame:
    """Predict ``(id, label)`` for every row that has no valid label in ``training_df``.

    Each column is assigned to the class in whose training rows it most exceeds its expected weight. Each row
    is then assigned to a class by the same criterion, using those column labels.
    """
    predictions_df = assign_rows(matrix, assign_cols(matrix, training_df, k), k).select(
        "id", "label"
    )
    return predictions_df.join(
        nullify_invalid_labels(training_df, k).dropna(), "id", "left_anti"
    )


def accuracy(predictions_df: DataFrame, truth_df: DataFrame) -> float | None:
    """Return the fraction of ids common to both inputs whose labels match, or ``None`` if no ids are common."""
    joined_df = predictions_df.join(truth_df.selectExpr("id", "label AS truth"), "id")
    return joined_df.agg(avg((col("label") == col("truth")).cast("double"))).first()[0]
