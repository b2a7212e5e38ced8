"""Tests that initial labels are collected to the driver compactly and losslessly."""

from tests.support.compare import get_physical_plan, rows_of
from warpweft import FitSettings, SparseMatrix
from warpweft.clustering.starts import random_initial_labels
from warpweft.clustering.sweeps import SweepRunner
from warpweft.frames import create_small_df


def test_initial_labels_are_collected_once_in_under_three_bytes_per_column(
    spark, monkeypatch
):
    matrix = SparseMatrix.shaped(
        spark.range(100).selectExpr("id % 7 AS i", "id AS j", "1D AS v"), 7, 100_000
    )
    df_class, collect_calls = type(matrix.stored), []
    original_to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        collect_calls.append((table.nbytes, get_physical_plan(df)))
        return table

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    with SweepRunner(
        matrix, random_initial_labels(matrix.cols.ids, 20, 1), FitSettings(20)
    ):
        n_bytes, plan = collect_calls[0]
    assert n_bytes < 3 * 100_000 and "BroadcastExchange" not in plan


def test_initial_labels_preserve_ids_across_int64_range(spark):
    label_rows = [
        (-(2**63), [299, 0]),
        (-1, [1, 256]),
        (2**53 + 1, [7, 7]),
        (2**63 - 1, [0, 128]),
    ]
    initial_labels = create_small_df(
        spark, label_rows[::-1], "id long, labels array<int>"
    )
    matrix = SparseMatrix.from_entries(
        initial_labels.selectExpr("0L AS i", "id AS j", "1D AS v")
    )
    with SweepRunner(matrix, initial_labels, FitSettings(300), [300, 300]) as runner:
        actual = rows_of(runner.col_labels().select("id", "run", "label"))
    assert actual == [
        (j, run, label) for j, labels in label_rows for run, label in enumerate(labels)
    ]
