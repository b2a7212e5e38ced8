"""Check that a fit collects little data to the driver, regardless of the distribution of column ids and weights."""

import numpy as np
import pytest
from warpweft import FitSettings, SparseMatrix, fit
from warpweft.clustering.starts import random_initial_labels
from warpweft.clustering.sweeps import SweepRunner
from warpweft.session import session_settings


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected to the driver."""
    df_class, sizes = type(spark.range(0)), []
    original_to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    return sizes


def test_large_id_gaps_and_outlier_total_do_not_inflate_collected_bytes(
    spark, collected
):
    gapped_id_expr = "(id DIV 1000) * 10000000000 + id % 1000 AS j"
    entries = spark.range(100_000).selectExpr(
        "id % 7 AS i", gapped_id_expr, "IF(id = 0, 1e12 + 0.5, 1 + id % 50) AS v"
    )
    matrix = SparseMatrix.from_entries(entries)
    initial_labels = random_initial_labels(matrix.cols.ids, 20, 1)
    with SweepRunner(matrix, initial_labels, FitSettings(20)) as runner:
        assert sum(collected) < 3 * 100_000
        actual = runner.col_labels().select("id", "label", "total").toArrow()
    expected = initial_labels.join(entries, initial_labels.id == entries.j).selectExpr(
        "id", "labels[0] AS label", "v AS total"
    )
    assert (
        actual.sort_by("id").to_pydict() == expected.toArrow().sort_by("id").to_pydict()
    )


def test_initial_labels_collect_under_one_byte_per_column_with_many_partitions(
    spark, collected
):
    matrix = SparseMatrix.from_entries(
        spark.range(100_000).selectExpr("id % 7 AS i", "id AS j", "1D AS v")
    )
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, many_partitions_conf), SweepRunner(
        matrix, random_initial_labels(matrix.cols.ids, 20, 1), FitSettings(20)
    ):
        assert collected[0] < 100_000


def test_sweep_with_one_label_change_collects_well_under_one_bit_per_column(
    spark, collected
):
    n_cols = 400_000
    matrix = SparseMatrix.shaped(
        spark.range(n_cols).selectExpr("id % 10 AS i", "id AS j", "1D AS v"), 10, n_cols
    )
    initial_labels = spark.range(n_cols).selectExpr(
        "id", "array(int(IF(id = 0, 1, id % 2))) AS labels"
    )
    with SweepRunner(matrix, initial_labels, FitSettings(2)) as runner:
        runner.step()
        assert collected[-1] < n_cols / 80
        assert runner.col_labels().filter("label = id % 2").count() == n_cols
