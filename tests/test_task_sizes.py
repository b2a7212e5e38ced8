"""Tests that partition sizes stay bounded even when the session has very few shuffle partitions."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, spark_partition_id

from tests.support.compare import get_physical_plan, rows_of
from tests.support.dense import Dense
from warpweft import SparseMatrix, partitioning
from warpweft.frames import create_small_df
from warpweft.operators.joins import BROADCAST_CONFIG_KEY
from warpweft.plans import matrices
from warpweft.session import session_settings
from warpweft.sources.builders import build_purchase_matrix
from warpweft.streaming.cells import MatrixUpsertStream

COUNTS = np.random.default_rng(0).poisson(0.7, (100, 40))


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_TASK_ROWS", 1_000, raising=False)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_cell_aggregation_bounds_partition_size_with_skewed_row(spark):
    duplicates = spark.range(60_000).selectExpr("100L AS i", "id % 2 AS j", "1D AS v")
    cells = SparseMatrix.shaped(
        Dense.of(COUNTS).to_spark(spark).stored.union(duplicates), 101, 40
    ).cells
    expected = [(i, j, COUNTS[i, j]) for i, j in np.argwhere(COUNTS)] + [
        (100, 0, 30_000),
        (100, 1, 30_000),
    ]
    assert max_partition_rows(cells) <= 1_000 and rows_of(cells) == expected


def test_id_filter_avoids_shuffle_when_id_list_exceeds_broadcast_limit(spark):
    all_ids = [-(2**63), *range(-130, 130), 2**63 - 2, 2**63 - 1]
    declared_ids = [i for i in all_ids if i % 3]
    entries = create_small_df(
        spark, [(i, 0, 1.0) for i in all_ids], "i long, j long, v double"
    )
    with session_settings(
        spark,
        {BROADCAST_CONFIG_KEY: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        filtered_df = SparseMatrix.declared(
            entries,
            create_small_df(spark, zip(declared_ids), "id long"),
            spark.range(1),
        ).entries
        assert (
            "hashpartitioning" not in get_physical_plan(filtered_df)
            and [i for i, _, _ in rows_of(filtered_df)] == declared_ids
        )


def test_stored_matrix_sort_and_merge_bound_partition_size(
    spark, tmp_path, no_broadcast
):
    table = MatrixUpsertStream(
        f"{tmp_path}/matrix", Dense.of(COUNTS + 1).to_spark(spark)
    ).table
    assert max_partition_rows(table.read()) <= 1_000
    table.add(1, create_small_df(spark, [(0, 0, 5.0)], MatrixUpsertStream.schema))
    assert max_partition_rows(table.read()) <= 1_000
    assert rows_of(table.read()) == [
        (i, j, v + 1 + 5 * (i == j == 0)) for (i, j), v in np.ndenumerate(COUNTS)
    ]


def test_sparse_row_vectors_bound_partition_size(spark, monkeypatch):
    monkeypatch.setattr(
        matrices.TableCatalog,
        "doc_term_matrix",
        lambda _: Dense.of(COUNTS).to_spark(spark),
    )
    vectors = matrices.sparse_row_vectors(spark, "unused")
    assert max_partition_rows(vectors.select(explode("indices"))) <= 1_000
    assert rows_of(vectors) == [
        (i, np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for i, row in enumerate(COUNTS)
    ]


def test_order_line_join_bounds_partition_size(spark):
    orders = spark.range(1_000).selectExpr("id AS order", "id % 50 AS customer")
    order_lines = spark.range(3_000, numPartitions=1).selectExpr(
        "id DIV 3 AS order", "id AS product", "1D AS quantity"
    )
    purchases = build_purchase_matrix(orders, order_lines).entries
    assert max_partition_rows(purchases) < 1_500 and rows_of(purchases) == sorted(
        (n // 3 % 50, n, 1.0) for n in range(3_000)
    )
