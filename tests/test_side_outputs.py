"""Tests for the side outputs written by queries that do not fit a model."""

import json

import pytest

from tests.support.compare import fetch_rows, rows_of
from warpweft.plans import graphs, labellings, matrices


def test_reports_held_out_accuracy(spark, sample_tables, tmp_path):
    rows = labellings.classify_unlabelled_documents(
        spark, sample_tables, output=str(tmp_path)
    ).collect()
    true_labels = dict(fetch_rows(sample_tables, "SELECT i, label FROM corpus_docs"))
    is_correct = [row.predicted == true_labels[row.i] for row in rows if row.held_out]
    report = json.loads((tmp_path / "report.json").read_text())
    assert report == {
        "held_out_accuracy": pytest.approx(sum(is_correct) / len(is_correct))
    }


def test_vertex_table_contains_all_edge_endpoints(spark, sample_tables, tmp_path):
    edges = graphs.bipartite_graph(
        spark, sample_tables, output=f"{tmp_path}/vertices"
    ).collect()
    expected_vertices = {(endpoint, 1) for edge in edges for endpoint in edge[:2]}
    assert rows_of(spark.read.parquet(f"{tmp_path}/vertices")) == sorted(
        expected_vertices
    )


def test_reorder_writes_row_and_column_permutations(spark, sample_tables, tmp_path):
    matrices.reorder_matrix_by_cluster(spark, sample_tables, output=str(tmp_path))
    for side, table, key in (
        ("rows", "corpus_docs", "i"),
        ("cols", "corpus_terms", "j"),
    ):
        order_by = (
            f"ORDER BY CASE WHEN label BETWEEN 0 AND 19 THEN label ELSE 20 END, {key}"
        )
        expected = fetch_rows(
            sample_tables,
            f"SELECT {key}, row_number() OVER ({order_by}) - 1 FROM {table}",
        )
        assert [
            (row[0], row[-1])
            for row in rows_of(spark.read.parquet(f"{tmp_path}/{side}"))
        ] == sorted(expected)
