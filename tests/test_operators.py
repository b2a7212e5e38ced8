"""Tests for operators and options not covered by the predefined queries."""

import numpy as np
import pytest

from tests.support.compare import rows_of
from tests.support.dense import Dense, choose, make_labels_df, one_hot
from warpweft import Graph
from warpweft.functions.labels import TieBreak
from warpweft.operators import algebra, blocks, scoring, vectors
from warpweft.operators.argmax import labels_from_matrix
from warpweft.operators.modularity import all_cell_excess, stored_cell_excess
from warpweft.operators.quality import agreement_scores, build_contingency_table

SIGNED_MATRIX = Dense.of(
    np.random.default_rng(5).choice([0, 0, 0, 1, 2, -1], (9, 40))
    * (np.arange(9) != 4)[:, None]
)


def to_dense_array(entries, shape):
    return Dense.from_entries(entries.collect(), *map(range, shape)).a


def test_modularity_matrix_across_multiple_column_bands(spark, no_broadcast):
    cells = all_cell_excess(SIGNED_MATRIX.to_spark(spark), band_columns=7).select(
        "i", "j", "excess"
    )
    assert cells.count() == SIGNED_MATRIX.a.size
    assert (
        to_dense_array(cells, SIGNED_MATRIX.a.shape)
        == np.divide(*SIGNED_MATRIX.scaled())
    ).all()


@pytest.mark.parametrize(
    ("k", "center", "tie"), [(3, False, TieBreak.FIRST), (50, True, TieBreak.LAST)]
)
def test_row_scores_match_dense_product(spark, k, center, tie):
    labels = [j * 7 % (k + 1) for j in SIGNED_MATRIX.cols]
    matrix, (scaled_matrix, scale) = SIGNED_MATRIX.to_spark(
        spark
    ), SIGNED_MATRIX.scaled(center)
    expected = scaled_matrix @ one_hot(labels, k) / scale

    scores = scoring.row_scores(matrix, make_labels_df(spark, labels), k, center=center)
    assert [row[1] for row in rows_of(scores)] == expected.tolist()
    assignments = scoring.assign_rows(
        matrix, make_labels_df(spark, labels), k, center=center, tie=tie
    )
    assert [row[1] for row in rows_of(assignments)] == choose(
        expected, tie is TieBreak.LAST
    )


@pytest.mark.parametrize("tie", list(TieBreak))
def test_argmax_prefers_implicit_zeros_to_negative_values(spark, tie):
    dense = Dense.of([[-2, 0, 0, -1], [-1, -3, -1, -2], [0, 0, 0, 0], [0, 5, -1, 5]])
    labels_df = labels_from_matrix(dense.to_spark(spark), tie)
    assert [label for _, label in rows_of(labels_df)] == choose(
        dense.a, tie is TieBreak.LAST
    )


def test_dense_and_sparse_vectors_round_trip(spark):
    matrix = SIGNED_MATRIX.to_spark(spark)
    assert (
        to_dense_array(
            vectors.entries_from_dense(vectors.dense_rows(matrix)),
            SIGNED_MATRIX.a.shape,
        )
        == SIGNED_MATRIX.a
    ).all()
    assert (
        to_dense_array(
            vectors.entries_from_sparse(vectors.sparse_rows(matrix.cells)),
            SIGNED_MATRIX.a.shape,
        )
        == SIGNED_MATRIX.a
    ).all()


def test_trace_of_large_identity_matrix(spark):
    assert algebra.trace(Dense.of(np.eye(1500)).to_spark(spark)).first().trace == 1500


def test_zero_sum_matrix_cannot_be_centred(spark):
    matrix = Dense.of([[1, 0], [0, -1]]).to_spark(spark)
    labels = make_labels_df(spark, [0, 1])
    assert rows_of(algebra.centring_row_sums(matrix)) == [
        (0, 1.0, None),
        (1, -1.0, None),
    ]
    for operation in (
        lambda: stored_cell_excess(matrix),
        lambda: scoring.assign_rows(matrix, labels, 2),
        lambda: blocks.criterion(matrix, labels, labels, 2),
    ):
        with pytest.raises(ValueError, match="cannot be centred"):
            operation()


def test_graph_from_matrix_excludes_isolated_vertices(spark):
    graph = Graph.from_matrix(Dense.of([[0, 2], [0, 0], [0, 3]]).to_spark(spark))
    assert rows_of(graph.vertices) == [(0, 1), (2, 1), (4, 1)]
    assert rows_of(graph.relabelled(make_labels_df(spark, {2: 0, 1: 0})).vertices) == [
        (0, 1),
        (2, 0),
        (4, 1),
    ]
    assert list(map(rows_of, graph.matrix_labels(3))) == [[(0, 1), (2, 1)], [(1, 1)]]
    assert (
        rows_of(graph.reversed().reversed().edges)
        == rows_of(graph.edges)
        == [(4, 0, 2.0), (4, 2, 3.0)]
    )


@pytest.mark.parametrize(
    ("found", "filed", "expected"),
    [
        ([0, 0, 1], [5, 5, 2], (3, 1, 1, 1)),
        ([0, 0], [1, 1], (2, 1, None, None)),
        ([0], [None], (0, None, None, None)),
    ],
)
def test_agreement_scores_edge_cases(spark, found, filed, expected):
    scores = agreement_scores(
        build_contingency_table(
            make_labels_df(spark, found), make_labels_df(spark, filed)
        )
    )
    assert tuple(scores.first()) == pytest.approx(expected)
