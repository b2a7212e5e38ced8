"""Compare scores whose products far exceed 2^53 against Python's arbitrary-precision integer arithmetic."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support.compare import rows_of
from tests.support.dense import (
    Dense,
    index_labels_by_side,
    choose,
    make_labels_df,
    one_hot,
)
from warpweft import FitSettings, SparseMatrix, fit
from warpweft.frames import create_small_df
from warpweft.functions.labels import TieBreak
from warpweft.functions.portable import product_difference, hash_to_uniform
from warpweft.operators.scoring import (
    assign_cols,
    assign_rows,
    sum_row_weights_by_cluster,
)

EXACT_INTEGERS = st.integers(-(2**52) + 1, 2**52 - 1)
INITIAL_LABELS = [0, 1, None]


def make_near_tie_matrix(sign=1):
    """Build a matrix with a total of about 10^12 in which each row's two scaled scores are tied or nearly tied.

    The scores have terms near 10^22 and differ by 24 or 0.
    """
    large_values = np.random.default_rng(4).integers(10**10, 2 * 10**10, 24)
    return Dense.of(
        sign
        * np.column_stack(
            [
                large_values + 1,
                large_values,
                41_666_666_667 - 2 * large_values + np.arange(24) % 3,
            ]
        )
    )


def make_split_entry_matrix(spark, dense, n_partitions):
    """Build a sparse matrix with each cell split into two entries, spread over `n_partitions` partitions."""
    split_entries = dense.to_spark(spark).entries.selectExpr(
        "i", "j", "explode(array(floor(v / 3), v - floor(v / 3))) AS v"
    )
    return SparseMatrix.shaped(split_entries.repartition(n_partitions), *dense.a.shape)


@given(
    EXACT_INTEGERS,
    EXACT_INTEGERS,
    EXACT_INTEGERS,
    EXACT_INTEGERS,
    st.integers(-40, 40),
    st.booleans(),
)
def test_product_difference_is_exact(a, b, c, d, exponent, near_tie):
    c, d, scale = (
        (b, a - np.sign(a), 2.0**exponent) if near_tie else (c, d, 2.0**exponent)
    )
    rounded, remainder = product_difference(a * scale, b * scale, c * scale, d * scale)
    expected = (a * b - c * int(d)) * Fraction(scale) ** 2
    assert (
        rounded == float(expected)
        and Fraction(rounded) + Fraction(remainder) == expected
    )


def test_hash_to_uniform_is_uniform_and_matches_between_spark_and_numpy(spark):
    ids = np.array([-(2**63), -1, 2**63 - 1, *range(20_000)])
    spark_draws = (
        create_small_df(spark, zip(ids), "id long")
        .select(hash_to_uniform(col("id"), -3, lit(2)))
        .collect()
    )
    assert [value for (value,) in spark_draws] == hash_to_uniform(ids, -3, 2).tolist()
    bits = [
        hash_to_uniform(ids + offset, seed, salt) < 0.5
        for offset, seed, salt in np.eye(4, 3, dtype=int).tolist()
    ]
    assert np.bincount(np.array([1, 2, 4, 8]) @ bits) == pytest.approx(
        len(ids) / 16, rel=0.1
    )


@pytest.mark.parametrize(
    ("partitions", "tie", "sign"),
    [(1, TieBreak.LAST, 1), (7, TieBreak.FIRST, 1), (3, TieBreak.LAST, -1)],
)
def test_assignments_match_exact_integer_arithmetic(spark, partitions, tie, sign):
    dense = make_near_tie_matrix(sign)
    labels = make_labels_df(spark, INITIAL_LABELS)
    scores, scale = dense.exact().scaled()
    expected = choose(scores @ one_hot(INITIAL_LABELS, 2), tie is TieBreak.LAST)
    assert expected != choose(dense.scaled()[0][:, :2], tie is TieBreak.LAST)

    matrix = make_split_entry_matrix(spark, dense, partitions)
    assert [
        row[1] for row in rows_of(assign_rows(matrix, labels, 2, tie=tie))
    ] == expected
    assert [
        row[1] for row in rows_of(assign_cols(matrix.transposed(), labels, 2, tie=tie))
    ] == expected
    weights, scorer = sum_row_weights_by_cluster(matrix, labels, 2, center=True)
    gains_df = scorer.challenge(weights.withColumn("label", lit(0)), tie).select(
        "id", "best_label", "gain"
    )
    expected_gains = [
        pytest.approx(
            Fraction(max(row_scores) - row_scores[0], scale), rel=1e-12, abs=0
        )
        for row_scores in scores[:, :2]
    ]
    assert rows_of(gains_df) == list(zip(dense.rows, expected, expected_gains))


@pytest.mark.parametrize("method", ["row", "block", "graph"])
def test_fit_matches_exact_integer_arithmetic(spark, method):
    dense = make_near_tie_matrix()
    fit_kwargs = {"k": 2, "last": method != "graph", "sweeps": 1}
    expected = dense.exact().fit(dict(enumerate(INITIAL_LABELS)), **fit_kwargs).labels
    assert expected != dense.fit(dict(enumerate(INITIAL_LABELS)), **fit_kwargs).labels
    model = fit(
        make_split_entry_matrix(spark, dense, 5),
        FitSettings(2, 0, method=method),
        make_labels_df(spark, INITIAL_LABELS),
    )
    assert index_labels_by_side(model.labels.collect()) == expected
