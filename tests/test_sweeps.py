"""Tests for fitting small matrices with both the broadcast and shuffle sweep strategies."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import Phase, assume, given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.support.compare import rows_of
from tests.support.dense import Dense, index_labels_by_side, make_labels_df
from warpweft import (
    CoClustering,
    FitSettings,
    ModularityCoClustering,
    SparseMatrix,
    fit,
)
from warpweft.clustering.starts import random_labels
from warpweft.frames import create_small_df

TINY_MATRIX = Dense.of(
    [[3, 2, 0, 0, 0], [2, 3, 1, 0, 0], [0, 0, 2, 3, 1], [0, 1, 0, 2, 4]]
)
NOISE_MATRIX = Dense.of(np.random.default_rng(3).poisson(0.6, (30, 24)))
NOISE_INITIAL_LABELS = {j: j % 4 for j in NOISE_MATRIX.cols}


def collect_sorted_labels(labels_df):
    return [row.label for row in sorted(labels_df.collect())]


@pytest.mark.parametrize("method", ["row", "block"])
@pytest.mark.parametrize(
    ("start", "center", "criteria", "rows", "cols"),
    [
        ([0, 1, 1, 1, 1], True, [130, 238, 238], [0, 0, 1, 1], [0, 0, 1, 1, 1]),
        ([0, 1, 0, 1, 0], True, [24, 96, 96], [0, 1, 1, 0], [0, 1, 1, 1, 0]),
        ([0, 1, 1, 1, 1], False, [480, 480], [0, 1, 1, 1], [0, 1, 1, 1, 1]),
    ],
    ids=["centred", "local-optimum", "uncentred"],
)
def test_fit_matches_worked_example(spark, method, start, center, criteria, rows, cols):
    model = fit(
        TINY_MATRIX.to_spark(spark),
        FitSettings(2, center=center, method=method),
        make_labels_df(spark, start),
    )
    assert model.progress.criteria == [Fraction(value, 24) for value in criteria]
    assert model.progress.converged
    assert (collect_sorted_labels(model.rows), collect_sorted_labels(model.cols)) == (
        rows,
        cols,
    )


@settings(max_examples=12, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    values=arrays(
        np.int64,
        (7, 6),
        elements=st.sampled_from([0, 0, 1, 1, 2, -1, -3]),
        fill=st.nothing(),
    ),
    start=st.lists(st.none() | st.integers(-1, 4), min_size=6, max_size=6),
    k=st.sampled_from([3, 2, 1, 40]),
    center=st.booleans(),
    graph=st.booleans(),
)
def test_fit_matches_dense_reference(spark, values, start, k, center, graph):
    assume(values.sum() != 0 or not center)
    dense = Dense.of(values)
    method = "graph" if graph else "row"
    model = fit(
        dense.to_spark(spark),
        FitSettings(k, center=center, method=method),
        make_labels_df(spark, start),
    )
    expected = dense.fit(
        dict(enumerate(start)), k, center, last=not graph, epsilon=-1 if graph else 1e-9
    )
    assert index_labels_by_side(model.labels.collect()) == expected.labels
    assert float(model.progress.final_criterion) == pytest.approx(
        expected.final_criterion
    )


def test_graph_fit_handles_negative_total_empty_rows_and_columns_and_ties(
    spark, either_budget
):
    dense = Dense.of([[-3, 0, 1, 0], [0, 0, 0, 0], [1, 0, -4, -1], [2, 0, -2, 0]])
    initial_labels = {0: 2, 2: 1, 3: 7}
    model = fit(
        dense.to_spark(spark),
        FitSettings(3, method="graph"),
        make_labels_df(spark, initial_labels),
    )
    assert (
        index_labels_by_side(model.labels.collect())
        == dense.fit(initial_labels, 3, last=False, epsilon=-1).labels
    )


@pytest.mark.parametrize(("method", "label"), [("row", 2), ("graph", 0)])
def test_all_clusters_tie_on_independent_matrix(spark, method, label):
    model = fit(
        Dense.of(np.ones((2, 2))).to_spark(spark), FitSettings(3, method=method)
    )
    assert set(index_labels_by_side(model.labels.collect()).values()) == {label}


@pytest.mark.parametrize("method", ["row", "block", "graph"])
def test_zero_max_iterations_runs_one_sweep(spark, method):
    model = fit(
        NOISE_MATRIX.to_spark(spark),
        FitSettings(4, 0, method=method),
        make_labels_df(spark, NOISE_INITIAL_LABELS),
    )
    assert [
        (row.iteration, row.delta, row.converged) for row in model.history.collect()
    ] == [(0, None, False)]
    assert (
        index_labels_by_side(model.labels.collect())
        == NOISE_MATRIX.fit(
            NOISE_INITIAL_LABELS, 4, last=method != "graph", sweeps=1
        ).labels
    )


def test_large_epsilon_stops_early(spark):
    model = fit(
        NOISE_MATRIX.to_spark(spark),
        FitSettings(4, epsilon=1e6),
        make_labels_df(spark, NOISE_INITIAL_LABELS),
    )
    assert (
        model.progress.sweeps
        == 2
        < len(NOISE_MATRIX.fit(NOISE_INITIAL_LABELS, 4).criteria)
    )


def test_centring_zero_sum_matrix_raises_without_leaking_cache(spark):
    n_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    with pytest.raises(ValueError, match="cannot be centred"):
        fit(Dense.of([[1, -1]]).to_spark(spark), FitSettings(2))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached_before


@pytest.mark.parametrize("shape", [(0, 0), (2, 0), (0, 2), (2, 3)])
def test_uncentred_fit_handles_empty_matrix(spark, shape, either_budget):
    model = fit(Dense.of(np.zeros(shape)).to_spark(spark), FitSettings(4, center=False))
    assert list(index_labels_by_side(model.labels.collect()).values()) == [3] * sum(
        shape
    )


@pytest.mark.parametrize(
    "arguments", [{"k": 0}, {"k": 2, "max_iterations": -1}, {"k": 2, "method": "other"}]
)
def test_rejects_invalid_settings(arguments):
    with pytest.raises(ValueError):
        FitSettings(**arguments)


def test_random_labels_depend_on_seed_not_partitioning(spark):
    def generate_labels(n_partitions, seed):
        return collect_sorted_labels(
            random_labels(spark.range(8, numPartitions=n_partitions), 4, seed)
        )

    assert generate_labels(1, 42) == generate_labels(5, 42) == [3, 0, 3, 2, 3, 0, 1, 3]
    assert generate_labels(1, 43) != generate_labels(1, 42)


def test_saved_model_predicts_without_training_matrix(spark, tmp_path):
    path = str(tmp_path / "model")
    model = fit(
        TINY_MATRIX.to_spark(spark),
        FitSettings(2),
        make_labels_df(spark, [0, 1, 1, 1, 1]),
    )
    model.save(path)
    with pytest.raises(FileExistsError):
        model.save(path)

    loaded = CoClustering.load(spark, path)
    assert (loaded.settings, loaded.progress) == (model.settings, model.progress)
    assert rows_of(loaded.cols) == rows_of(model.cols)
    new_rows = create_small_df(
        spark,
        [(8, 0, 2.0), (8, 99, 50.0), (9, 4, 1.0), (7, 99, 1.0)],
        "i long, j long, v double",
    )
    assert rows_of(loaded.predict(new_rows)) == [
        (8, 0, pytest.approx(26 / 24)),
        (9, 1, pytest.approx(11 / 24)),
    ]


def test_estimator_fits_and_transforms_entries(spark):
    entries = TINY_MATRIX.to_spark(spark).entries
    model = ModularityCoClustering(seed=1).setK(2).setMaxIter(10).fit(entries)
    initial_labels = dict(
        random_labels(SparseMatrix.from_entries(entries).cols.ids, 2, seed=1).collect()
    )
    assert collect_sorted_labels(model.transform(entries)) == list(
        TINY_MATRIX.fit(initial_labels, 2).rows.values()
    )
