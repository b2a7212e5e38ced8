"""Tests that a task's peak memory usage stays within a small multiple of its input size."""

import tracemalloc

import numpy as np

from warpweft.clustering.problem import ClusterAssigner
from warpweft.kernels import sum_by_cell


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_scoring_all_ties_allocates_less_than_input_size():
    ids = np.arange(150_000)
    weights = np.ones((150_000, 20))
    assigner = ClusterAssigner((20,), last_wins=True, bordered=False).centred_on(
        np.array([weights.sum()])
    )
    marginals = weights.sum(axis=1), np.zeros_like(ids), weights.sum(axis=0)[None]
    (labels, scores), peak_bytes = measure_peak_memory(
        lambda: assigner(ids, weights, *marginals, 0)
    )
    assert (
        peak_bytes < weights.nbytes
        and labels.tolist() == [19] * len(ids)
        and not scores.any()
    )


def test_summing_sparse_cells_avoids_large_dense_allocation():
    cells = np.random.default_rng(0).integers(8_000_000, size=1_000_000)
    values = np.ones(1_000_000)
    actual, peak_bytes = measure_peak_memory(
        lambda: sum_by_cell(cells, values, 8_000_000)
    )
    assert peak_bytes < 8 * 8_000_000 and np.array_equal(
        actual, np.unique(cells, return_counts=True)
    )
