"""Tests for the kernels behind broadcast and bucketed matrix multiplication."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from warpweft.kernels import sparse_times_sparse, sum_consecutive_by_id

SPARSE_VALUES = st.sampled_from([0.0, 0.0, 0.0, 1.0, -2.5])


@given(
    arrays(float, (4, 5), elements=SPARSE_VALUES),
    arrays(float, (5, 3), elements=SPARSE_VALUES),
)
def test_sparse_product_matches_dense_product(left, right):
    right_indptr = np.append(0, np.count_nonzero(right, axis=1).cumsum())
    left_rows = np.count_nonzero(left, axis=1), left.nonzero()[1], left[left != 0]
    assert np.array_equal(
        sparse_times_sparse(
            *left_rows, right_indptr, right.nonzero()[1], right[right != 0], 3
        ),
        left @ right,
    )


@given(st.lists(st.integers(0, 4)).map(sorted), st.integers(1, 4))
def test_sums_consecutive_ids_across_blocks(ids, block_size):
    blocks = [
        np.array(ids[start : start + block_size])
        for start in range(0, len(ids), block_size)
    ]
    summed_blocks = sum_consecutive_by_id(
        (block, np.ones((len(block), 1))) for block in blocks
    )
    actual = [
        (i, total)
        for block_ids, totals in summed_blocks
        for i, (total,) in zip(block_ids, totals)
    ]
    assert actual == [(i, ids.count(i)) for i in sorted(set(ids))]
