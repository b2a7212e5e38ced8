"""Round-trip tests for array encoding and decoding."""

import numpy as np
import pytest

from warpweft.packing import CompressedRows, PackedRows

ARRAYS = {
    "empty": np.zeros(0),
    "scalar": np.float64(0.1),
    "extreme integers": np.tile([-(2**63), -1, 0, 2**53 + 1, 2**63 - 1], 400),
    "extreme doubles": np.tile([np.nan, np.inf, -np.inf, 5e-324, 0.1], 400),
    "narrowed": np.arange(5_000.0),
    "strided": np.arange(30.0)[::-3] / 7,
    "transposed": np.random.default_rng(0).normal(size=(700, 3)).T,
    "bits": np.packbits(np.arange(20_000) % 999 == 0),
}


@pytest.mark.parametrize("kind", [PackedRows, CompressedRows])
@pytest.mark.parametrize("array", ARRAYS.values(), ids=ARRAYS)
def test_encode_decode_round_trip(kind, array):
    codec = kind("key", values=array.dtype.type)
    [row] = codec.decode([codec.encode([{"key": 3, "values": array}])])
    assert row.key == 3
    np.testing.assert_array_equal(row.values, array.ravel(), strict=True)
