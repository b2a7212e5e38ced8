"""Serialisation of NumPy arrays for transfer between Spark and Arrow tasks."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from warpweft.session import session_settings

Batches = Iterator[pa.RecordBatch]

_NARROW_TYPES = (np.uint8, np.uint16, np.int32, np.float32)
_MIN_DOWNCAST_LENGTH = 1_024
_HEADER_BYTES = 8


class PackedRows:
    """A row format with integer ``keys`` that Spark can partition by, and flat arrays of the given dtypes.

    Each array is serialised as one binary value, so transferring it between the JVM and Python takes a single copy.
    It is downcast to the narrowest lossless dtype, since counts and indices rarely need eight bytes.
    """

    def __init__(self, *keys: str, **array_dtypes: type):
        self._keys = keys
        self._arrays = array_dtypes

    def encode(self, rows: Iterable[Mapping]) -> pa.RecordBatch:
        rows = list(rows)
        columns = {
            key: pa.array([row[key] for row in rows], pa.int32()) for key in self._keys
        }
        for name, dtype in self._arrays.items():
            columns[name] = pa.array(
                [self._pack(np.asarray(row[name], dtype)) for row in rows], pa.binary()
            )
        return pa.record_batch(columns)

    def decode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[SimpleNamespace]:
        """Yield each decoded row, with its fields as attributes."""
        for batch in batches:
            columns = dict(zip(batch.column_names, batch.columns))
            for index in range(batch.num_rows):
                row = {key: columns[key][index].as_py() for key in self._keys}
                for name, dtype in self._arrays.items():
                    row[name] = self._unpack(columns[name][index].as_buffer()).astype(
                        dtype, copy=False
                    )
                yield SimpleNamespace(**row)

    @property
    def schema(self) -> StructType:
        key_fields = [StructField(key, IntegerType()) for key in self._keys]
        return StructType(
            key_fields + [StructField(name, BinaryType()) for name in self._arrays]
        )

    def _pack(self, array: np.ndarray) -> bytes:
        array = _downcast(array)
        return _encode_dtype_header(array) + array.tobytes()

    def _unpack(self, buffer: pa.Buffer) -> np.ndarray:
        return np.frombuffer(buffer, _decode_dtype_header(buffer), offset=_HEADER_BYTES)


class CompressedRows(PackedRows):
    """Compressed ``PackedRows`` for collected results, which Spark does not compress, unlike shuffle and cache data.

    A single large value forces a wider dtype on its whole array. Byte shuffling (all first bytes, then all second
    bytes, and so on) groups the unused bytes into runs that run-length encode well. Sparse bitmaps also compress well.
    """

    def _pack(self, array: np.ndarray) -> bytes:
        array = _downcast(array).ravel()
        compressor = zlib.compressobj(strategy=zlib.Z_RLE)
        byte_planes = array.view(np.uint8).reshape(-1, array.itemsize).T
        return (
            _encode_dtype_header(array)
            + compressor.compress(byte_planes.tobytes())
            + compressor.flush()
        )

    def _unpack(self, buffer: pa.Buffer) -> np.ndarray:
        dtype = _decode_dtype_header(buffer)
        byte_planes = np.frombuffer(zlib.decompress(buffer[_HEADER_BYTES:]), np.uint8)
        return byte_planes.reshape(dtype.itemsize, -1).T.ravel().view(dtype)


def _downcast(array: np.ndarray) -> np.ndarray:
    if array.size >= _MIN_DOWNCAST_LENGTH:
        with np.errstate(all="ignore"):
            candidates = (array.astype(dtype) for dtype in _NARROW_TYPES)
            array = next(
                (
                    narrow
                    for narrow in candidates
                    if np.array_equal(narrow.astype(array.dtype), array)
                ),
                array,
            )
    return array


def _encode_dtype_header(array: np.ndarray) -> bytes:
    return array.dtype.str.encode().ljust(_HEADER_BYTES)


def _decode_dtype_header(buffer: pa.Buffer) -> np.dtype:
    return np.dtype(buffer[:_HEADER_BYTES].to_pybytes().strip())


def skip_arrow_batch_size_checks(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable the Arrow batch byte limit, for jobs that send narrow numeric rows to Arrow tasks.

    Spark otherwise checks the batch size after every row, which dominates the transfer time. The limit
    on rows per batch still applies, and for narrow rows it also bounds the size in bytes.
    """
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
    )


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of fixed ``shape`` that ``batch_fn`` returns per batch. Partial sums are merged by a shuffle."""

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(partial_sum), "part": partial_sum[partial_sum != 0]}
        )

    indices, sums = (
        df.mapInArrow(sum_partition, "cell long, part double")
        .groupBy("cell")
        .sum("part")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = sums.to_numpy()
    return total


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a 2D array to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def from_list_array(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert the rows of a 2D array of doubles to an Arrow binary column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (8 * matrix.shape[1])
    data = np.ascontiguousarray(matrix, np.float64).ravel()
    return pa.Array.from_buffers(
        pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def from_binary_array(vectors: pa.Array, width: int) -> np.ndarray:
    fixed_size = vectors.cast(pa.binary(8 * width))
    values = np.frombuffer(
        fixed_size.buffers()[1],
        np.float64,
        len(fixed_size) * width,
        8 * width * fixed_size.offset,
    )
    return values.reshape(-1, width)


def to_binary_runs(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a binary column whose row ``n`` is ``values[bounds[n]:bounds[n + 1]]``, without per-row overhead."""
    offsets = pa.array(np.multiply(bounds, values.itemsize), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def from_binary_runs(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    combined = pa.chunked_array(column.cast(pa.large_binary())).combine_chunks()
    _, offsets, data = combined.buffers()
    bounds = (
        np.frombuffer(offsets, np.int64, len(combined) + 1, 8 * combined.offset)
        // np.dtype(dtype).itemsize
    )
    return (
        np.frombuffer(data or b"", dtype, bounds[-1])[bounds[0] :],
        bounds - bounds[0],
    )
