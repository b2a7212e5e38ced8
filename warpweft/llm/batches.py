"""Utilities for processing Arrow batches of text inside a task with bounded memory.

A ragged array is stored as flat values plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 4 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists, as delimited by ``offsets``, into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask`` back into their original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def to_flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, along with their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. This is the inverse of ``to_flat_bytes``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's token ids into one binary value of little-endian unsigned 32-bit integers."""
    return from_flat_bytes(ids.astype("<u4"), 4 * offsets.astype(np.int64), pa.binary())


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(keys, return_inverse=True)`` in half the memory. Keys must be 64-bit and non-negative."""
    order = _fast_argsort(keys.view(np.uint64))
    is_first = np.ones(len(keys), bool)
    keys = keys[order]
    is_first[1:] = keys[1:] != keys[:-1]
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys[is_first], inverse


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort by sorting each key's high bits packed with its index, as ``sort`` is much faster than ``argsort``."""
    index_bits = len(keys).bit_length()
    dropped_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 64)
    packed = keys >> dropped_bits << index_bits | np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    order = (packed & (1 << index_bits) - 1).astype(np.int32)
    return order[np.argsort(keys[order], kind="stable")] if dropped_bits else order


def splitmix64_mix(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the SplitMix64 finaliser, which is a bijection."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def runs(offsets: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a ragged array into evenly sized row slices of up to about ``budget`` values. Rows are never split."""
    step = offsets[-1] // max(1, math.ceil(offsets[-1] / budget)) + 1
    starts = np.flatnonzero(np.diff(offsets[:-1] // step, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(offsets) - 1]))


def slice_by_bytes(texts: pa.Array, budget: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of up to about ``budget`` bytes.

    Unused Arrow memory is released afterwards, since a worker may stay idle long after its task ends.
    """
    yield from runs(to_flat_bytes(texts)[1], budget)
    pa.default_memory_pool().release_unused()


def batched_udf(
    name: str,
    func_factory: Callable[[], ArrayFunction],
    return_type: str,
    budget: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over a non-null string or binary column.

    ``func_factory`` is broadcast along with any model it captures, which must be of bounded size. Each task calls
    it once and applies the returned function to about ``budget`` bytes at a time.
    """
    factory_broadcast = SparkSession.active().sparkContext.broadcast(
        cloudpickle.dumps(func_factory)
    )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = cloudpickle.loads(factory_broadcast.value)()
        for values in batches:
            for rows in slice_by_bytes(values, budget):
                yield func(values[rows])

    apply.__name__ = name
    return arrow_udf(apply, return_type)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``t`` is ``distinct[codes[bounds[t]:bounds[t + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        words, offsets = split_on_whitespace(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def respelled(self, replacements: pa.Array) -> Words:
        """Map each distinct word to its replacement and re-encode, so that equal replacements share a code."""
        encoded = replacements.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )

    def once_per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ``(text index, word code)`` pairs as two arrays."""
        pairs = np.sort(offsets_to_parent_indices(self.bounds) << 32 | self.codes)
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return pairs >> 32, pairs & 0xFFFFFFFF


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words with per-text offsets."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    non_empty = pc.binary_length(lists.values).to_numpy() > 0
    return (
        lists.values.filter(non_empty),
        lengths_to_offsets(non_empty)[lists.offsets.to_numpy()],
    )


class MemoizedTransform:
    """Applies ``func`` once per distinct string, about ``budget`` bytes at a time.

    Results are cached for the first ``capacity`` distinct strings, which tend to include the frequent ones.
    """

    def __init__(
        self, func: ArrayFunction, capacity: int = 250_000, budget: int = BATCH_BYTES
    ):
        self._compute = func
        self._capacity = capacity
        self._budget = budget
        self._keys = pa.array([], pa.string())
        self._values = func(self._keys)

    def __call__(self, strings: pa.Array) -> pa.Array:
        # Look up the cached keys in the batch rather than the reverse: the batch's hash table is much smaller to build.
        encoded = strings.dictionary_encode()
        matches = pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        indices = np.full(len(encoded.dictionary), -1, np.int32)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = encoded.dictionary.filter(indices < 0)
        indices[indices < 0] = len(self._keys) + np.arange(len(misses))

        values = pa.concat_arrays(
            [
                self._values,
                *(
                    self._compute(misses[rows])
                    for rows in slice_by_bytes(misses, self._budget)
                ),
            ]
        )
        self._keys, self._values = (
            pa.concat_arrays([self._keys, misses])[: self._capacity],
            values[: self._capacity],
        )
        return values.take(indices[encoded.indices.to_numpy()])
