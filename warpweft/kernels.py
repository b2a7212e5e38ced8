"""NumPy kernels shared by Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Sized so that the dense rows gathered for one batch of entries fit in the CPU cache.
_ENTRY_BATCH_SIZE = 1_024

# Maximum length of a dense accumulator. A longer input raises the limit to its own length.
_MAX_DENSE_CELLS = 2_000_000


def sum_by_cell(
    cells: np.ndarray, values: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``cells`` and the sum of ``values`` for each.

    Uses sort-based aggregation when a dense accumulator would be mostly empty or too large.
    """
    if n_cells > max(len(cells), min(8 * len(cells), _MAX_DENSE_CELLS)):
        cells, order = _stable_sort(cells, n_cells)
        starts = np.flatnonzero(np.diff(cells, prepend=-1) != 0)
        return cells[starts], np.add.reduceat(values[order], starts)
    sums = np.bincount(cells, values, n_cells)
    nonzero_cells = np.flatnonzero(sums != 0)
    return nonzero_cells, sums[nonzero_cells]


def _stable_sort(cells: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted cells and their original indices.

    When a cell and its index fit in one int64, sorting the packed keys is much faster than an argsort.
    """
    index_bits = len(cells).bit_length()
    if int(n_cells).bit_length() + index_bits > 63:
        order = np.argsort(cells, kind="stable")
        return cells[order], order
    keys = np.left_shift(cells, index_bits, dtype=np.int64)
    keys |= np.arange(len(cells))
    keys.sort()
    return keys >> index_bits, np.bitwise_and(keys, (1 << index_bits) - 1, out=keys)


def sparse_times_dense(
    lengths: np.ndarray, cols: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply a CSR matrix by a dense matrix, batching rows of equal length."""
    product = np.zeros((len(lengths), dense.shape[1]))
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    unique_lengths, group_starts = np.unique(lengths[order], return_index=True)
    for length, rows in zip(unique_lengths, np.split(order, group_starts[1:])):
        for offset in range(0, length, _ENTRY_BATCH_SIZE):
            entry_offsets = np.arange(offset, min(length, offset + _ENTRY_BATCH_SIZE))
            rows_per_batch = _ENTRY_BATCH_SIZE // len(entry_offsets)
            for batch_rows in np.split(
                rows, range(rows_per_batch, len(rows), rows_per_batch)
            ):
                entry_indices = starts[batch_rows, None] + entry_offsets
                product[batch_rows] += (
                    values[entry_indices][:, None]
                    @ dense.take(cols[entry_indices], axis=0)
                )[:, 0]
    return product


def sparse_times_sparse(
    lengths: np.ndarray,
    cols: np.ndarray,
    values: np.ndarray,
    right_indptr: np.ndarray,
    right_cols: np.ndarray,
    right_values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the product of two CSR matrices as a dense array. Only pairs of stored entries are multiplied."""
    right_starts = right_indptr[cols]
    n_pairs = right_indptr[cols + 1] - right_starts
    right_indices = np.arange(n_pairs.sum()) + np.repeat(
        right_starts - (np.cumsum(n_pairs) - n_pairs), n_pairs
    )
    cells = (
        np.repeat(np.repeat(np.arange(len(lengths)) * width, lengths), n_pairs)
        + right_cols[right_indices]
    )
    sums = np.bincount(
        cells,
        np.repeat(values, n_pairs) * right_values[right_indices],
        len(lengths) * width,
    )
    return sums.astype(float, copy=False).reshape(len(lengths), width)


def run_length_encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the id and length of each run of consecutive equal ids."""
    starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] ^ 1))
    return ids[starts], np.diff(starts, append=len(ids))


def sum_consecutive_by_id(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum the vectors of each run of equal ids across ``(ids, vectors)`` blocks, buffering one block at a time."""
    buffered = None
    for ids, vectors in blocks:
        run_ids, run_lengths = run_length_encode(ids)
        if len(run_ids) < len(ids):
            vectors = sparse_times_dense(
                run_lengths, np.arange(len(ids)), np.ones(len(ids)), vectors
            )
        if buffered is not None and buffered[0][-1] == run_ids[0]:
            vectors = np.vstack([vectors[:1] + buffered[1][-1], vectors[1:]])
            buffered = (buffered[0][:-1], buffered[1][:-1])
        if buffered is not None:
            yield buffered
        buffered = run_ids, vectors
    if buffered is not None:
        yield buffered
