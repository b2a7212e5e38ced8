"""Exact byte-pair encoding (BPE) merges: apply the lowest-ranked applicable merge first, and the leftmost on a tie."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa

from warpweft.llm.batches import to_list_array

# Words up to this many symbols use the vectorized merge. It is quadratic in word length, so longer words use a heap.
_MAX_STACKED_SYMBOLS = 64
_IDS = pa.list_(pa.int32())


class MergeTable:
    """Lookup table of BPE merge rules. ``merges`` has one row ``(left id, right id, merged id)`` per rank."""

    def __init__(self, merges: np.ndarray):
        pair_keys = merges[:, 0].astype(np.int64) << 32 | merges[:, 1]
        self._none = len(merges)
        self._ranks = np.append(np.argsort(pair_keys), self._none).astype(np.int32)
        self._pairs = np.append(np.sort(pair_keys), np.iinfo(np.int64).max)
        self._merged = merges[:, 2].astype(np.int32)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the merged token ids of non-empty words, given as a ragged array of their initial symbol ids."""
        lengths = np.diff(offsets)
        long_words = np.flatnonzero(lengths > _MAX_STACKED_SYMBOLS)
        result_indices = [long_words]
        results = [
            pa.array(
                [
                    self._merge_long(symbols[offsets[word] : offsets[word + 1]])
                    for word in long_words
                ],
                _IDS,
            )
        ]

        # Each matrix row is a word followed by a -1 sentinel, which never merges. Each iteration shortens all rows by
        # one symbol, and words are added to the matrix once its width has shrunk to their initial length.
        max_width = int(lengths[lengths <= _MAX_STACKED_SYMBOLS].max(initial=0))
        active, (matrix, ranks) = np.empty(0, np.intp), np.empty(
            (2, 0, max_width + 1), np.int32
        )
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_rows = np.full((len(new_words), width + 1), -1, np.int32)
            new_rows[:, :-1] = symbols[offsets[new_words, None] + np.arange(width)]
            active = np.append(active, new_words)
            matrix = np.vstack([matrix, new_rows])
            ranks = np.vstack(
                [ranks, self._rank_of(new_rows, np.roll(new_rows, -1, axis=1))]
            )
            done = ranks.min(axis=1) == self._none
            result_indices.append(active[done])
            results.append(
                to_list_array(
                    matrix[done, :-1].ravel(), np.arange(done.sum() + 1) * width
                )
            )
            active, (matrix, ranks) = active[~done], self._merge_once(
                matrix[~done], ranks[~done]
            )
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(result_indices))
        )

    def _merge_once(
        self, matrix: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(matrix))
        merge_pos = ranks.argmin(axis=1)
        width = matrix.shape[1]
        matrix[rows, merge_pos] = self._merged[ranks[rows, merge_pos]]
        keep_mask = np.arange(width) != merge_pos[:, None] + 1
        matrix = matrix[keep_mask].reshape(-1, width - 1)
        ranks = ranks[keep_mask].reshape(-1, width - 1)
        for left in (merge_pos - 1, merge_pos):
            ranks[rows, left] = self._rank_of(
                matrix[rows, left], matrix[rows, left + 1]
            )
        return matrix, ranks

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return self._ranks[np.where(self._pairs[indices] == pair_keys, indices, -1)]

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        ids = [*symbols.tolist(), -1]
        ranks = [*self._rank_of(symbols, np.array(ids[1:])).tolist(), self._none]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != self._none
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos], ranks[removed_pos] = (
                int(self._merged[rank]),
                -1,
                self._none,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                ranks[left] = int(self._rank_of(ids[left], ids[right]))
                if ranks[left] != self._none:
                    heapq.heappush(heap, (ranks[left], left))
        return [symbol for symbol in ids if symbol >= 0]
