"""Bag-of-words encoding over the vocabulary of a block of search items, and scoring of bags against those items.

A term is a run of ASCII alphanumeric or non-ASCII characters, with only A to Z lowercased. A bag is serialized as one
binary value of (term id, count) pairs sorted by term id, so equal bags have identical bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from warpweft.llm.batches import (
    lengths_to_offsets,
    to_flat_bytes,
    from_flat_bytes,
    offsets_to_parent_indices,
    concat_ranges,
    runs,
    split_on_whitespace,
)
from warpweft.packing import from_binary_runs, to_binary_runs

_TERM_BYTE_MAP = np.uint8(
    [
        *(ord(c.lower() if c.isalnum() else " ") for c in map(chr, range(128))),
        *range(128, 256),
    ]
)
_MAX_BATCH_CELLS = 1 << 20


class TermBags(NamedTuple):
    """Term counts in CSR layout: bag ``b`` holds ``terms[bounds[b]:bounds[b + 1]]`` with the matching ``counts``."""

    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def tally(cls, bag_indices: np.ndarray, terms: np.ndarray, n_bags: int) -> TermBags:
        pairs, counts = np.unique(
            bag_indices.astype(np.int64) << 32 | terms, return_counts=True
        )
        return cls(
            pairs & 0xFFFFFFFF,
            counts,
            lengths_to_offsets(np.bincount(pairs >> 32, minlength=n_bags)),
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> TermBags:
        values, offsets = from_binary_runs(packed, "<u4")
        return cls(*values.astype(np.int64).reshape(-1, 2).T, offsets // 2)

    def pack(self) -> pa.Array:
        return to_binary_runs(
            np.column_stack([self.terms, self.counts]).astype("<u4").ravel(),
            2 * self.bounds,
        )


class InvertedIndexBlock:
    """An inverted index over a block of item ``texts``: the vocabulary and a posting list for each term."""

    def __init__(self, texts: pa.Array):
        terms, offsets = _tokenize_terms(texts)
        encoded = terms.dictionary_encode()
        self.n_items = len(texts)
        self.vocabulary = encoded.dictionary
        self._items, self._repeats, self._bounds = TermBags.tally(
            encoded.indices.to_numpy(),
            offsets_to_parent_indices(offsets),
            len(self.vocabulary),
        )

    def restrict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``(n_terms, bag)`` per text: its total term count and the bag of its in-vocabulary terms."""
        terms, offsets = _tokenize_terms(texts)
        term_ids = pc.index_in(terms, self.vocabulary).fill_null(-1).to_numpy()
        bags = TermBags.tally(
            offsets_to_parent_indices(offsets)[term_ids >= 0],
            term_ids[term_ids >= 0],
            len(texts),
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), bags.pack()], ["n_terms", "bag"]
        )

    def sums(
        self, bags: TermBags, weights: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Score each bag against each item by summing its term ``weights`` times their frequencies in the item.

        Yields ``(start, scores)`` for each batch of bags, with ``scores`` indexed as ``[bag - start, item]``.
        """
        bag_indices = offsets_to_parent_indices(bags.bounds)
        n_postings = np.diff(self._bounds)[bags.terms]
        cumulative_cost = (
            lengths_to_offsets(n_postings)[bags.bounds]
            + np.arange(len(bags.bounds)) * self.n_items
        )
        for batch in runs(cumulative_cost, _MAX_BATCH_CELLS):
            term_slice = slice(bags.bounds[batch.start], bags.bounds[batch.stop])
            postings = concat_ranges(
                self._bounds[bags.terms[term_slice]], n_postings[term_slice]
            )
            flat_indices = (
                np.repeat(
                    (bag_indices[term_slice] - batch.start) * self.n_items,
                    n_postings[term_slice],
                )
                + self._items[postings]
            )
            scores = np.zeros((batch.stop - batch.start) * self.n_items, np.int64)
            np.add.at(
                scores,
                flat_indices,
                np.repeat(weights[term_slice], n_postings[term_slice])
                * self._repeats[postings],
            )
            yield batch.start, scores.reshape(-1, self.n_items)


def _tokenize_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_flat_bytes(texts)
    return split_on_whitespace(
        from_flat_bytes(_TERM_BYTE_MAP[data], offsets, pa.string())
    )
