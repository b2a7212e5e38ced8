"""Fuzzy matching of words against a lexicon, by intersecting Levenshtein automata with a trie.

A word's automaton accepts all strings within a given edit distance of it. Its state is one bitset per edit count: bit
``i`` of bitset ``e`` is set if the characters read so far are within ``e`` edits of the word's first ``i`` characters
(Wu and Manber, 1992). The automaton traverses the trie and prunes a branch once its bitsets are empty, so the cost
depends on the few prefixes close to the word rather than on the lexicon size. Traversal is vectorized across words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from warpweft.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

MAX_TERM_LETTERS = 48

_WALK_BATCH_SIZE = 500_000


class LexiconTrie:
    """A trie of distinct ``terms`` of up to ``MAX_TERM_LETTERS`` characters, each with a maximum edit distance."""

    def __init__(self, terms: Sequence[str], tolerances: Sequence[int]):
        if any(len(term) > MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"terms may have at most {MAX_TERM_LETTERS} letters")
        # Number the nodes in breadth-first order so that each node's children are contiguous.
        prefixes = {
            "",
            *(term[:end] for term in terms for end in range(1, len(term) + 1)),
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        parents = np.array([nodes[prefix[:-1]] for prefix in nodes if prefix], np.intp)
        self._first_child = 1 + lengths_to_offsets(
            np.bincount(parents, minlength=len(nodes))
        )
        self._alphabet, self._letter = np.unique_inverse(
            [ord(prefix[-1]) if prefix else 0 for prefix in nodes]
        )
        self._term_at = np.full(len(nodes), -1)
        self._tolerance_below = np.zeros(len(nodes), np.intp)
        self._tolerances = np.array([*tolerances, -1])
        for term_idx, term in enumerate(terms):
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            self._term_at[path[-1]] = term_idx
            self._tolerance_below[path] = np.maximum(
                self._tolerance_below[path], tolerances[term_idx]
            )
        max_width = max(len(self._alphabet), np.bincount(list(map(len, nodes))).max())
        self._words_at_once = max(1, _WALK_BATCH_SIZE // max_width)
        self._longest_word = max(map(len, nodes)) + self._tolerance_below[0]

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the closest term and its edit distance for each word, or -1 for both if none matches.

        A term only matches within its own tolerance. Ties go to the first term.
        """
        lengths = pc.utf8_length(words).to_numpy()
        n_terms = len(self._tolerances)
        no_match = np.iinfo(np.int64).max
        best = np.full(len(words), no_match)
        eligible = np.flatnonzero(lengths <= self._longest_word)
        for start in range(0, len(eligible), self._words_at_once):
            batch_indices = eligible[start : start + self._words_at_once]
            word, term, edits = self._intersect(
                words.take(batch_indices), lengths[batch_indices]
            )
            np.minimum.at(best, batch_indices[word], edits * n_terms + term)
        return np.where(best == no_match, -1, best % n_terms), np.where(
            best == no_match, -1, best // n_terms
        )

    def _intersect(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return every ``(word, term, edits)`` match accepted by both the word's automaton and the trie."""
        masks = self._letter_masks(words, lengths)
        accept_bits = np.uint64(1) << lengths.astype(np.uint64)
        word = np.arange(len(words))
        node = np.zeros(len(words), np.intp)
        state = np.array(
            [
                np.full(len(words), (2 << e) - 1, np.uint64)
                for e in range(self._tolerance_below[0] + 1)
            ]
        )
        matches = []
        while len(word):
            n_children = self._first_child[node + 1] - self._first_child[node]
            word = np.repeat(word, n_children)
            node = concat_ranges(self._first_child[node], n_children)
            prev_state = np.repeat(state, n_children, axis=1)
            accept_bit = accept_bits[word]
            state = (prev_state & masks[word, self._letter[node]]) << 1
            for e in range(1, len(state)):
                state[e] |= prev_state[e - 1] | (prev_state[e - 1] | state[e - 1]) << 1
            active = np.flatnonzero(
                state[self._tolerance_below[node], np.arange(len(node))]
                & (2 * accept_bit - 1)
            )
            word = word[active]
            node = node[active]
            state = state[:, active]
            accept_bit = accept_bit[active]
            term = self._term_at[node]
            edits = (state & accept_bit == 0).sum(axis=0)
            matches.append(
                np.array([word, term, edits])[:, edits <= self._tolerances[term]]
            )
        return np.hstack(matches)

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return, for each word and each letter in the trie's alphabet, a bitmask of its positions in the word."""
        code_points = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
        )
        letters = np.searchsorted(self._alphabet, code_points).clip(
            max=len(self._alphabet) - 1
        )
        in_alphabet = self._alphabet[letters] == code_points
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        masks = np.zeros(len(words) * len(self._alphabet), np.uint64)
        flat_indices = (
            offsets_to_parent_indices(lengths_to_offsets(lengths)) * len(self._alphabet)
            + letters
        )
        np.add.at(
            masks,
            flat_indices[in_alphabet],
            np.uint64(1) << positions[in_alphabet].astype(np.uint64),
        )
        return masks.reshape(len(words), -1)
