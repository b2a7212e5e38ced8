"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a context, with one arc per word observed after it. Any other word follows the failure arc to the
next shorter context and incurs the state's backoff weight. The empty context has an arc for every word.

Smoothing is Witten-Bell interpolation, ``p(w|h) = (c(hw) + t(h) p(w|h')) / (c(h) + t(h))``. The number ``t(h)`` of
distinct words after ``h`` is estimated with Heaps' law rather than counted. The model remains normalised, and
any subset of it can be built from the counts of that subset's n-grams alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# End-of-text token id. It also serves as the start context of the next text.
END = 0

_TOKENS_PER_LANE = 32


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters, where ``t(h) = heaps_factor * c(h) ** heaps_exponent``.

    ``pseudo_count`` is added to the count of every unigram, including a single unknown word.
    """

    pseudo_count: float = 0.1
    heaps_factor: float = 4.0
    heaps_exponent: float = 0.75

    def unigram(self, counts: np.ndarray, n_tokens: int, n_distinct: int) -> np.ndarray:
        return (counts + self.pseudo_count) / (
            n_tokens + self.pseudo_count * (n_distinct + 1)
        )

    def interpolate(
        self,
        ngrams: NGrams,
        counts: np.ndarray,
        context_counts: np.ndarray,
        lower_probs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram probabilities, interpolated with the next lower order, and per-context backoff weights."""
        n_types = (
            self.heaps_factor * np.maximum(context_counts, 1) ** self.heaps_exponent
        )
        total = context_counts + n_types
        return (n_types[ngrams.context] * lower_probs[ngrams.suffix] + counts) / total[
            ngrams.context
        ], n_types / total


class NGrams(NamedTuple):
    """Sorted n-grams of one order. ``context`` and ``suffix`` index the next lower order and are 0 for unigrams."""

    context: np.ndarray
    word: np.ndarray
    suffix: np.ndarray


class BackoffAutomaton:
    """Backoff automaton built from the n-grams of each order, their ``counts`` and the unigram probabilities."""

    def __init__(
        self,
        orders: list[NGrams],
        counts: list[np.ndarray],
        unigram: np.ndarray,
        smoothing: Smoothing,
    ):
        # State 0 is the empty context, followed by the n-grams of every order except the highest.
        state_offsets = np.cumsum([0, 1, *(len(ngrams.word) for ngrams in orders)])
        self._n_words = len(unigram)
        self._order = len(orders)
        self._start = state_offsets[1] + END if len(orders) > 1 else 0
        # The arcs of the empty context come first, so their indices equal their word ids.
        arc_offsets = np.cumsum([0, len(unigram), *map(np.count_nonzero, counts[1:])])
        self._keys, self._targets, self._weights = (
            np.empty(arc_offsets[-1], dtype) for dtype in ("i8", "i4", "f8")
        )
        self._failure_targets, self._failure_weights = (
            np.zeros(state_offsets[-2], dtype) for dtype in ("i4", "f8")
        )

        probabilities = unigram
        for level, (ngrams, count) in enumerate(zip(orders, counts)):
            arcs = slice(*arc_offsets[level : level + 2])
            states = slice(*state_offsets[level : level + 2])
            if level:
                probabilities, backoff = smoothing.interpolate(
                    ngrams, count, counts[level - 1], probabilities
                )
                self._failure_targets[states] = (
                    state_offsets[level - 1] + orders[level - 1].suffix
                )
                self._failure_weights[states] = np.log10(backoff)
            seen = (count > 0) | (level == 0)
            self._keys[arcs] = (
                state_offsets[level] + ngrams.context[seen]
            ) * self._n_words + ngrams.word[seen]
            self._weights[arcs] = np.log10(probabilities[seen])
            if level + 1 < len(orders):
                self._targets[arcs] = state_offsets[level + 1] + np.flatnonzero(seen)
            else:
                self._targets[arcs] = state_offsets[level] + ngrams.suffix[seen]
            self._targets[arcs][ngrams.word[seen] == END] = self._start

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word and return the next states and the log10 probabilities."""
        states, weights = states.astype(np.int64), np.zeros(len(states))
        arcs = words.astype(np.int64)
        pending = np.flatnonzero(states)
        while len(pending):
            lookup_keys = states[pending] * self._n_words + words[pending]
            # Sort the keys for CPU cache locality: consecutive binary searches then share most of their steps.
            sort_order = np.argsort(lookup_keys)
            pending = pending[sort_order]
            lookup_keys = lookup_keys[sort_order]
            positions = np.searchsorted(self._keys, lookup_keys).clip(
                max=len(self._keys) - 1
            )
            found = self._keys[positions] == lookup_keys
            arcs[pending[found]] = positions[found]
            unmatched = pending[~found]
            weights[unmatched] += self._failure_weights[states[unmatched]]
            states[unmatched] = self._failure_targets[states[unmatched]]
            pending = unmatched[states[unmatched] > 0]
        return self._targets[arcs], weights + self._weights[arcs]

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token of ``END``-terminated texts, in one left-to-right pass.

        The tokens are split into fixed-size lanes that advance in lockstep. A state depends only on the last
        ``order - 1`` tokens, so reading those first puts each lane in the final state of the previous lane.
        """
        overlap = self._order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _TOKENS_PER_LANE), constant_values=END
        )
        starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.zeros(len(starts), np.int32)
        weights = np.empty((len(starts), overlap + _TOKENS_PER_LANE))
        for offset in range(overlap + _TOKENS_PER_LANE):
            states, weights[:, offset] = self.step(states, padded[starts + offset])
        return weights[:, overlap:].ravel()[: len(tokens)]
