"""Exact and fuzzy matching of lexicon words and phrases in texts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from warpweft.llm.batches import (
    MemoizedTransform,
    Words,
    lengths_to_offsets,
    to_flat_bytes,
    from_flat_bytes,
    split_on_whitespace,
)
from warpweft.llm.levenshtein import MAX_TERM_LETTERS, LexiconTrie
from warpweft.llm.term_context import ContextModel, HitContexts

# Punctuation treated as word separators. Symbols often substituted for letters, such as * @ $ !, are excluded.
_SEPARATORS = b",.;:?()[]{}<>/\\|-"
_SEPARATOR_TO_SPACE = np.frombuffer(
    bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)), np.uint8
)


def edit_tolerance(word: str) -> int:
    """Return the maximum edit distance allowed for ``word``.

    Short words must match exactly because they are too similar to harmless ones. Very long words must also match exactly.
    """
    return (
        0
        if len(word) < 5 or len(word) > MAX_TERM_LETTERS
        else 1 if len(word) < 9 else 2
    )


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts and normalize the words for lexicon matching."""
    words = Words.split(_replace_separators(texts))
    return words.respelled(_normalize_words(words.distinct))


class TermHits(NamedTuple):
    """One entry per term occurrence. ``position`` is the word offset in the text, and ``word`` is the first matched word."""

    text: np.ndarray
    position: np.ndarray
    word: pa.Array
    term: np.ndarray
    edits: np.ndarray
    contexts: HitContexts


class TermMatcher:
    """Finds ``terms`` in batches of texts. Words in ``ordinary`` are never treated as misspellings.

    Terms are tokenized the same way as texts, so a term may be a phrase. ``words`` holds the distinct words of all terms.
    """

    def __init__(
        self,
        terms: Sequence[str],
        context: ContextModel,
        ordinary: Collection[str] = (),
        misspellings: bool = True,
    ):
        self.words, codes, offsets = extract_normalized_words(
            pa.array(terms, pa.string())
        )
        vocabulary = self.words.to_pylist()
        self._context = context
        self._ordinary = pa.array(ordinary, pa.string())
        self._tolerant = np.int32(
            [
                code
                for code, word in enumerate(vocabulary)
                if misspellings and edit_tolerance(word)
            ]
        )
        fuzzy_words = [vocabulary[code] for code in self._tolerant]
        self._trie = LexiconTrie(fuzzy_words, list(map(edit_tolerance, fuzzy_words)))

        # Build a word-level trie of the terms. Transition ``n``, keyed by (node, word code), leads to node ``n + 1``.
        transitions, term_by_node = {}, {}
        for term_id, (start, stop) in enumerate(pairwise(offsets)):
            node = 0
            for code in codes[start:stop].tolist():
                node = transitions.setdefault(node << 32 | code, len(transitions) + 1)
            term_by_node.setdefault(node, term_id)
        self._steps = pa.array(list(transitions), pa.int64())
        self._term_at = np.array(
            [term_by_node.get(node, -1) for node in range(len(transitions) + 1)]
        )
        self._described = MemoizedTransform(self._describe)

    def __call__(self, texts: pa.Array) -> tuple[TermHits, np.ndarray]:
        """Return the hits, sorted by position and then length, and the word count of each text."""
        words, offsets = split_on_whitespace(_replace_separators(texts))
        codes, edits, cues = (
            field.to_numpy() for field in self._described(words).flatten()
        )
        text_indices, starts, stops, term_ids = self._phrases(codes, offsets)
        contexts = self._context.judge(
            cues, starts, stops - 1, (offsets[text_indices], offsets[text_indices + 1])
        )
        n_edits = np.subtract(*lengths_to_offsets(edits)[[stops, starts]])
        return TermHits(
            text_indices,
            starts - offsets[text_indices],
            _normalize_words(words.take(starts)),
            term_ids,
            n_edits,
            contexts,
        ), np.diff(offsets)

    def match(self, normalized_words: pa.Array) -> pa.StructArray:
        """Return ``(code, edits)`` per word, where ``code`` indexes the nearest match in ``words``, or is -1 if none."""
        codes = (
            pc.index_in(normalized_words, self.words).fill_null(-1).to_numpy().copy()
        )
        nearest, edits = self._trie.nearest(normalized_words)
        fuzzy_indices = np.flatnonzero((edits > 0) & (codes < 0))
        fuzzy_indices = fuzzy_indices[
            ~pc.is_in(normalized_words.take(fuzzy_indices), self._ordinary).to_numpy(
                zero_copy_only=False
            )
        ]
        n_edits = np.zeros(len(normalized_words), np.int8)
        codes[fuzzy_indices], n_edits[fuzzy_indices] = (
            self._tolerant[nearest[fuzzy_indices]],
            edits[fuzzy_indices],
        )
        return pa.StructArray.from_arrays([codes, n_edits], ["code", "edits"])

    def _describe(self, words: pa.Array) -> pa.StructArray:
        normalized_words = _normalize_words(words)
        fields = [
            *self.match(normalized_words).flatten(),
            self._context.cues(words, normalized_words),
        ]
        return pa.StructArray.from_arrays(fields, ["code", "edits", "cues"])

    def _phrases(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text index, start, stop and term id of every span of ``codes`` that matches a term."""
        starts = np.flatnonzero(codes >= 0)
        candidates = np.array(
            [
                np.searchsorted(offsets, starts, "right") - 1,
                starts,
                starts,
                np.zeros_like(starts),
            ]
        )
        matches = [candidates[:, :0]]
        while candidates.size:
            text_indices, starts, stops, nodes = candidates
            nodes = (
                pc.index_in(nodes << 32 | codes[stops], self._steps)
                .fill_null(-1)
                .to_numpy()
                + 1
            )
            matches.append(
                np.array([text_indices, starts, stops + 1, self._term_at[nodes]])[
                    :, self._term_at[nodes] >= 0
                ]
            )
            candidates = np.array([text_indices, starts, stops + 1, nodes])[
                :, (nodes > 0) & (stops + 1 < offsets[text_indices + 1])
            ]
        matches = np.hstack(matches)
        return matches[:, np.argsort(matches[1], kind="stable")]


def _replace_separators(texts: pa.Array) -> pa.Array:
    data, offsets = to_flat_bytes(texts)
    return from_flat_bytes(_SEPARATOR_TO_SPACE[data], offsets, pa.string())


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation, symbols and possessive suffixes."""
    words = pc.utf8_lower(words)
    needs_stripping = pc.invert(pc.utf8_is_alnum(words))
    stripped = pc.replace_substring_regex(
        words.filter(needs_stripping), r"^[^\pL\pN]+|(['’]s)?[^\pL\pM\pN]*$", ""
    )
    return pc.replace_with_mask(words, needs_stripping, stripped)
