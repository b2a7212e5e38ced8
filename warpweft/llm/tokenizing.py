"""Batch tokenization with the ``tokenizers`` library.

A byte-level tokenizer never merges a space or newline with a preceding non-whitespace character, or a period or comma
with a preceding letter, and a newline before a letter is always a separate token. Splitting texts at these boundaries
and encoding each distinct piece once produces the same ids several times faster. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from warpweft.llm.batches import (
    MemoizedTransform,
    to_list_array,
    lengths_to_offsets,
    to_flat_bytes,
    from_flat_bytes,
    merge_by_mask,
    concat_lists,
    runs,
)

_IDS = pa.list_(pa.int32())
_JOINED_CHUNK_BYTES = 1_000
_MAX_CACHED_PIECES = 600_000

# Pieces whose ids are unchanged by concatenation: a leading space, then no whitespace or control characters.
_JOINABLE_PATTERN = r"^ [^\pZ\pC]+$"
# Pieces the pre-tokenizer would not split further: a word of Latin or Russian letters with an optional leading space.
_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
# The character that represents the zero byte in a byte-level vocabulary.
_ZERO_BYTE_CHAR = "Ā"


class BatchTokenizer:
    """Encodes an array of texts as lists of token ids, without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        can_split = _is_byte_level(json.loads(tokenizer_json))
        self._piece_ids = (
            MemoizedTransform(self._encode_pieces, _MAX_CACHED_PIECES)
            if can_split
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._piece_ids is None:
            return _encode_each(self._tokenizer, texts)
        data, offsets = to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        newlines = _find_newlines_before_letters(data, offsets)
        for positions in (
            offsets,
            _find_spaces_after_non_whitespace(data),
            _find_punctuation_after_letters(data),
            newlines,
            newlines + 1,
        ):
            is_boundary[positions] = True
        piece_offsets = np.flatnonzero(is_boundary)
        return concat_lists(
            self._piece_ids(from_flat_bytes(data, piece_offsets, pa.string())),
            np.searchsorted(piece_offsets, offsets),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in bulk where possible. Words need only BPE merges and are delimited by zero bytes."""
        is_word = pc.match_substring_regex(pieces, _WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        word_ids = self._encode_joined(self._merger, pieces.filter(is_word), "\0")
        non_words = pieces.filter(~is_word)
        is_joinable = pc.match_substring_regex(non_words, _JOINABLE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        joinable_ids = self._encode_joined(
            self._tokenizer, non_words.filter(is_joinable), ""
        )
        remaining_ids = _encode_each(self._tokenizer, non_words.filter(~is_joinable))
        return merge_by_mask(
            is_word, word_ids, merge_by_mask(is_joinable, joinable_ids, remaining_ids)
        )

    def _encode_joined(
        self, tokenizer: Tokenizer, pieces: pa.Array, separator: str
    ) -> pa.ListArray:
        """Encode concatenated pieces, then recover the piece boundaries from the tokens' byte lengths."""
        data, offsets = to_flat_bytes(
            pc.binary_join_element_wise(pieces, separator, "")
        )
        chunk_offsets = offsets[
            [0, *(chunk.stop for chunk in runs(offsets, _JOINED_CHUNK_BYTES))]
        ]
        ids = _encode_each(
            tokenizer, from_flat_bytes(data, chunk_offsets, pa.string())
        ).values.to_numpy()
        offsets = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        if separator:
            ids, offsets = np.delete(ids, offsets[1:] - 1), offsets - np.arange(
                len(offsets)
            )
        return to_list_array(ids, offsets)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encode = tokenizer.encode_batch_fast
    return pa.array(
        [
            np.int32(encode([text], add_special_tokens=False)[0].ids)
            for text in texts.to_pylist()
        ],
        _IDS,
    )


def _find_spaces_after_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces and newlines that are guaranteed not to follow whitespace.

    The check is conservative: any character with UTF-8 lead byte C2 or E1 to E3 is treated as possible whitespace.
    """
    positions = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    prev1 = data[positions - 1]
    prev2 = data[positions - 2]
    prev3 = data[positions - 3]
    return positions[
        np.where(
            prev1 < 0x80,
            prev1 > 0x20,
            (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3)),
        )
    ]


def _find_newlines_before_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    positions = np.setdiff1d(np.flatnonzero(data == 0x0A), offsets - 1)
    return positions[_is_letter(data[positions + 1])]


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    return positions[_is_letter(data[positions - 1])]


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))


def _is_byte_level(config: dict) -> bool:
    """Return whether ``config`` describes plain byte-level BPE, where each token character represents one byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_are_safe = all(
        token["content"].isascii()
        and token["content"].split() == [token["content"]]
        and not re.search(r"^[A-Za-z]|[.,]", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        added_tokens_are_safe
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and sum(_ZERO_BYTE_CHAR in token for token in model["vocab"]) == 1
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
    )
