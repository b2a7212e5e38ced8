"""A byte-level BPE vocabulary with end-of-word suffixes, loaded from the ``tokenizers`` library's JSON format."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from warpweft.llm.batches import to_list_array, lengths_to_offsets, to_flat_bytes
from warpweft.llm.merges import MergeTable

_NORMALIZER_CONFIG = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# ASCII and Latin letters. Such text is already NFC-normalised and behaves the same in every Unicode version.
_PLAIN_TEXT_PATTERN = r"^[\x21-\x7E\x{C0}-\x{24F}]*$"


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary. ``byte_ids[0]`` maps bytes inside a word to token ids; ``byte_ids[1]`` maps word-final bytes."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: MergeTable
    special_ids: dict[str, int]
    word_pattern: str

    @classmethod
    def from_json(cls, tokenizer_json: str) -> Vocabulary:
        """Parse a tokenizer's JSON. Unsupported preprocessing or merge settings are rejected, not approximated."""
        config = json.loads(tokenizer_json)
        if not _is_supported(config):
            raise ValueError(
                "expected a lower-casing byte-level BPE tokenizer with word ends and no decoder"
            )
        model = config["model"]
        ids = model["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (ids | special_ids).items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        )
        return cls(
            pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
            ),
            np.int32(
                [
                    [ids[char + suffix] for char in _byte_alphabet()]
                    for suffix in ("", model["end_of_word_suffix"])
                ]
            ),
            MergeTable(merges.reshape(-1, 3)),
            special_ids,
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split whitespace-delimited chunks into normalised words. Special tokens are preserved as separate words."""
        plain_mask = pc.match_substring_regex(chunks, _PLAIN_TEXT_PATTERN)
        for special_token in self.special_ids:
            plain_mask = pc.and_not(
                plain_mask, pc.match_substring(chunks, special_token)
            )
        split_plain = regex.compile(self.word_pattern).findall
        split_general = self._general_splitter()
        words = [
            split_plain(chunk.lower()) if is_plain else split_general(chunk)
            for chunk, is_plain in zip(
                chunks.to_numpy(zero_copy_only=False),
                plain_mask.to_numpy(zero_copy_only=False),
            )
        ]
        return to_list_array(
            pa.array(list(chain.from_iterable(words)), pa.string()),
            lengths_to_offsets(list(map(len, words))),
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to the bytes of each word and return its token ids."""
        special_index = (
            pc.index_in(words, pa.array(self.special_ids, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        data, offsets = to_flat_bytes(pc.if_else(special_index >= 0, " ", words))
        symbols = self.byte_ids[0, data]
        last_positions = offsets[1:] - 1
        special_ids = np.int32([*self.special_ids.values(), -1])[special_index]
        symbols[last_positions] = np.where(
            special_index >= 0, special_ids, self.byte_ids[1, data[last_positions]]
        )
        return self.merges.merge(symbols, offsets)

    def _general_splitter(self) -> Callable[[str], list[str]]:
        """Build a word splitter on ``tokenizers`` itself, since non-Latin results depend on its Unicode version."""
        normalize = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        split = pre_tokenizers.Split(
            Regex(self.word_pattern), "removed", invert=True
        ).pre_tokenize_str
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def split_segment(segment: str) -> list[str]:
            return (
                [segment]
                if segment in self.special_ids
                else [word for word, _ in split(normalize(segment))]
            )

        return lambda chunk: list(
            chain.from_iterable(map(split_segment, special_pattern.split(chunk)))
        )


def _byte_alphabet() -> list[str]:
    """Return the character for each byte: visible Latin-1 maps to itself, the rest to code points from U+0100."""
    code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(code_points))
        for byte in range(256)
    ]


def _is_supported(config: dict) -> bool:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [step["type"] for step in steps] != ["Split", "ByteLevel"]:
        return False
    split, byte_level = steps
    unsupported_options = [
        config["decoder"],
        *map(byte_level.get, ["add_prefix_space", "use_regex"]),
        *map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"]),
        *(token[flag] for token in config["added_tokens"] for flag in _TOKEN_OPTIONS),
    ]
    return (
        not any(unsupported_options)
        and bool(model.get("end_of_word_suffix"))
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZER_CONFIG
        and (split["behavior"], split["invert"], list(split["pattern"]))
        == ("Removed", True, ["Regex"])
    )
