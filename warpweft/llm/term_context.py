"""Classify an insult as a mention or a direct use, based on the cues in its context window.

Quotation marks around a hit and reporting words before it are evidence of a *mention*. Second-person words are evidence
against one, unless they are inside the same quotation, and they increase the weight of a direct use. Cue weights decay
with distance and are summed into the log-odds of a mention. A reporting word directly after a first-person word such as
"I" or "my" is ignored, since "I said" and "mark my words" emphasize an insult rather than attribute it to someone else.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from warpweft.llm.term_weights import logistic

CONTEXT_TYPES = "quoted", "reported", "aimed", "plain"

# Cue words for reported speech, the second person and the first person (en, de, fr, es).
_REPORTING_CUES = """said says wrote writes called calling shouted posted quote quoted word words term slur insult
    sagte schrieb nannte wort zitat traité écrit mot insulte dijo escribió llamó palabra insulto"""
_SECOND_PERSON_CUES = (
    "you you're you’re your yourself dich dir bist toi tu t'es vous eres tú usted"
)
_FIRST_PERSON_CUES = "i we my our i've i’ve ich wir mein j'ai j’ai mon yo mi"

_OPENS = 1
_CLOSES = 2
_REPORTS = 4
_AIMS = 8
_OWNS = 16
_OPENING_QUOTE_PATTERN = r"""^([“„«‘]|["'][\pL\pN])"""
_CLOSING_QUOTE_PATTERN = r"""(["'”»’]|.“)!*$"""


class HitContexts(NamedTuple):
    """For each hit, the index of the best match in ``CONTEXT_TYPES`` and the multiplier for its term weight."""

    kind: np.ndarray
    factor: np.ndarray


@dataclass(frozen=True)
class ContextModel:
    """Scores the context of a hit. Cue words have full weight next to the hit and none beyond ``window`` words.

    The weight multiplier is ``mention_factor`` for a definite mention, 1 for a plain use, and up to 2 for a use
    directed at the reader.
    """

    reporting: tuple[str, ...] = tuple(_REPORTING_CUES.split())
    aiming: tuple[str, ...] = tuple(_SECOND_PERSON_CUES.split())
    owning: tuple[str, ...] = tuple(_FIRST_PERSON_CUES.split())
    window: int = 6
    quote_window: int = 30
    prior: float = -3.0
    quoted_weight: float = 7.0
    reporting_weight: float = 8.0
    aiming_weight: float = -7.0
    mention_factor: float = 0.15

    def cues(self, words: pa.Array, normalized_words: pa.Array) -> np.ndarray:
        """Return a bitmask of cue flags for each word, given its raw and normalized forms."""
        words_by_flag = {
            _REPORTS: self.reporting,
            _AIMS: self.aiming,
            _OWNS: self.owning,
        }
        masks = {
            flag: pc.is_in(normalized_words, pa.array(cue_words, pa.string()))
            for flag, cue_words in words_by_flag.items()
        }
        masks[_OPENS] = pc.match_substring_regex(words, _OPENING_QUOTE_PATTERN)
        masks[_CLOSES] = pc.match_substring_regex(words, _CLOSING_QUOTE_PATTERN)
        return np.int8(
            sum(
                flag * mask.to_numpy(zero_copy_only=False)
                for flag, mask in masks.items()
            )
        )

    def judge(
        self,
        cues: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        text_bounds: tuple[np.ndarray, ...],
    ) -> HitContexts:
        """Classify the hits spanning words ``first`` to ``last``, inclusive.

        ``text_bounds`` holds the start and stop word offsets of the text containing each hit.
        """

        def find_nearest_cues(
            flag: int, at_most: np.ndarray, at_least: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            cue_positions = np.concatenate(
                [[-1], np.flatnonzero(cues & flag), [len(cues)]]
            )
            left = cue_positions[np.searchsorted(cue_positions, at_most, "right") - 1]
            right = cue_positions[np.searchsorted(cue_positions, at_least)]
            return np.where(left >= text_bounds[0], left, -np.inf), np.where(
                right < text_bounds[1], right, np.inf
            )

        def has_cue(flag: int, positions: np.ndarray) -> np.ndarray:
            return (
                (text_bounds[0] <= positions)
                & (positions < text_bounds[1])
                & (cues.take(positions, mode="clip") & flag > 0)
            )

        (prev_open, next_open), (prev_close, next_close) = find_nearest_cues(
            _OPENS, first, last + 1
        ), find_nearest_cues(_CLOSES, first - 1, last)
        in_quote_window = (
            np.maximum(first - prev_open, next_close - last) <= self.quote_window
        )
        is_quoted = (
            (prev_close < prev_open) & (next_close < next_open) & in_quote_window
        )
        reporting_score, second_person_score = np.zeros((2, len(first)))
        for distance in range(self.window):
            before = first - 1 - distance
            after = last + 1 + distance
            decay = 1 - distance / self.window
            reporting_score += decay * (
                has_cue(_REPORTS, before) & ~has_cue(_OWNS, before - 1)
            )
            for positions in (before, after):
                second_person_score += decay * (
                    has_cue(_AIMS, positions)
                    & ~(
                        is_quoted & (prev_open <= positions) & (positions <= next_close)
                    )
                )

        log_odds = (
            self.prior
            + self.quoted_weight * is_quoted
            + self.reporting_weight * reporting_score
            + self.aiming_weight * second_person_score
        )
        factors = logistic(log_odds) * self.mention_factor + logistic(-log_odds) * (
            1 + second_person_score.clip(max=1)
        )
        return HitContexts(
            np.select(
                [is_quoted & (log_odds > 0), log_odds > 0, second_person_score > 0],
                range(3),
                3,
            ),
            factors,
        )
