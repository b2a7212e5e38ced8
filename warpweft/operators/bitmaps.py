"""Id sets stored as bitmaps, with one table row per 64-bit word.

Nearby ids, which are typical of matrix indices, share a word, so the bitmap can be broadcast even when a table with
one row per id is too large. Widely scattered ids give the same results but do not compress.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from warpweft.operators.joins import is_small, lookup_join
from warpweft.storage import checkpoint


class Bitmap:
    """A bitmap of ``df``'s ``id`` column. ``numbered_by`` optionally names a column of row numbers in id order."""

    def __init__(self, df: DataFrame, numbered_by: str | None = None):
        rank_aggs = [F.min(numbered_by).alias("_first")] if numbered_by else []
        words = df.groupBy(_word_index("id")).agg(
            expr(f"bit_or(shiftleft(1L, {_bit_offset('id')})) AS _bits"), *rank_aggs
        )
        self._words = checkpoint(words)
        self._number = numbered_by
        self._n_words = self._words.count()

    @property
    def is_small(self) -> bool:
        return is_small(self._words, self._n_words)

    def mark(self, facts: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean column to ``facts`` indicating whether ``key`` is in the set."""
        return self._join(facts, key, "left").select(
            *facts.columns, _is_bit_set(key).alias(output_col)
        )

    def keep(self, facts: DataFrame, key: str) -> DataFrame:
        """Filter ``facts`` to rows whose ``key`` is in the set, adding the ``numbered_by`` column if there is one."""
        rank = expr(f"_first + bit_count(_bits & ~shiftleft(-1L, {_bit_offset(key)}))")
        rank_cols = [rank.alias(self._number)] if self._number else []
        return (
            self._join(facts, key, "inner")
            .filter(_is_bit_set(key))
            .select(*facts.columns, *rank_cols)
        )

    def _join(self, facts: DataFrame, key: str, how: str) -> DataFrame:
        return lookup_join(
            facts.select("*", _word_index(key)),
            self._words,
            "_word",
            how,
            max_rows=self._n_words,
        )


def _word_index(key: str) -> Column:
    return shiftright(col(key).cast("long"), 6).alias("_word")


def _bit_offset(key: str) -> str:
    return f"int({key} & 63)"


def _is_bit_set(key: str) -> Column:
    return expr(f"bit_get(_bits, {_bit_offset(key)}) <=> 1")
