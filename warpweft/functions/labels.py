"""Column expressions for validating, sampling and selecting cluster labels."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


class TieBreak(StrEnum):
    """Tie-breaking rule for clusters with equal scores."""

    FIRST = "first"
    LAST = "last"

    def label(self, k: int) -> int:
        """Return the label selected when all ``k`` clusters tie, as they do for an empty row."""
        return 0 if self is TieBreak.FIRST else k - 1


def validate_num_clusters(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def label_or_null(k: int, label_col: str = "label") -> Column:
    """Return the label if it is in ``[0, k)``, otherwise null."""
    return expr(
        f"CASE WHEN {label_col} >= 0 AND {label_col} < {k} THEN int({label_col}) END"
    )


def seeded_label(key: str, k: int, seed: int | str) -> Column:
    """Return a uniform label in ``[0, k)``: the first eight hex digits of ``md5("seed:key")``, modulo ``k``.

    The result is deterministic, so it is reproducible across task retries and in other systems.
    """
    validate_num_clusters(k)
    return expr(f"int(bigint(conv(left(md5('{seed}:' || {key}), 8), 16, 10)) % {k})")


def seeded_fraction(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1), determined only by ``seed`` and ``keys``."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / float(2**52)


def argmax(scores: str, tie_break: TieBreak) -> Column:
    """Return the zero-based index of an array's largest element."""
    if TieBreak(tie_break) is TieBreak.FIRST:
        return expr(f"int(array_position({scores}, array_max({scores})) - 1)")
    return expr(
        f"int(size({scores}) - array_position(reverse({scores}), array_max({scores})))"
    )
