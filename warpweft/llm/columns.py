"""Built-in column expressions that the text operators share."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it inside a loop over an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def row_key(row_id: str = "doc_id", text: str = "text") -> Column:
    """A join key that is never null, and that rows share only if both their id and their text are equal."""
    return concat_ws(":", row_id, xxhash64(text))


def temp_column_name() -> str:
    """A name for a working column that no table has."""
    return f"_{uuid.uuid4().hex}"


def is_held_out(n_folds: int) -> Column:
    """Whether a row is in the first of ``n_folds`` folds, by the CRC-32 of its id. A null id is not."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(False))


def explode_shingles(
    frame: DataFrame, widths: Iterable[int], combine: Callable[..., Column], name: str
) -> DataFrame:
    """Replace the array ``words`` by a row per ``position`` and width, with those words combined as ``name``.

    Shingles that would run past the end are cut short. Unlike ``transform``, this loop runs in generated code.
    """
    words = col("words")
    position = col("position")
    placed = frame.withColumn(
        "position", explode(when(size(words) > 0, sequence(lit(0), size(words) - 1)))
    )
    shingles = [
        combine(*(get(words, position + step) for step in range(width)))
        for width in widths
    ]
    return placed.withColumn(
        name, shingles[0] if len(shingles) == 1 else explode(array(*shingles))
    ).drop("words")
