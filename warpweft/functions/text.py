"""Column expressions for parsing numbers and tokenizing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, when

# Stricter than Spark's casts, which also accept whitespace around integers and forms like "NaN", "1d" or "0x1p3".
_INDEX_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_WORD_PATTERN = r"\p{L}+"


def parse_index(field: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer. Return null for invalid input."""
    return when(field.rlike(_INDEX_PATTERN), field.try_cast("long"))


def parse_decimal(field: Column) -> Column:
    """Parse a decimal number as a double, allowing surrounding ASCII whitespace. Return null for invalid input."""
    return when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into maximal runs of Unicode letters."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
