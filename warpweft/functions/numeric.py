"""Column expressions for numbers and numeric arrays."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, expr, lit

# Unroll per-element expressions up to this length: Spark generates code for them but interprets lambdas.
MAX_UNROLLED = 32


def is_finite(column: str) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return expr(f"abs({column}) < double('Infinity')")


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0.0))


def double_array(values: Iterable[float]) -> Column:
    """Build a single array literal from ``values`` with no loss of precision."""
    return expr(
        "array(" + ", ".join(f"double('{float(value)!r}')" for value in values) + ")"
    )


def long_array(values: Iterable[int]) -> Column:
    return expr(
        "CAST(array("
        + ", ".join(f"{int(value)}L" for value in values)
        + ") AS array<bigint>)"
    )


def zeros(length: Column | int) -> Column:
    return array_repeat(lit(0.0), length)


def generate_array(length: int, template: str) -> Column:
    """Build an array by evaluating the SQL expression ``template`` with each index substituted for ``{0}``."""
    if length <= MAX_UNROLLED:
        return expr(f"array({', '.join(map(template.format, range(length)))})")
    return expr(f"transform(sequence(0, {length - 1}), _p -> {template.format('_p')})")
