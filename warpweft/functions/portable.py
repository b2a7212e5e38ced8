"""Arithmetic that gives bit-identical results on NumPy arrays and Spark columns."""

from __future__ import annotations

from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Numbers = TypeVar("Numbers", float, np.ndarray, Column)

# Two double-precision values of ``a b - c d`` compare correctly if they differ by this fraction of their terms.
ROUNDING_TOLERANCE = 2.0**-49

_PRIME = 2**31 - 1
_SPLITTER = 2.0**27 + 1


def product_difference(
    a: Numbers, b: Numbers, c: Numbers, d: Numbers
) -> tuple[Numbers, Numbers]:
    """Return ``a b - c d`` as a (nearest double, remainder) pair. Pairs sort in the same order as the exact values.

    The result is exact for integers below 2^52, and for such integers scaled by any power of two (Dekker, 1971).
    """
    (left, left_error), (right, right_error) = _two_product(a, b), _two_product(c, d)
    rounded_diff = left - right
    right_virtual = left - rounded_diff
    error = (
        (left - (rounded_diff + right_virtual))
        + (right_virtual - right)
        + (left_error - right_error)
    )
    nearest = rounded_diff + error
    return nearest, error - (nearest - rounded_diff)


def _two_product(a: Numbers, b: Numbers) -> tuple[Numbers, Numbers]:
    """Return the rounded product and its rounding error. Products of the 26-bit halves are exact."""
    (a_high, a_low), (b_high, b_low), product = _halves(a), _halves(b), a * b
    return (
        product,
        a_high * b_high - product + a_high * b_low + a_low * b_high + a_low * b_low,
    )


def _halves(value: Numbers) -> tuple[Numbers, Numbers]:
    scaled = value * _SPLITTER
    high = scaled - (scaled - value)
    return high, value - high


def hash_to_uniform(ids: Numbers, seed: int, salt: Numbers = 0) -> Numbers:
    """Hash each 64-bit id to a uniform value in the open interval (0, 1), varying with ``seed`` and ``salt``."""
    value = ids % _PRIME + _PRIME
    for offset in (
        (48_271 * seed + 1_234_567) % _PRIME,
        salt + (16_807 * seed + 7_654_321) % (_PRIME // 2),
    ):
        # Raising to the fifth power is a bijection modulo this prime.
        value = (value + offset) % _PRIME
        square = value * value % _PRIME
        value = square * square % _PRIME * value % _PRIME
    return (value + 0.5) / _PRIME
