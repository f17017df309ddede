"""Reproducible random draws as column expressions.

A draw is a hash of ``(seed, salt, row key)``, so it depends only on the row,
never on partitioning, task order or retries: a lost executor recomputes
exactly the same values. Different salts give independent streams.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfarer.functions.columns import col_

_MANTISSA = 2 ** 53


def uniform(seed: int, salt: str, key: str | Column) -> Column:
    """Uniform double in (0, 1) from 53 bits of ``xxhash64(seed, salt, key)``."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), col_(key))
    return (F.pmod(h, F.lit(_MANTISSA)).cast("double") + 0.5) / float(_MANTISSA)


def normal(seed: int, salt: str, key: str | Column) -> Column:
    """Standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, f"{salt}/1", key)
    u2 = uniform(seed, f"{salt}/2", key)
    return F.sqrt(-2.0 * F.ln(u1)) * F.cos(2.0 * math.pi * u2)


def below(u: Column, n: Column | int) -> Column:
    """Integer in [0, n) from a uniform draw."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.least(F.floor(u * n_col), n_col - 1).cast("int")


def permuted(key: str | Column, modulus: int, multiplier: int, offset: Column | int) -> Column:
    """Affine permutation ``(multiplier * key + offset) mod modulus``.

    With ``gcd(multiplier, modulus) = 1`` distinct keys below ``modulus`` map
    to distinct values, so unique ids need no shuffle or lookup.
    """
    if math.gcd(multiplier, modulus) != 1:
        raise ValueError("multiplier and modulus must be coprime")
    k = F.pmod(col_(key), F.lit(modulus))
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return F.pmod(k * F.lit(multiplier) + off, F.lit(modulus))
