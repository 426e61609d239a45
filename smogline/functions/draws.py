"""Seeded random draws keyed by row id.

Each value depends only on (seed, column name, key), so reruns, copies of a row
and any partitioning give the same numbers; there is no per-partition generator.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_53 = (1 << 53) - 1


def keyed_uniform(seed: int, name: str, key: Column, stream: int) -> Column:
    """Uniform in (0, 1) from 53 bits of a 64-bit hash."""
    h = F.xxhash64(F.lit(seed), F.lit(name), F.lit(stream), key)
    return ((h.bitwiseAND(F.lit(_MASK_53))).cast("double") + 0.5) / float(1 << 53)


def keyed_normal(seed: int, name: str, key: Column) -> Column:
    """Standard normal by Box-Muller over two keyed uniforms."""
    u1 = keyed_uniform(seed, name, key, 0)
    u2 = keyed_uniform(seed, name, key, 1)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def keyed_draw(kind: str, mu: float, sigma: float, seed: int, name: str, key: Column) -> Column:
    z = keyed_normal(seed, name, key)
    value = F.lit(mu) + F.lit(sigma) * z
    if kind == "lognormal":
        return F.exp(value)
    if kind == "normal":
        return value
    raise ValueError(f"unknown distribution {kind!r}")
