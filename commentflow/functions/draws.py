"""Reproducible per-row draws in [0, 1).

A draw depends only on the seed and a key of the row, never on partitioning or
on which executor computes it, so a recomputed partition keeps the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0
TWO_POW_53 = float(1 << 53)


def md5_draw(key: str | Column, seed: int = 42) -> Column:
    """First 8 hex digits of MD5('<seed>:<key>') as an unsigned number / 2^32.

    Rows sharing a key share the draw."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def hash_draw(*keys: str | Column, seed: int = 42) -> Column:
    """A uniform draw from a 64-bit hash of the seed and the keys.

    Each row is an independent Bernoulli trial when compared with a rate."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), *cols)
    # Keep the low 53 bits so the quotient is an exact double in [0, 1).
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(TWO_POW_53)
