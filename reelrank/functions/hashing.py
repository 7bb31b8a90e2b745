"""Portable integer hash used for reproducible sampling and splitting.

``bucket(a, b)`` maps a pair of integers to 0..99 with exact 64-bit integer
arithmetic, so the same pair always lands in the same bucket whatever the
partitioning, ordering or engine.  All intermediate values stay below 2^63.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Constants of the bucket hash: modulus (2^31 - 1), the two multipliers and the offset.
BUCKET_PRIME = 2147483647
BUCKET_MULT_A = 1000003
BUCKET_MULT_B = 7919
BUCKET_OFFSET = 12345


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket(a, b) -> Column:
    """Bucket 0..99 of the pair ``(a, b)``; both are cast to BIGINT."""
    p = F.lit(BUCKET_PRIME).cast("bigint")
    a_mod = F.pmod(_col(a).cast("bigint"), p)
    b_mod = F.pmod(_col(b).cast("bigint"), p)
    x = F.pmod(a_mod * F.lit(BUCKET_MULT_A) + b_mod * F.lit(BUCKET_MULT_B) + F.lit(BUCKET_OFFSET), p)
    return F.pmod(F.pmod(x * x, p), F.lit(100))


def bucket_py(a: int, b: int) -> int:
    """Plain Python form of :func:`bucket`, for tests and documentation."""
    p = BUCKET_PRIME
    x = ((a % p) * BUCKET_MULT_A + (b % p) * BUCKET_MULT_B + BUCKET_OFFSET) % p
    return (x * x % p) % 100
