"""Latent-vector expressions evaluated inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Number of latent factors of the rating model.
RANK = 10


def dot(a, b) -> Column:
    """Dot product of two equally long numeric arrays, as DOUBLE."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def fixed_user_vector(user_id, rank: int = RANK) -> Column:
    """Stand-in user vector: component j is ((u*(j+3) + 7j) mod 17 - 8) / 16."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.transform(
        F.sequence(F.lit(0), F.lit(rank - 1)),
        lambda j: (F.pmod(u.cast("bigint") * (j + 3) + j * 7, F.lit(17)) - 8).cast("double") / 16.0,
    )


def fixed_movie_vector(movie_id, rank: int = RANK) -> Column:
    """Stand-in movie vector: component j is ((m*(j+5) + 3j) mod 13 - 6) / 16."""
    m = F.col(movie_id) if isinstance(movie_id, str) else movie_id
    return F.transform(
        F.sequence(F.lit(0), F.lit(rank - 1)),
        lambda j: (F.pmod(m.cast("bigint") * (j + 5) + j * 3, F.lit(13)) - 6).cast("double") / 16.0,
    )


def to_double_array(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.transform(c, lambda x: x.cast("double"))
