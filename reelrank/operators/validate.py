"""Row checks against what the rating model accepts, and id casting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import MAX_ID, id_in_range, is_finite

#: Rejection reasons of a stored ratings row, in the order they are tested.
REASON_MISSING = "missing"
REASON_ID_RANGE = "id_range"
REASON_NOT_FINITE = "not_finite"


def rating_reason(user_id="user_id", movie_id="movie_id", rating="rating"):
    """First reason a ratings row is unusable for training, NULL when valid.

    Only missing values, ids outside 0..2^31-1 and non-finite ratings reject
    a row.  Orphan movies, off-scale ratings and repeats are all valid.
    """
    u, m, r = F.col(user_id), F.col(movie_id), F.col(rating)
    return (F.when(u.isNull() | m.isNull() | r.isNull(), F.lit(REASON_MISSING))
             .when(~id_in_range(u) | ~id_in_range(m), F.lit(REASON_ID_RANGE))
             .when(~is_finite(r), F.lit(REASON_NOT_FINITE)))


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Every ratings row with ``reason``: the first rejection reason or NULL."""
    return ratings.withColumn("reason", rating_reason())


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """The rows of ``ratings`` the model accepts (reason NULL), columns unchanged."""
    return ratings.where(rating_reason().isNull())


def to_int32(c) -> "F.Column":
    """A BIGINT id as INT, NULL when it does not fit 32 bits (never wraps)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when((c >= -MAX_ID - 1) & (c <= MAX_ID), c.cast("int"))


def cast_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select ``columns`` by name; ``"int"`` columns are range-checked to 32 bits.

    Other target types use ``try_cast``, so bad values become NULL rather than
    failing the job under ANSI mode.
    """
    out = []
    for name, dtype in columns.items():
        if dtype in ("int", "integer"):
            out.append(to_int32(name).alias(name))
        else:
            out.append(F.col(name).try_cast(dtype).alias(name))
    return df.select(*out)


def project_ratings(ratings: DataFrame) -> DataFrame:
    """The ratings without their time column: (user_id, movie_id, rating)."""
    return ratings.select("user_id", "movie_id", "rating")


def conform_rating_batch(batch: DataFrame, user_col: str = "user_id", movie_col: str = "movie_id",
                         rating_col: str = "rating") -> DataFrame:
    """Submitted (user, movie, rating) records as a typed ratings relation.

    Columns are bound by name, so a batch whose columns come in another order
    cannot swap users and movies; values that do not convert become NULL
    (``try_cast``) and are then rejected by validation.
    """
    return batch.select(F.col(user_col).try_cast("bigint").alias("user_id"),
                        F.col(movie_col).try_cast("bigint").alias("movie_id"),
                        F.col(rating_col).try_cast("double").alias("rating"))
