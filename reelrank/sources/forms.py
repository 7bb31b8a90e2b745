"""Web form submissions: ordered fields read as (title, movie, rating) triples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import let, parse_id, parse_rating, strip_ws

ERR_BAD_MOVIE = "bad_movie_id"
ERR_BAD_RATING = "bad_rating"


def parse_triple(fields: Column, p: Column) -> Column:
    """The triple starting at position ``p`` as ``struct(triple_no, blank, movie_id, rating, error)``."""
    value = lambda offset: F.coalesce(F.get(fields, p + offset).getField("value"), F.lit(""))

    def result(m, r):
        error = F.when(m.isNull(), F.lit(ERR_BAD_MOVIE)).when(r.isNull(), F.lit(ERR_BAD_RATING))
        return let(error, lambda e: F.struct(
            (p / 3).cast("int").alias("triple_no"), (F.length(strip_ws(value(0))) == 0).alias("blank"),
            F.when(e.isNull(), m).alias("movie_id"), F.when(e.isNull(), r).alias("rating"), e.alias("error")))
    return let(parse_id(strip_ws(value(1))), lambda m: let(parse_rating(strip_ws(value(2))), lambda r: result(m, r)))


def parse_form_triples(forms: DataFrame, user_col: str = "user_id") -> DataFrame:
    """One row per filled triple of every form.

    Fields are read by position (names ignored, NULL values count as empty):
    triples start at 0, 3, 6, ... while the third field exists, so an
    incomplete last triple is ignored.  A triple whose title is blank after
    stripping Unicode white space was left empty and gives no row.  The movie
    and rating parse like upload lines; ``error`` is ``bad_movie_id``,
    ``bad_rating`` or NULL, and on error both values are NULL.  ``user_col``
    names the column holding each form's user id.  Output: form_id,
    triple_no, user_id, movie_id, rating, error.
    """
    n = F.size("fields")
    starts = F.when(n >= 3, F.sequence(F.lit(0), n - 3, F.lit(3))).otherwise(F.array().cast("array<int>"))
    triples = F.transform(starts, lambda p: parse_triple(F.col("fields"), p))
    return (forms.select("form_id", F.col(user_col).cast("bigint").alias("user_id"), F.inline(triples))
            .where(~F.col("blank"))
            .select("form_id", "triple_no", "user_id", "movie_id", "rating", "error"))
