"""JSON rating payloads: ``{"ratings": [{"userId": .., "movieId": .., "rating": ..}, ...]}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import parse_id, parse_rating

ERR_BAD_PAYLOAD = "bad_payload"
ERR_BAD_USER = "bad_user_id"
ERR_BAD_MOVIE = "bad_movie_id"
ERR_BAD_RATING = "bad_rating"

#: Top-level shape: an object whose "ratings" key holds an array (elements kept as JSON text).
PAYLOAD_SCHEMA = "struct<ratings: array<string>>"
#: One element, values kept as text so numbers and numeric strings parse alike.
ELEMENT_SCHEMA = "struct<userId: string, movieId: string, rating: string>"

#: Standard JSON, without the liberties that the parser takes by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def unique_deliveries(payloads: DataFrame) -> DataFrame:
    """One row per ``payload_id``; redelivered copies are identical, so any one is kept.

    ``dropDuplicates`` keeps a partial first-row per partition before the
    shuffle, so a payload redelivered many times moves one row per partition.
    """
    return payloads.select("payload_id", "payload").dropDuplicates(["payload_id"])


def _strict_elements(payload: Column) -> Column:
    """The elements of a payload's ratings as (JSON text, whether it is an object).

    In brackets the payload must be the only element, which rules out further text after
    it.  Only standard JSON is taken; keys may repeat, and the last one counts.  The values stay
    as written.  NULL for anything but an object with an array.
    """
    wrapped = F.concat(F.lit("["), payload, F.lit("]"))
    whole = F.size(F.from_json(wrapped, "array<string>", STRICT)) == 1
    texts = F.from_json(wrapped, f"array<{PAYLOAD_SCHEMA}>", STRICT)[0]["ratings"]
    array = F.from_json(wrapped, "array<struct<ratings: string>>", STRICT)[0]["ratings"]
    # The variant parser tells objects from strings that hold one, but refuses elements with repeated keys.
    kinds = F.transform(F.try_variant_get(F.try_parse_json(array), "$", "array<variant>"),
                        lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)))
    looks = F.transform(texts, lambda t: F.coalesce(t.startswith("{"), F.lit(False)))
    return F.when(whole & texts.isNotNull(), F.arrays_zip(texts.alias("raw"), F.coalesce(kinds, looks).alias("is_object")))


def parse_payload_elements(payloads: DataFrame) -> DataFrame:
    """Typed rows for every element of every distinct delivery, with reasons.

    A payload that is not an object with a "ratings" array gives one row with
    ``element_no`` NULL and ``bad_payload``.  Elements are read by key in any
    order, extra keys ignored; a value may be a JSON number or a string
    holding one.  Ids must be integers in 0..2^31-1 and ratings finite;
    ``error`` is the first of ``bad_user_id``, ``bad_movie_id``,
    ``bad_rating`` that applies, and on error all values are NULL.
    Output: payload_id, element_no, user_id, movie_id, rating, error.
    """
    parsed = unique_deliveries(payloads).select(
        "payload_id", _strict_elements(F.col("payload")).alias("elems"))
    bad = (parsed.where(F.col("elems").isNull())
           .select("payload_id", F.lit(None).cast("int").alias("element_no"),
                   F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("bigint").alias("movie_id"),
                   F.lit(None).cast("double").alias("rating"), F.lit(ERR_BAD_PAYLOAD).alias("error")))
    elems = (parsed.where(F.col("elems").isNotNull())
             .select("payload_id", F.posexplode("elems").alias("element_no", "e"))
             .withColumn("o", F.when(F.col("e.is_object"), F.from_json("e.raw", ELEMENT_SCHEMA)))
             .withColumn("_user", parse_id(F.col("o.userId")))
             .withColumn("_movie", parse_id(F.col("o.movieId")))
             .withColumn("_rating", parse_rating(F.col("o.rating"))))
    error = (F.when(F.col("_user").isNull(), F.lit(ERR_BAD_USER))
             .when(F.col("_movie").isNull(), F.lit(ERR_BAD_MOVIE))
             .when(F.col("_rating").isNull(), F.lit(ERR_BAD_RATING)))
    good = (elems.withColumn("error", error)
            .select("payload_id", F.col("element_no").cast("int").alias("element_no"),
                    F.when(F.col("error").isNull(), F.col("_user")).alias("user_id"),
                    F.when(F.col("error").isNull(), F.col("_movie")).alias("movie_id"),
                    F.when(F.col("error").isNull(), F.col("_rating")).alias("rating"),
                    "error"))
    return good.unionByName(bad)
