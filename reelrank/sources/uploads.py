"""Uploaded rating files: one row per file, body lines ``movie_id,rating``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import let, parse_id, parse_rating, strip_ws

ERR_MISSING_FIELD = "missing_field"
ERR_BAD_MOVIE = "bad_movie_id"
ERR_BAD_RATING = "bad_rating"


def parse_line(raw: Column, line_no: Column) -> Column:
    """One body line as ``struct(line_no, blank, movie_id, rating, error)``.

    Every intermediate value (the stripped line, its fields, the parsed
    numbers) is bound once, so each regular expression runs once per line.
    """
    def with_fields(line):
        def with_values(f):
            def result(m, r):
                error = (F.when(F.size(f) < 2, F.lit(ERR_MISSING_FIELD))
                         .when(m.isNull(), F.lit(ERR_BAD_MOVIE))
                         .when(r.isNull(), F.lit(ERR_BAD_RATING)))
                return let(error, lambda e: F.struct(
                    line_no.cast("int").alias("line_no"), (F.length(line) == 0).alias("blank"),
                    F.when(e.isNull(), m).alias("movie_id"), F.when(e.isNull(), r).alias("rating"),
                    e.alias("error")))
            return let(parse_id(strip_ws(F.get(f, 0))),
                       lambda m: let(parse_rating(strip_ws(F.get(f, 1))), lambda r: result(m, r)))
        return let(F.split(line, ",", -1), with_values)
    return let(strip_ws(raw), with_fields)


def parse_upload_lines(uploads: DataFrame) -> DataFrame:
    """One row per non-empty line of every upload body, with a reason for unusable lines.

    One leading byte-order mark is dropped, the body is split on LF, lines are
    numbered from 1 and stripped of surrounding white space (CR included).
    Field 1 is the movie id and field 2 the rating; further fields are
    ignored.  ``error`` is ``missing_field``, ``bad_movie_id``, ``bad_rating``
    (the first that applies) or NULL; on error the values are NULL.  The rating
    scale is not checked.  Lines are parsed inside an array transform and then
    exploded, so filters on the result never re-run the parsing.  Output:
    upload_id, line_no, user_id, movie_id, rating, error.
    """
    body = F.regexp_replace(F.col("body"), "^\ufeff", "")
    parsed = F.transform(F.split(body, "\n", -1), lambda raw, i: parse_line(raw, i + 1))
    return (uploads.select("upload_id", F.col("user_id").cast("bigint").alias("user_id"), F.inline(parsed))
            .where(~F.col("blank"))
            .select("upload_id", "line_no", "user_id", "movie_id", "rating", "error"))


def read_upload_files(spark, path: str, user_id: int | None = None) -> DataFrame:
    """Uploaded rating files stored in a folder, one row per file, ready for :func:`parse_upload_lines`.

    Each file is read whole.  The uploader is ``user_id`` when given, else the
    ``user_id=<n>`` folder the file sits in.  ``upload_id`` is a stable hash
    of the file's path, and ``file_name`` its last path segment.
    """
    files = spark.read.option("wholetext", "true").text(path).withColumn("_path", F.input_file_name())
    uploader = F.lit(user_id) if user_id is not None else F.col("user_id")
    return files.select(F.xxhash64("_path").alias("upload_id"), uploader.cast("bigint").alias("user_id"),
                        F.element_at(F.split("_path", "/"), -1).alias("file_name"),
                        F.col("value").alias("body"))
