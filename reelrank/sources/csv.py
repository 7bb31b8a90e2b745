"""Comma-separated text: the catalogue and ratings exports.

Both readers bind columns by position with a fixed schema and skip the
header.  Quoted fields may hold commas, doubled quotes and line breaks
(``multiLine``); surrounding blanks inside fields are preserved; an empty
unquoted field is NULL and ``""`` an empty string.  A field that does not
parse as its type reads as NULL (permissive mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.parsing import INTEGER_PATTERN, MAX_ID
from reelrank.schemas import MOVIES_CSV, RATINGS_CSV

#: Reader options shared by the text formats.
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field maps to nullValue and a quoted "" to emptyValue;
    # Spark then turns any value equal to nullValue into NULL.  A sentinel that
    # never occurs in text keeps "" an empty string while empty fields stay NULL.
    "nullValue": "\u0000",
    "emptyValue": "",
    "nanValue": "NaN",
    "encoding": "UTF-8",
    "enforceSchema": "true",
}


def _reader(spark: SparkSession):
    r = spark.read
    for k, v in CSV_READ_OPTIONS.items():
        r = r.option(k, v)
    return r


def scan_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue text as (movie_id INT, title STRING, genres STRING)."""
    return _reader(spark).schema(MOVIES_CSV).csv(path)


def scan_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ratings text as (user_id INT, movie_id INT, rating DOUBLE, rated_at TIMESTAMP).

    ``timestamp`` holds whole seconds since 1970-01-01 UTC.  No field has a line
    break, so a large file is read by several tasks.
    """
    raw = _reader(spark).option("multiLine", "false").schema(RATINGS_CSV).csv(path)
    return raw.select("user_id", "movie_id", "rating",
                      F.timestamp_seconds(F.col("timestamp").cast("bigint")).alias("rated_at"))


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Text read with header names and per-column types inferred from the values.

    A column is INT when every non-empty value is a decimal integer within 32
    bits, otherwise STRING.  Inference is one aggregate pass over the text.
    """
    raw = _reader(spark).option("inferSchema", "false").csv(path)
    checks = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        fits = c.rlike(INTEGER_PATTERN) & (c.try_cast("decimal(38,0)").between(-MAX_ID - 1, MAX_ID))
        checks.append(F.bool_and(c.isNull() | (c == "") | fits).alias(name))
    is_int = raw.agg(*checks).first().asDict() if raw.columns else {}
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        cols.append((c.try_cast("int") if is_int.get(name) else c).alias(name))
    return raw.select(*cols)
