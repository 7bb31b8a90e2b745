"""Schemas of the stored tables and of the text formats at the edges."""

from __future__ import annotations

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

#: Fixed schema of the catalogue text: bound by position, header skipped.
MOVIES_CSV = T.StructType([
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

#: Fixed schema of the ratings text: bound by position, header skipped.
RATINGS_CSV = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.IntegerType()),
])

#: A batch of new ratings gathered from the live sources.
NEW_RATINGS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("item_no", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])
