"""Catalogue operators: counts, popularity, joins, lookups and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.hashing import bucket
from reelrank.functions.scalars import value_of

#: Length of the most-rated list offered for rating.
POPULAR_SIZE = 200
#: Percentage of the most-rated list a form's pick is drawn from (per entry).
PICK_PCT = 5


def movie_count(movies: DataFrame) -> DataFrame:
    """One row: ``n_movies``, the number of catalogue rows."""
    return movies.agg(F.count(F.lit(1)).alias("n_movies"))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Rows per non-null movie id; partial aggregation happens before the shuffle,
    so a movie holding a large share of the rows costs no more than any other."""
    return (ratings.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings")))


def movie_rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows per catalogue movie with at least one, with its title.

    Counting happens before the join, so the join sees one row per movie
    instead of one per rating.  Orphan and NULL movie ids drop out.
    """
    counts = rating_counts(ratings)
    return (counts.join(movies.select("movie_id", "title"), "movie_id", "inner")
            .select("movie_id", "title", "n_ratings"))


def top_by_count(counts: DataFrame, n: int = POPULAR_SIZE) -> DataFrame:
    """The ``n`` rows with the highest ``n_ratings``, ties to the lower movie id,
    numbered by ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one merge
    of at most ``n`` rows per partition; the numbering window only sees those
    ``n`` rows.
    """
    top = counts.orderBy(F.col("n_ratings").desc(), F.col("movie_id").asc()).limit(n)
    w = Window.orderBy(F.col("n_ratings").desc(), F.col("movie_id").asc())
    return top.withColumn("rank", F.row_number().over(w))


def most_rated_movies(movies: DataFrame, ratings: DataFrame, n: int = POPULAR_SIZE) -> DataFrame:
    """The ``n`` catalogue movies with the most rating rows, ranked 1..n."""
    ranked = top_by_count(movie_rating_counts(movies, ratings), n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n_ratings")


def join_movies_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rating row whose movie is in the catalogue, with title and genres.

    Spark broadcasts the catalogue when its estimated size is under the
    broadcast threshold; otherwise adaptive execution splits the partitions of
    very popular movies (skew join) instead of sending them to one task.
    """
    return (ratings.select("movie_id", "user_id", "rating")
            .join(movies.select("movie_id", "title", "genres"), "movie_id", "inner")
            .select("movie_id", "title", "genres", "user_id", "rating"))


def lookup_movies(movies: DataFrame, ids: DataFrame) -> DataFrame:
    """Catalogue rows for the distinct ``movie_id`` values of ``ids``.

    A left-semi join returns each catalogue row at most once however often it
    is requested, and unknown ids give nothing.  The requested ids are made
    distinct first; that aggregation combines per partition, so an id asked
    for millions of times reaches the join as one row.
    """
    wanted = ids.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    return movies.join(wanted, "movie_id", "left_semi").select("movie_id", "title", "genres")


def sample_catalog(movies: DataFrame, pct: int = 1) -> DataFrame:
    """A reproducible ``pct`` percent sample: membership depends on the id alone."""
    return movies.where(bucket(F.col("movie_id"), F.lit(0)) < pct)


def pick_movie_to_rate(popular: DataFrame, forms: DataFrame, pct: int = PICK_PCT) -> DataFrame:
    """For each form, the best-ranked popular movie whose bucket with the form is below ``pct``.

    Each entry of the list qualifies with probability ``pct``/100 independently,
    so the top of the list is favoured; with no qualifying entry the rank-1
    movie is offered.  The list (bounded by its fixed length) is attached to every
    form as one array, computed once as a scalar subquery, then filtered with
    array functions inside the JVM.
    """
    entries = popular.select(F.struct("rank", "movie_id", "title").alias("e"))
    as_array = entries.agg(F.array_sort(F.collect_list("e")).alias("entries"))
    picked = (forms.select("form_id").withColumn("entries", value_of(as_array, "entries"))
              .withColumn("hits", F.filter("entries", lambda e: bucket(F.col("form_id"), e["movie_id"]) < pct))
              .withColumn("pick", F.coalesce(F.get(F.col("hits"), 0), F.get(F.col("entries"), 0))))
    return (picked.where(F.col("pick").isNotNull())
            .select("form_id", F.col("pick.rank").cast("int").alias("rank"),
                    F.col("pick.movie_id").alias("movie_id"), F.col("pick.title").alias("title")))
