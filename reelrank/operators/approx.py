"""Approximate profiles with bounded memory and stated error.

* distinct raters: HyperLogLog++ (``approx_count_distinct``), fixed-size state
  merged across partitions;
* distinct raters per movie: a sketch per group that starts as a short list of hashes
  and grows with the number of raters, so that many little-rated movies take little memory;
* most-rated movies: Spark's frequent-items sketch (``approx_top_k``), which tracks
  ``TRACKED_MOVIES`` ids however many there are.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relative standard error of the distinct-user sketch.
DISTINCT_RSD = 0.005
#: Relative standard error of the per-movie distinct-rater sketches.
PER_MOVIE_RSD = 0.01
#: Movie ids that the frequent-items sketch tracks at most.
TRACKED_MOVIES = 10_000


def approx_distinct_users(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row ``n_users``: estimated distinct non-null user ids."""
    return ratings.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users"))


def approx_raters_per_movie(movies: DataFrame, ratings: DataFrame, rsd: float = PER_MOVIE_RSD) -> DataFrame:
    """Estimated distinct raters of every catalogue movie with at least one rater."""
    registers = F.lit(min(21, max(4, ceil(2 * log2(1.04 / rsd)))))  # as a power of two; the error is 1.04 / sqrt(registers)
    per_movie = (ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
                 .groupBy("movie_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", registers)).cast("double").alias("n_raters")))
    return per_movie.join(movies.select("movie_id"), "movie_id", "left_semi")


def approx_top_movies(movies: DataFrame, ratings: DataFrame, n: int = 200,
                      tracked: int = TRACKED_MOVIES) -> DataFrame:
    """Approximately the ``n`` most-rated catalogue movies with estimated counts, ranked."""
    known = ratings.select("movie_id").join(movies.select("movie_id"), "movie_id", "left_semi")
    top = known.agg(F.expr(f"approx_top_k(movie_id, {n}, {tracked})").alias("top"))
    return (top.select(F.posexplode("top").alias("place", "entry"))
            .select((F.col("place") + 1).cast("int").alias("rank"), F.col("entry.item").alias("movie_id"),
                    F.col("entry.count").cast("double").alias("n_ratings")))
