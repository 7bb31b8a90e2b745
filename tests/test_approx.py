"""Approximate profiles stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from reelrank.operators.approx import approx_raters_per_movie
from reelrank.plans import jobs


def test_distinct_users_within_two_percent(spark, mid_dir):
    est = jobs.approx_distinct_users(spark, mid_dir).first()[0]
    exact = jobs.distinct_users(spark, mid_dir).count()
    assert abs(est - exact) <= 0.02 * exact


def test_raters_per_movie_within_bound(spark, mid_dir):
    est = {r.movie_id: r.n_raters for r in jobs.approx_raters_per_movie(spark, mid_dir).collect()}
    ratings = spark.read.parquet(f"{mid_dir}/ratings.parquet").where("user_id IS NOT NULL")
    movies = spark.read.parquet(f"{mid_dir}/movies.parquet").select("movie_id")
    exact = {r.movie_id: r.n for r in ratings.join(movies, "movie_id").groupBy("movie_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= max(0.05 * n, 2)


def test_most_rated_within_bound(spark, mid_dir):
    exact = {r.movie_id: r.n_ratings for r in jobs.movie_rating_counts(spark, mid_dir).collect()}
    total = sum(exact.values())
    c200 = sorted(exact.values(), reverse=True)[min(199, len(exact) - 1)]
    rows = jobs.approx_most_rated_movies(spark, mid_dir).collect()
    listed = {r.movie_id: r.n_ratings for r in rows}
    assert len(listed) == len(rows) <= 200
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(rows) + 1))
    for m, est in listed.items():
        assert abs(est - exact[m]) <= 0.001 * total
        assert exact[m] >= c200 - 0.002 * total
    for m, c in exact.items():
        if c > c200 + 0.002 * total:
            assert m in listed


def test_raters_of_many_movies_take_little_memory(spark):
    """Sketches of movies with few raters stay small, and their numbers exact."""
    ratings = spark.range(6000).selectExpr("id % 3 as user_id", "id div 6 as movie_id")
    counted = approx_raters_per_movie(ratings.select("movie_id").distinct(), ratings)
    assert {r.n_raters for r in counted.collect()} == {3.0}
    assert "ObjectHashAggregate" in counted._jdf.queryExecution().executedPlan().toString()
