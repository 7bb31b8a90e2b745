"""As-of joins, spells, quantile sketches and reports against plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from reelrank.operators import timeline
from reelrank.operators.user_tables import store_by_user
from reelrank.operators.validate import valid_ratings

START = dt.datetime(2024, 1, 1)


def _plain_latest(requests, ratings):
    """The latest rating before each request, one request at a time."""
    by_user = {}
    for r in ratings:
        if r.rated_at is not None:
            by_user.setdefault(r.user_id, []).append((r.rated_at, -r.movie_id, r.rating))
    found = {}
    for q in requests:
        at, movie, rating = max((e for e in by_user.get(q.user_id, []) if e[0] < q.requested_at), default=(None,) * 3)
        found[q.request_id] = (None if movie is None else -movie, rating, at)
    return found


def test_last_ratings_of_a_very_active_user(spark):
    """Equal times, a request at the time of a rating, and a user with most of the rows."""
    rng = random.Random(1)
    hours = [START + dt.timedelta(hours=h) for h in range(0, 3000, 7)]
    ratings = [(1 if rng.random() < 0.7 else rng.randint(2, 9), rng.randint(1, 5), rng.choice([1.0, 4.5]), rng.choice([None, *hours]))
               for _ in range(3000)]
    requests = [(i, rng.randint(1, 12), 7, rng.choice(hours)) for i in range(400)]
    given = spark.createDataFrame(ratings, "user_id long, movie_id long, rating double, rated_at timestamp")
    asked = spark.createDataFrame(requests, "request_id long, user_id long, movie_id long, requested_at timestamp")
    got = asked.join(timeline.latest_before(asked, given), ["user_id", "requested_at"], "left").collect()
    assert len(got) == len(requests)
    assert {r.request_id: (r.last_movie_id, r.last_rating, r.last_rated_at) for r in got} == _plain_latest(asked.collect(), given.collect())


def test_late_rows_join_spells(spark):
    """Two spells 60 days apart are one once a row arrives halfway; exactly 30 days are no gap."""
    def rows(days):
        return spark.createDataFrame([(1, d, START + dt.timedelta(days=d)) for d in days], "user_id long, movie_id long, rated_at timestamp")
    early = timeline.activity_by_day(rows([0, 1, 61]))
    late = timeline.activity_by_day(rows([31]))
    assert sorted(r.n_ratings for r in timeline.spells(early).collect()) == [1, 2]
    both = timeline.spells(early.union(late)).collect()
    assert [(r.started_at, r.ended_at, r.n_ratings, r.n_movies) for r in both] == [(START, START + dt.timedelta(days=61), 4, 4)]
    with pytest.raises(ValueError):
        timeline.spells(early, pause_hours=1)


def _rank_error(value, q, ratings):
    below, upto = sum(r < value for r in ratings) / len(ratings), sum(r <= value for r in ratings) / len(ratings)
    return max(below - q, q - upto)


def test_tables_by_user_join_and_group_without_a_shuffle(spark, tmp_path):
    """One user has a third of all rows and is kept apart."""
    rows = spark.range(9000).selectExpr("if(id % 3 = 0, 7, id % 500) user_id", "id % 97 movie_id", "1.0 rating")
    stored = store_by_user(rows, "by_user_test", str(tmp_path), 8)
    assert {r.user_id for r in stored.active().select("user_id").distinct().collect()} == {7}
    assert stored.regular().count() + stored.active().count() == 9000
    profiles = stored.regular().groupBy("user_id").agg(F.count_distinct("movie_id").alias("n"))
    joined = stored.regular().join(profiles.hint("merge"), "user_id")
    for plan in (profiles, joined):
        assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
    got = {r.user_id: r.n for r in stored.per_user(F.count("*").alias("n")).collect()}
    assert got == {r.user_id: r["count"] for r in rows.groupBy("user_id").count().collect()}
