"""Nested lists, their rows and titles, JSON records, and what a refit must achieve."""

import json
import math

from reelrank.plans import jobs, modeling
from reelrank.sources import tables


def test_lists_flatten_in_order_and_get_titles(spark, small_dir):
    nested = {r.user_id: [(e.movie_id, round(e.score, 4)) for e in r.recommendations] for r in modeling.recommend_top_k(spark, small_dir).collect()}
    flat: dict = {}
    for r in modeling.explode_recommendations(spark, small_dir).orderBy("user_id", "rank").collect():
        flat.setdefault(r.user_id, []).append((r["rank"], r.movie_id, round(r.score, 4)))
    assert flat == {u: [(i, *e) for i, e in enumerate(entries, 1)] for u, entries in nested.items()} and flat
    titles = {r.movie_id: r.title for r in tables.movies(spark, small_dir).collect()}
    got = {(r.user_id, r["rank"]): (r.movie_id, r.title) for r in modeling.recommendation_titles(spark, small_dir).collect()}
    assert got == {(u, rank): (m, titles[m]) for u, entries in flat.items() for rank, m, _ in entries if m in titles}


def test_json_records_keep_every_field(spark, small_dir):
    movies = {r.movie_id: r.asDict() for r in tables.movies(spark, small_dir).collect()}
    got = {r.movie_id: json.loads(r.json) for r in jobs.export_json_records(spark, small_dir).collect()}
    assert got == movies


def test_flagship_lists_are_complete(spark, small_dir):
    """Every warm request has its best movies by score; ones missing from the catalogue leave a gap in the ranks."""
    model = modeling.recommender(spark, small_dir).model()
    users = {r.user_id: r.features for r in model.users.collect()}
    movies = {r.movie_id: r.features for r in model.movies.collect()}
    titles = {r.movie_id: r.title for r in tables.movies(spark, small_dir).collect()}
    got: dict = {}
    for r in modeling.recommend_for_users(spark, small_dir).collect():
        assert r.title == titles[r.movie_id]
        got.setdefault(r.request_id, {})[r["rank"]] = (r.movie_id, r.score)
    for ask in tables.top_requests(spark, small_dir).collect():
        scores = {m: sum(a * b for a, b in zip(users[ask.user_id], v)) for m, v in movies.items()} if ask.user_id in users else {}
        best = sorted(scores.items(), key=lambda s: -s[1])[:ask.n_movies]
        found = got.get(ask.request_id, {})
        assert len(found) == sum(m in titles for m, _ in best)
        assert all(math.isclose(score, best[rank - 1][1], abs_tol=1e-5) for rank, (_, score) in found.items())


def test_a_refit_beats_the_mean_rating(spark, mid_dir):
    error = modeling.retrain_from_forms(spark, mid_dir).first().rmse
    spread = jobs.train_test_split(spark, mid_dir).selectExpr("stddev(rating) s").first().s
    assert 0 < error < spread
