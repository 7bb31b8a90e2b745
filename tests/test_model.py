"""Training quality and the exact least-squares laws of the fitted models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import als
from reelrank.operators.als import alternate, regularised_loss, solve_side
from reelrank.operators.factors import FactorModel, fixed_factor_model
from reelrank.plans import jobs, modeling


@pytest.fixture(scope="module")
def built(spark, small_dir):
    return modeling.recommender(spark, small_dir)


def test_rmse_beats_the_mean(spark, built):
    split = built.split()
    mean = split.where("is_train").agg(F.avg("rating")).first()[0]
    model = built.model()
    scored = modeling.predict_pairs(model, split.where(~F.col("is_train")).select("user_id", "movie_id", "rating"))
    base = scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]
    metrics = built.metrics().first()
    assert metrics.rmse < base
    assert metrics.n_valid + metrics.n_rejected == metrics.n_ratings
    assert metrics.n_train + metrics.n_test == metrics.n_valid


def test_user_vectors_solve_their_ridge_problem(spark, built):
    split = built.split().where("is_train").toPandas()
    model = built.model()
    users = {r.user_id: np.array(r.features, dtype=float) for r in model.users.collect()}
    movies = {r.movie_id: np.array(r.features, dtype=float) for r in model.movies.collect()}
    for uid, rows in list(split.groupby("user_id"))[:40]:
        y = np.stack([movies[m] for m in rows.movie_id])
        r = rows.rating.to_numpy()
        n = len(rows)
        grad = y.T @ (y @ users[uid] - r) / n + 0.05 * users[uid]
        assert np.abs(grad).max() < 1e-4


def test_predictions_are_dot_products(spark, built):
    pairs = built.split().where(~F.col("is_train")).select("user_id", "movie_id", "rating")
    model = built.model()
    users = {r.user_id: np.array(r.features, dtype=float) for r in model.users.collect()}
    movies = {r.movie_id: np.array(r.features, dtype=float) for r in model.movies.collect()}
    for r in modeling.predict_pairs(model, pairs).collect():
        assert abs(r.prediction - users[r.user_id] @ movies[r.movie_id]) < 1e-5


def test_half_step_matches_numpy(spark, small_dir):
    train = jobs.train_test_split(spark, small_dir).where("is_train").select("user_id", "movie_id", "rating")
    fixed = fixed_factor_model(train)
    got = {r.user_id: np.array(r.features) for r in solve_side(train, fixed.movies, "user_id", "movie_id", 0.05).collect()}
    movies = {r.movie_id: np.array(r.features) for r in fixed.movies.collect()}
    pdf = train.toPandas()
    for uid, rows in list(pdf.groupby("user_id"))[:30]:
        y = np.stack([movies[m] for m in rows.movie_id])
        a = y.T @ y + 0.05 * len(rows) * np.eye(10)
        expect = np.linalg.solve(a, y.T @ rows.rating.to_numpy())
        assert np.allclose(got[uid], expect, atol=1e-9)


def test_fixed_start_loss_does_not_rise(spark, small_dir):
    train = jobs.train_test_split(spark, small_dir).where("is_train").select("user_id", "movie_id", "rating")
    train = train.checkpoint()
    model = fixed_factor_model(train)
    losses = [regularised_loss(train, model, 0.05).first()[0]]
    u = model.users
    for _ in range(3):
        v = solve_side(train, u, "movie_id", "user_id", 0.05).checkpoint()
        u = solve_side(train, v, "user_id", "movie_id", 0.05).checkpoint()
        losses.append(regularised_loss(train, FactorModel(u, v, 10), 0.05).first()[0])
    assert all(b <= a + 1e-6 for a, b in zip(losses, losses[1:]))


def test_restart_answers_identically(spark, small_dir):
    rows = modeling.restart_recommender(spark, small_dir).collect()
    assert rows and all(r.prediction_before == r.prediction_after for r in rows)


def test_recommendations_are_ranked_and_exact(spark, small_dir, built):
    recs = modeling.recommend_for_users(spark, small_dir).toPandas()
    assert not recs.empty
    for _, g in recs.groupby("request_id"):
        g = g.sort_values("rank")
        assert (np.diff(g.score.to_numpy()) <= 1e-12).all()


def _factors(model):
    users = {r.user_id: np.array(r.features, dtype=float) for r in model.users.collect()}
    movies = {r.movie_id: np.array(r.features, dtype=float) for r in model.movies.collect()}
    return users, movies


def test_top_k_lists_are_exact(spark, small_dir, built):
    users, movies = _factors(built.model())
    rows = modeling.recommend_top_k(spark, small_dir).collect()
    asked = {r.user_id for r in spark.read.parquet(f"{small_dir}/top_requests.parquet").select("user_id").collect()}
    assert {r.user_id for r in rows} == asked & set(users)
    for r in rows:
        recs = r.recommendations
        assert len(recs) == min(10, len(movies))
        assert len({e.movie_id for e in recs}) == len(recs)
        scores = [float(users[r.user_id] @ movies[e.movie_id]) for e in recs]
        assert all(abs(s - e.score) < 1e-5 for s, e in zip(scores, recs))
        assert all(a >= b - 1e-9 for a, b in zip(scores, scores[1:]))
        best_unlisted = max((float(users[r.user_id] @ v) for m, v in movies.items()
                             if m not in {e.movie_id for e in recs}), default=-np.inf)
        assert best_unlisted <= scores[-1] + 1e-9


def test_all_users_get_lists(spark, small_dir, built):
    users, movies = _factors(built.model())
    lists = modeling.recommend_all_users(spark, small_dir).toPandas()
    assert set(lists.user_id) == set(users)
    assert (lists.groupby("user_id").size() == min(10, len(movies))).all()


def test_keep_cold_nulls_exactly_on_cold_requests(spark, small_dir):
    kept = {r.request_id: r.prediction for r in modeling.predict_keep_cold(spark, small_dir).collect()}
    cold = {r.request_id: r.is_cold for r in jobs.cold_start_requests(spark, small_dir).collect()}
    assert set(kept) == set(cold)
    for rid, is_cold in cold.items():
        assert (kept[rid] is None) == is_cold
        if not is_cold:
            assert np.isfinite(kept[rid])


def test_requested_pairs_agree_with_cold_flags(spark, small_dir):
    answers = {r.request_id: r for r in modeling.predict_requested_pairs(spark, small_dir).collect()}
    cold = {r.request_id: r.is_cold for r in jobs.cold_start_requests(spark, small_dir).collect()}
    assert {k: v.is_cold for k, v in answers.items()} == cold
    assert all(v.prediction == -1.0 for v in answers.values() if v.is_cold)


def test_retrain_counts_add_up(spark, small_dir):
    valid = jobs.train_test_split(spark, small_dir).count()
    for name in ("retrain_from_forms", "retrain_from_uploads", "retrain_from_payloads"):
        row = getattr(modeling, name)(spark, small_dir).first()
        assert row.n_ratings == valid + row.n_added, name
        assert row.n_train + row.n_test == row.n_ratings, name
        assert row.rmse is not None and row.rmse > 0, name


def test_training_on_all_ratings_covers_everyone(spark, small_dir):
    factors = modeling.train_on_all_ratings(spark, small_dir)
    valid = jobs.train_test_split(spark, small_dir)
    got_users = {r.id for r in factors.where("side = 'user'").collect()}
    got_movies = {r.id for r in factors.where("side = 'movie'").collect()}
    assert got_users == {r.user_id for r in valid.select("user_id").distinct().collect()}
    assert got_movies == {r.movie_id for r in valid.select("movie_id").distinct().collect()}


def test_new_users_get_their_best_movies(spark, small_dir):
    """Against the dot products of the refitted model; users without a row in training get no list."""
    _, retrained, assigned, _ = modeling.forms_retrained(spark, small_dir)
    user_of = {r.form_id: r.user_id for r in assigned.where("is_new").collect()}
    users, movies = _factors(retrained.model)
    lists = {}
    for r in modeling.recommend_new_users(spark, small_dir).orderBy("form_id", "rank").collect():
        assert r.user_id == user_of[r.form_id]
        lists.setdefault(r.form_id, []).append((r.rank, r.score))
    assert lists.keys() == {form for form, user in user_of.items() if user in users}
    for form, ranked in lists.items():
        best = sorted((float(users[user_of[form]] @ m) for m in movies.values()), reverse=True)
        assert [score for _, score in ranked] == pytest.approx([best[rank - 1] for rank, _ in ranked], abs=1e-4)


def test_half_step_sends_no_sums_between_tasks(spark):
    ratings = spark.createDataFrame([(u, m, float((u * m) % 5 + 1)) for u in range(40) for m in range(u % 7 + 1)],
                                    "user_id bigint, movie_id bigint, rating double")
    fixed = fixed_factor_model(ratings)
    solved = solve_side(ratings, fixed.movies, "user_id", "movie_id", 0.05)
    assert "sum(" not in solved._jdf.queryExecution().executedPlan().toString()
    assert solved.count() == 40


def test_equations_do_not_depend_on_how_ratings_are_cut(monkeypatch):
    random = np.random.default_rng(5)
    ids, vectors = np.arange(0, 60, 2, dtype=np.int32), random.normal(size=(30, 3))
    keys = np.append(random.integers(0, 9, 400), np.full(300, 4)).astype(np.int32)
    others, ratings = random.integers(0, 60, 700).astype(np.int32), random.normal(size=700)
    monkeypatch.setattr(als, "RATINGS_AT_ONCE", 90)
    monkeypatch.setattr(als, "PRODUCTS_AT_ONCE", 16)
    equations = als._Equations(3)
    for part in np.array_split(np.arange(700), 4):
        equations.add(keys[part], others[part], ratings[part], ids, vectors)
    solved = equations.solve(0.1).reshape(-1, 3)
    for key, vector in zip(equations.ids, solved, strict=True):
        rows = (keys == key) & (others % 2 == 0)  # odd ones have no vector
        v = vectors[others[rows] // 2]
        assert np.allclose(vector, np.linalg.solve(v.T @ v + 0.1 * rows.sum() * np.eye(3), v.T @ ratings[rows]))


def test_rounds_from_a_given_start_are_half_steps_in_turn(spark, small_dir, tmp_path):
    train = jobs.train_test_split(spark, small_dir).where("is_train").select("user_id", "movie_id", "rating")
    start = fixed_factor_model(train).users
    model = alternate(spark, train, start, als.AlsParams(max_iter=1), str(tmp_path))
    movies = solve_side(train, start, "movie_id", "user_id", 0.05)
    users = solve_side(train, movies, "user_id", "movie_id", 0.05)
    for got, expected, key in ((model.movies, movies, "movie_id"), (model.users, users, "user_id")):
        got, expected = (side.toPandas().sort_values(key) for side in (got, expected))
        assert got[key].tolist() == expected[key].tolist()
        assert np.allclose(np.stack(got.features), np.stack(expected.features))


def test_fit_shuffles_nothing_more_for_more_rounds(spark, small_dir):
    train = jobs.train_test_split(spark, small_dir).where("is_train").select("user_id", "movie_id", "rating")

    def shuffles(rounds: int) -> int:
        first = spark.sparkContext._jsc.sc().newShuffleId()  # these ids count up
        als.fit_als(spark, train, als.AlsParams(max_iter=rounds))
        return spark.sparkContext._jsc.sc().newShuffleId() - first

    assert shuffles(4) == shuffles(1)


def test_ids_are_found_however_far_apart():
    for ids in ([0, 2, 5], [3, 2_000_000_000], [-7, 4]):
        wanted = np.array([*ids, 1, -5, 2_100_000_000], np.int32)
        assert als._find(np.array(ids, np.int32), wanted).tolist() == [*range(len(ids)), -1, -1, -1]


def test_fits_of_several_periods_share_dealt_ratings(spark, monkeypatch):
    """Ratings are dealt out by movie and by user once, and each fit takes those known in its period."""
    dealt, deal = [], als._dealt
    monkeypatch.setattr(als, "_dealt", lambda *args: dealt.append(args[1]) or deal(*args))
    rows = [(u, m, float(1 + (u * m) % 5), (u + m) % 3) for u in range(30) for m in range(12)]
    train = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, since int")
    params, shared = als.AlsParams(max_iter=2), als.deal_out(train)
    models = [als.fit_als(spark, shared.until(period), params) for period in range(3)]
    assert dealt == ["movie_id", "user_id"]
    for period, model in enumerate(models):
        alone = als.fit_als(spark, train.where(train.since <= period).drop("since"), params)
        for got, want in ((model.users, alone.users), (model.movies, alone.movies)):
            got, want = ({row[0]: row[1] for row in side.collect()} for side in (got, want))
            assert got.keys() == want.keys()
            assert all(np.allclose(got[key], want[key], atol=1e-3) for key in want)
    shared.release()
