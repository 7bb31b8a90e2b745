"""Model jobs over a data folder: build, serve, evaluate and retrain the recommender.

The recommender built from a data folder is kept per Spark application: the
serving jobs (predictions, top-N lists) load the model the build saved, as a
deployed service would, instead of refitting it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.scalars import summary_row, value_of
from reelrank.operators import users
from reelrank.operators.als import LIGHT_PARAMS, AlsParams, alternate, solve_side
from reelrank.operators.factors import fixed_factor_model
from reelrank.operators.ingest import RatingsStore, collect_new_ratings
from reelrank.operators.scoring import evaluate_rmse as _evaluate
from reelrank.operators.scoring import predict_or_default, predict_pairs
from reelrank.operators.topk import explode_recommendations as explode_lists
from reelrank.operators.topk import recommendation_titles as titled_lists
from reelrank.operators.topk import top_n
from reelrank.operators.split import train_test_split
from reelrank.operators.validate import rating_reason, valid_ratings
from reelrank.plans import jobs
from reelrank.plans.recommender import (Recommender, Retrained, build_recommender as _build, fit_and_save,
                                        refresh_popular, retrain_with)
from reelrank.plans.resumable import ingest_forms_run
from reelrank.session import new_workspace
from reelrank.sources import sinks, tables
from reelrank.sources.forms import parse_form_triples

_BUILT: dict[tuple, str] = {}
_RETRAINED: dict[tuple, tuple] = {}

#: List length of the batch recommendation jobs.
TOP_K = 10


def forget_built() -> None:
    """Forget the recommenders built so far in this process (their folders stay on disk),
    so the next job builds afresh."""
    _BUILT.clear()
    _RETRAINED.clear()


def _key(spark: SparkSession, data_dir: str, *extra, names: tuple[str, ...] = ("movies", "ratings")) -> tuple:
    """Tells builds apart by the files of the tables they came from, so changed data is built anew."""
    paths = [tables.table_path(data_dir, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = files.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(path, modificationTime, length))")).first()
    return (spark.sparkContext.applicationId, data_dir, *state, *extra)


def recommender(spark: SparkSession, data_dir: str, params: AlsParams = AlsParams(), serving: str | None = None) -> Recommender:
    """The recommender built from ``data_dir`` in this application, building it once.

    With ``serving``, the folder that records models put into service, it answers from the newest of those.
    """
    movies = tables.movies(spark, data_dir)
    key = _key(spark, data_dir, params)
    path = _BUILT.get(key)
    if path is None:
        path = new_workspace(spark, "recommender")
        _build(spark, movies, tables.ratings(spark, data_dir), path, params)
        _BUILT[key] = path
    return Recommender(spark, path, movies, params, serving)


def build_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-up job: validate, profile, split, train, evaluate and persist; one metrics row."""
    return recommender(spark, data_dir).metrics()


def als_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted factors of the training part: one row per trained user and movie."""
    model = recommender(spark, data_dir).model()
    return model.factor_rows().select("side", "id", F.transform("features", lambda x: x.cast("float")).alias("features"))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scorable held-out rating with the model's prediction."""
    rec = recommender(spark, data_dir)
    test = rec.split().where(~F.col("is_train")).select("user_id", "movie_id", "rating")
    return predict_pairs(rec.model(), test).select("user_id", "movie_id", "rating", "prediction")


def evaluate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the trained model with scored and dropped counts."""
    return recommender(spark, data_dir).metrics().select("rmse", "n_scored",
                                                         (F.col("n_test") - F.col("n_scored")).alias("n_dropped"))


def _titled(ranked: DataFrame, movies: DataFrame) -> DataFrame:
    return ranked.join(movies.select("movie_id", "title"), "movie_id")


def recommend_for_users(spark: SparkSession, data_dir: str, serving: str | None = None) -> DataFrame:
    """Flagship: titled top-N recommendations for every top-N request, also written as JSON records."""
    rec = recommender(spark, data_dir, serving=serving)
    reqs = tables.top_requests(spark, data_dir).select("request_id", "user_id", F.col("n_movies").alias("n"))
    ranked = top_n(spark, rec.model(), reqs, ["request_id", "user_id"])
    out = new_workspace(spark, "recommend_for_users")
    result = _titled(ranked, rec.movies).select("request_id", "user_id", "rank", "movie_id", "title", "score")
    stored = sinks.persist_table(spark, result, f"{out}/result")
    sinks.write_json_lines(stored, f"{out}/records")
    return stored


def predict_requested_pairs(spark: SparkSession, data_dir: str, serving: str | None = None) -> DataFrame:
    """Each prediction request answered by the model, -1 for cold pairs."""
    rec = recommender(spark, data_dir, serving=serving)
    reqs = tables.prediction_requests(spark, data_dir).select("request_id", "user_id", "movie_id")
    return predict_or_default(rec.model(), reqs).select("request_id", "user_id", "movie_id", "prediction", "is_cold")


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best movies of each distinct requesting user, as one ordered list per user."""
    rec = recommender(spark, data_dir)
    asked = tables.top_requests(spark, data_dir).select("user_id").distinct().withColumn("n", F.lit(TOP_K))
    ranked = top_n(spark, rec.model(), asked, ["user_id"])
    return ranked.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "movie_id", "score"))),
                    lambda e: F.struct(e["movie_id"].alias("movie_id"), e["score"].cast("float").alias("score")))
        .alias("recommendations"))


def explode_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested ten-movie lists of the requesting users, one row per entry with its rank."""
    return explode_lists(recommend_top_k(spark, data_dir), ["user_id"])


def recommendation_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requesting users' ten-movie lists with catalogue titles, ranks kept."""
    rec = recommender(spark, data_dir)
    return titled_lists(explode_recommendations(spark, data_dir), rec.movies).select(
        "user_id", "rank", "movie_id", "title", "score")


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch job: the ten best movies for every trained user, written as a table."""
    rec = recommender(spark, data_dir)
    model = rec.model()
    everyone = model.users.select("user_id", F.lit(TOP_K).alias("n"))
    ranked = top_n(spark, model, everyone, ["user_id"])
    out = new_workspace(spark, "recommend_all_users")
    return sinks.persist_table(spark, ranked.select("user_id", "rank", "movie_id", "score"), f"{out}/lists")


def train_on_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors fitted on every valid rating (no held-out part); the model is saved."""
    valid = valid_ratings(tables.ratings(spark, data_dir)).select("user_id", "movie_id", "rating")
    out = new_workspace(spark, "train_on_all_ratings")
    model = fit_and_save(spark, valid, f"{out}/model", AlsParams())
    return model.factor_rows().select("side", "id", F.transform("features", lambda x: x.cast("float")).alias("features"))


def predict_keep_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction requests scored by a lighter model (5 rounds, regularisation 0.01), none dropped;
    cold requests keep a NULL prediction."""
    train = jobs.train_test_split(spark, data_dir).where("is_train")
    out = new_workspace(spark, "predict_keep_cold")
    model = fit_and_save(spark, train, f"{out}/model", LIGHT_PARAMS)
    reqs = tables.prediction_requests(spark, data_dir).select("request_id", "user_id", "movie_id")
    return predict_or_default(model, reqs, None).select("request_id", "user_id", "movie_id", "prediction")


# --- retraining ---------------------------------------------------------------

def _retrain_counts(rec: Recommender, retrained: Retrained) -> list:
    """Counts of the combined table and the held-out evaluation of the refit.

    The stored part's counts come from the build's metrics and only the
    appended rows are counted, so no pass over the whole table is needed for
    them; the evaluation scores every held-out row with the new model.
    """
    built = rec.metrics().first()
    counts = {"n_ratings": built["n_valid"], "n_train": built["n_train"], "n_test": built["n_test"]}
    appended = RatingsStore(rec.spark, rec.split(), f"{retrained.path}/appended").appended()
    if appended is not None:
        extra = train_test_split(appended.where(rating_reason().isNull())).agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_train"), 1)).alias("t")).first()
        counts = {"n_ratings": counts["n_ratings"] + extra["n"], "n_train": counts["n_train"] + extra["t"],
                  "n_test": counts["n_test"] + extra["n"] - extra["t"]}
    return [counts, _evaluate(retrained.model, retrained.combined.where(~F.col("is_train")))]


def forms_retrained(spark: SparkSession, data_dir: str) -> tuple[Recommender, Retrained, DataFrame, DataFrame]:
    """Retraining on form submissions, done once per application and data folder."""
    key = _key(spark, data_dir, "forms", names=("movies", "ratings", "rating_forms"))
    if key not in _RETRAINED:
        rec = recommender(spark, data_dir)
        out = new_workspace(spark, "retrain_from_forms")
        assigned, _ = jobs.allocate(spark, data_dir, rec.max_user_id())
        assigned = sinks.persist_table(spark, assigned, f"{out}/state/assigned")
        start = rec.max_user_id().first()[0]
        sinks.write_table(users.highest_assigned(assigned, start), f"{out}/state/max_user_id")
        forms = tables.rating_forms(spark, data_dir).select("form_id", "fields").join(
            assigned.select("form_id", F.col("user_id").alias("allocated")), "form_id")
        rows = sinks.persist_table(spark, parse_form_triples(forms, "allocated"), f"{out}/triples")
        sinks.write_table(rows.where(F.col("error").isNotNull()), f"{out}/quarantine")
        retrained = retrain_with(spark, rec, collect_new_ratings(form_rows=rows), out)
        refresh_popular(spark, rec.movies, retrained.combined, f"{out}/popular")
        _RETRAINED[key] = (rec, retrained, assigned, spark.read.parquet(f"{out}/state/max_user_id"))
    return _RETRAINED[key]


def retrain_from_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add form ratings: allocate users, append, split again, refit and evaluate; one summary row."""
    rec, retrained, assigned, final_max = forms_retrained(spark, data_dir)
    forms = assigned.agg(F.count(F.lit(1)).alias("n_forms"),
                         F.count(F.when(F.col("is_new"), 1)).alias("n_new_users"))
    schema = ("n_forms bigint, n_new_users bigint, n_added bigint, n_ratings bigint, n_train bigint, "
              "n_test bigint, max_user_id bigint, n_scored bigint, rmse double")
    return summary_row(spark, schema, forms, {"n_added": retrained.n_added}, *_retrain_counts(rec, retrained),
                       final_max)


def retrain_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add uploaded ratings: register uploaders, append, split again, refit and evaluate."""
    rec = recommender(spark, data_dir)
    out = new_workspace(spark, "retrain_from_uploads")
    uploads = tables.rating_uploads(spark, data_dir)
    rows = sinks.persist_table(spark, jobs.upload_rows(spark, data_dir), f"{out}/lines")
    sinks.write_table(rows.where(F.col("error").isNotNull()), f"{out}/quarantine")
    new_max = rec.max_user_id().select(
        F.greatest("max_user_id", value_of(uploads.agg(F.max("user_id").alias("m")), "m")).cast("bigint")
        .alias("max_user_id"))
    sinks.write_table(new_max, f"{out}/state/max_user_id")
    retrained = retrain_with(spark, rec, collect_new_ratings(upload_rows=rows), out)
    refresh_popular(spark, rec.movies, retrained.combined, f"{out}/popular")
    schema = ("n_uploads bigint, n_added bigint, n_ratings bigint, n_train bigint, n_test bigint, "
              "max_user_id bigint, n_scored bigint, rmse double")
    return summary_row(spark, schema, uploads.agg(F.count(F.lit(1)).alias("n_uploads")),
                       {"n_added": retrained.n_added}, *_retrain_counts(rec, retrained),
                       spark.read.parquet(f"{out}/state/max_user_id"))


def retrain_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add JSON-delivered ratings once per delivery key, split again, refit and evaluate."""
    rec = recommender(spark, data_dir)
    out = new_workspace(spark, "retrain_from_payloads")
    rows = sinks.persist_table(spark, jobs.json_rows(spark, data_dir), f"{out}/elements")
    sinks.write_table(rows.where(F.col("error").isNotNull()), f"{out}/quarantine")
    retrained = retrain_with(spark, rec, collect_new_ratings(json_rows=rows), out)
    payloads = tables.rating_payloads(spark, data_dir).agg(F.count_distinct("payload_id").alias("n_payloads"))
    schema = ("n_payloads bigint, n_added bigint, n_ratings bigint, n_train bigint, n_test bigint, "
              "n_scored bigint, rmse double")
    return summary_row(spark, schema, payloads, {"n_added": retrained.n_added}, *_retrain_counts(rec, retrained))


def cold_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users created by forms that the refitted model still cannot serve."""
    rec, retrained, assigned, _ = forms_retrained(spark, data_dir)
    new = assigned.where("is_new").select("form_id", "user_id")
    per_user = retrained.combined.join(new, "user_id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("is_train"), 1)).alias("n_train"))
    joined = new.join(per_user, "user_id", "left")
    return joined.select("form_id", "user_id",
                         F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                         F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
                         (F.coalesce("n_train", F.lit(0)) == 0).alias("is_cold"))


def recommend_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten recommendations of every user created or first seen in a form."""
    rec, retrained, assigned, _ = forms_retrained(spark, data_dir)
    new = assigned.where("is_new").select("form_id", "user_id", F.lit(TOP_K).alias("n"))
    ranked = top_n(spark, retrained.model, new, ["form_id", "user_id"])
    return _titled(ranked, rec.movies).select("form_id", "user_id", "rank", "movie_id", "title", "score")


# --- restart ------------------------------------------------------------------

def restart_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions before a stop and after restoring the saved state, side by side."""
    rec = recommender(spark, data_dir)
    reqs = tables.prediction_requests(spark, data_dir).select("request_id", "user_id", "movie_id")
    before = predict_or_default(rec.model(), reqs)
    out = new_workspace(spark, "restart_recommender")
    before = sinks.persist_table(spark, before, f"{out}/before")
    restored = Recommender.restore(spark, rec.path, rec.movies)
    # Everything is read back from the saved folder; nothing is refitted.
    if restored.max_user_id().first()[0] != users.max_user_id(tables.ratings(spark, data_dir)).first()[0]:
        raise RuntimeError("restored user counter differs from the ratings' highest id")
    if restored.split().count() != rec.metrics().first()["n_valid"]:
        raise RuntimeError("restored ratings differ from the saved build")
    after = predict_or_default(restored.model(), reqs)
    return (before.select("request_id", F.col("prediction").alias("prediction_before"), "is_cold")
            .join(after.select("request_id", F.col("prediction").alias("prediction_after")), "request_id")
            .select("request_id", "prediction_before", "prediction_after", "is_cold"))


# --- ALS from a fixed start -----------------------------------------------------

def als_user_half_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One exact least-squares update of all user vectors against the stand-in movie vectors."""
    train = jobs.train_test_split(spark, data_dir).where("is_train").select("user_id", "movie_id", "rating")
    fixed = fixed_factor_model(train)
    return solve_side(train, fixed.movies, "user_id", "movie_id", AlsParams().reg_param)


def als_fixed_start(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Nine ALS rounds from the stand-in vectors: movies first, then users, each round."""
    params = AlsParams(max_iter=rounds or AlsParams().max_iter)
    out = new_workspace(spark, "als_fixed_start")
    train = sinks.persist_table(
        spark, jobs.train_test_split(spark, data_dir).where("is_train").select("user_id", "movie_id", "rating"),
        f"{out}/train")
    return alternate(spark, train, fixed_factor_model(train).users, params, out).factor_rows()


# --- resumable ingestion ----------------------------------------------------------

#: Instant at which the first of the two runs of the resumable form ingest stops.
RESUME_CUTOFF = datetime(2026, 10, 1, tzinfo=timezone.utc)


def resume_form_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form ingestion in two runs with a stop between them.

    The first run takes forms submitted before the cut-off and saves its
    state; the second starts from that saved state only and takes the rest.
    One row per form with its id, ``is_new`` and the rows it added.
    """
    out = new_workspace(spark, "resume_form_ingest")
    ratings = tables.ratings(spark, data_dir)
    start = users.max_user_id(ratings)
    forms = tables.rating_forms(spark, data_dir)
    cutoff = F.timestamp_seconds(F.lit(int(RESUME_CUTOFF.timestamp())))
    before = forms.where(F.col("submitted_at") < cutoff)
    base = valid_ratings(ratings)
    ingest_forms_run(spark, before, start, f"{out}/state", RatingsStore(spark, base, f"{out}/appended"))
    ingest_forms_run(spark, forms, start, f"{out}/state", RatingsStore(spark, base, f"{out}/appended"))
    return spark.read.parquet(f"{out}/state/assigned")
