"""Batch jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet file per table (movies, ratings, rating_uploads,
rating_forms, rating_payloads, prediction_requests, top_requests).  Jobs that
must persist tables (quarantines, stored ratings, JSON records, state) write
them to a fresh run folder under the session's shared checkpoint folder and
return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog, ingest, users, validate
from reelrank.operators.approx import approx_distinct_users as _approx_users
from reelrank.operators.approx import approx_raters_per_movie as _approx_raters
from reelrank.operators.approx import approx_top_movies
from reelrank.operators.factors import fixed_factor_model
from reelrank.operators.scoring import evaluate_rmse, predict_or_default, training_membership
from reelrank.operators.split import train_test_split as _split
from reelrank.operators.topk import top_n
from reelrank.session import checkpoint_root, new_workspace
from reelrank.sources import sinks, tables
from reelrank.sources.forms import parse_form_triples
from reelrank.sources.payloads import parse_payload_elements
from reelrank.sources.uploads import parse_upload_lines


# --- catalogue and users ---------------------------------------------------

def movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of catalogue rows."""
    return catalog.movie_count(tables.movies(spark, data_dir)).select(F.col("n_movies").cast("bigint"))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id occurring in the ratings export."""
    return users.distinct_users(tables.ratings(spark, data_dir))


def max_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest user id in the ratings, the starting point for new ids."""
    return users.max_user_id(tables.ratings(spark, data_dir))


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per catalogue movie over all stored ratings."""
    return catalog.movie_rating_counts(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most-rated catalogue movies, ties to the lower id."""
    return catalog.most_rated_movies(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def join_movies_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of catalogue movies with their title and genres."""
    return catalog.join_movies_ratings(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def lookup_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows of the movies named in prediction requests, also written as JSON records."""
    found = catalog.lookup_movies(tables.movies(spark, data_dir), tables.prediction_requests(spark, data_dir))
    out = new_workspace(spark, "lookup_movies")
    sinks.write_json_lines(found, f"{out}/records")
    return found


def user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored rating of the users who asked for recommendations.

    The records are also written as JSON lines grouped by user: a global sort
    on (user, movie) keeps each user's records contiguous across the output
    files, while its range partitioning splits a very active user over
    several files instead of one task.
    """
    history = users.user_rating_history(tables.ratings(spark, data_dir), tables.top_requests(spark, data_dir))
    out = new_workspace(spark, "user_rating_history")
    sinks.write_json_lines(history.orderBy("user_id", "movie_id"), f"{out}/records")
    return history


def sample_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 1% sample of the catalogue."""
    return catalog.sample_catalog(tables.movies(spark, data_dir), 1)


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as JSON objects (null fields kept), also written as JSON-lines files."""
    movies = tables.movies(spark, data_dir)
    out = new_workspace(spark, "export_json_records")
    sinks.write_json_lines(movies, f"{out}/records")
    return sinks.export_json_records(movies.select("movie_id", "title", "genres"), key="movie_id")


# --- validation and split ----------------------------------------------------

def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings row with its rejection reason; rejected rows are quarantined."""
    checked = validate.validate_ratings(tables.ratings(spark, data_dir))
    out = new_workspace(spark, "validate_ratings")
    sinks.write_table(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return checked


def project_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings export without its time column."""
    return validate.project_ratings(tables.ratings(spark, data_dir))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction requests with ids narrowed to 32-bit integers (NULL when out of range)."""
    return validate.cast_columns(tables.prediction_requests(spark, data_dir),
                                 {"request_id": "bigint", "user_id": "int", "movie_id": "int"})


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings labelled training (about 80%) or held out, pair by pair."""
    valid = validate.valid_ratings(tables.ratings(spark, data_dir))
    return _split(valid).select("user_id", "movie_id", "rating", "rated_at", "is_train")


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_split(spark, data_dir).where("is_train")


# --- users and forms ---------------------------------------------------------

def user_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each form's user id counts as known (not null, at most the highest id)."""
    forms = tables.rating_forms(spark, data_dir).select("form_id", "user_id")
    return users.user_known(forms, users.max_user_id(tables.ratings(spark, data_dir)))


def allocate(spark: SparkSession, data_dir: str, start: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Form ids with their allocated user ids, and the highest id afterwards.

    ``start`` is the stored highest id so far; without it the ratings are read for it.
    """
    checkpoint_root(spark)
    forms = tables.rating_forms(spark, data_dir).select("form_id", "user_id", "submitted_at")
    return users.allocate_user_ids(spark, forms, start or users.max_user_id(tables.ratings(spark, data_dir)),
                                   ["submitted_at", "form_id"], "form_id")


def allocate_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user id for every form in arrival order; the final highest id is persisted."""
    out = new_workspace(spark, "allocate_user_ids")
    start = sinks.persist_table(spark, users.max_user_id(tables.ratings(spark, data_dir)), f"{out}/state/start")
    assigned, _ = allocate(spark, data_dir, start)
    stored = sinks.persist_table(spark, assigned, f"{out}/assigned")
    sinks.write_table(users.highest_assigned(stored, start.first()[0]), f"{out}/state/max_user_id")
    return stored


def pick_movie_to_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One popular movie to offer on each rating form, favouring the top of the list."""
    popular = catalog.most_rated_movies(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
    return catalog.pick_movie_to_rate(popular, tables.rating_forms(spark, data_dir))


# --- ingestion ---------------------------------------------------------------

def _quarantined(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    out = new_workspace(spark, job)
    stored = sinks.persist_table(spark, rows, f"{out}/rows")
    sinks.write_table(stored.where(F.col("error").isNotNull()), f"{out}/quarantine")
    return stored


def form_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled form triples with the users allocated to their forms."""
    assigned, _ = allocate(spark, data_dir)
    forms = tables.rating_forms(spark, data_dir).select("form_id", "fields").join(
        assigned.select("form_id", F.col("user_id").alias("allocated")), "form_id")
    return parse_form_triples(forms, "allocated")


def upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_upload_lines(tables.spread(tables.rating_uploads(spark, data_dir)))


def json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_payload_elements(tables.rating_payloads(spark, data_dir))


def ingest_rating_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files parsed line by line; unusable lines are quarantined with a reason."""
    return _quarantined(spark, upload_rows(spark, data_dir), "ingest_rating_uploads")


def ingest_rating_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled form triples as typed ratings; bad triples are quarantined with a reason."""
    return _quarantined(spark, form_rows(spark, data_dir), "ingest_rating_forms")


def ingest_rating_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON payload elements as typed ratings, once per delivery; bad ones are quarantined."""
    return _quarantined(spark, json_rows(spark, data_dir), "ingest_rating_json")


def new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.collect_new_ratings(form_rows(spark, data_dir), upload_rows(spark, data_dir),
                                      json_rows(spark, data_dir))


def collect_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of forms, uploads and payloads as one typed batch."""
    return new_ratings(spark, data_dir)


def conform_rating_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new-ratings batch conformed to the stored ratings' columns and types."""
    return validate.conform_rating_batch(new_ratings(spark, data_dir))


def appended_store(spark: SparkSession, data_dir: str, job: str) -> ingest.RatingsStore:
    """A store over the valid export (read in place) with the new-ratings batch appended."""
    out = new_workspace(spark, job)
    base = validate.valid_ratings(tables.ratings(spark, data_dir))
    store = ingest.RatingsStore(spark, base, f"{out}/appended")
    store.append(new_ratings(spark, data_dir))
    return store


def append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ratings after appending the new batch exactly once."""
    return appended_store(spark, data_dir, "append_ratings").table()


def popularity_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-rated list recomputed over the appended table."""
    table = appended_store(spark, data_dir, "popularity_after_append").table()
    return catalog.most_rated_movies(tables.movies(spark, data_dir), table)


def ingest_rejections_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per source and reason, with their share of the source's rows.

    Each source's parsed rows are stored once in the run folder; the
    quarantine tables and the summary are both read from them.
    """
    out = new_workspace(spark, "ingest_rejections_summary")
    sources = [
        (ingest.SOURCE_EXPORT, "reason", validate.validate_ratings(tables.ratings(spark, data_dir))),
        (ingest.SOURCE_FORM, "error", form_rows(spark, data_dir)),
        (ingest.SOURCE_UPLOAD, "error", upload_rows(spark, data_dir)),
        (ingest.SOURCE_JSON, "error", json_rows(spark, data_dir)),
    ]
    summary = None
    for source, reason, rows in sources:
        stored = sinks.persist_table(spark, rows, f"{out}/{source}/rows")
        sinks.write_table(stored.where(F.col(reason).isNotNull()), f"{out}/{source}/quarantine")
        part = ingest.rejection_counts(stored, source, reason)
        summary = part if summary is None else summary.unionByName(part)
    return sinks.persist_table(spark, summary, f"{out}/summary")


# --- fixed stand-in model ----------------------------------------------------

def cold_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which prediction requests name a user or movie without training rows."""
    reqs = tables.prediction_requests(spark, data_dir).select("request_id", "user_id", "movie_id")
    return training_membership(reqs, _training(spark, data_dir)).select(
        "request_id", "user_in_train", "movie_in_train", "is_cold")


def predict_fixed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction requests answered by the fixed stand-in model, -1 when cold."""
    model = fixed_factor_model(_training(spark, data_dir))
    reqs = tables.prediction_requests(spark, data_dir).select("request_id", "user_id", "movie_id")
    return predict_or_default(model, reqs).select("request_id", "prediction", "is_cold")


def rmse_fixed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the fixed stand-in model."""
    split = train_test_split(spark, data_dir)
    model = fixed_factor_model(split.where("is_train"))
    return evaluate_rmse(model, split.where(~F.col("is_train")))


def recommend_fixed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled top-N lists per request from the fixed stand-in model."""
    model = fixed_factor_model(_training(spark, data_dir))
    reqs = tables.top_requests(spark, data_dir).select("request_id", "user_id", "n_movies")
    ranked = top_n(spark, model, reqs.withColumnRenamed("n_movies", "n"), ["request_id", "user_id"])
    return (ranked.join(tables.movies(spark, data_dir).select("movie_id", "title"), "movie_id")
            .select("request_id", "user_id", "rank", "movie_id", "title", "score"))


# --- approximate profiles ----------------------------------------------------

def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct raters (HyperLogLog++, about 1% error)."""
    return _approx_users(tables.ratings(spark, data_dir))


def approx_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per catalogue movie."""
    return _approx_raters(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 most-rated catalogue movies from a bounded-memory sketch."""
    return approx_top_movies(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
