"""The recommender's state, how it is built, saved, restored and retrained.

A built recommender is a folder:

``ratings/``       every export row with ``reason``, ``status`` and ``is_train``
                   (``valid`` rows are the training input, ``rejected`` rows the quarantine)
``popular/``       the most-rated list
``model/``        the fitted model (``FactorModel.save``: a table of user and one of movie vectors)
``state/``         the highest user id
``metrics/``       one row of counts and the held-out RMSE
``appended/``      ratings appended later, each with its batch key

Everything a serving job needs is read back from these files, so restoring
in a new process needs no refit.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.scalars import summary_row
from reelrank.operators.als import AlsParams, DealtRatings, fit_als
from reelrank.operators.catalog import POPULAR_SIZE, movie_count, top_by_count
from reelrank.operators.factors import FactorModel
from reelrank.operators.ingest import RatingsStore
from reelrank.operators.scoring import evaluate_rmse
from reelrank.operators.split import TRAIN_PCT, train_test_split
from reelrank.operators.validate import rating_reason


METRICS_SCHEMA = ("n_movies bigint, n_ratings bigint, n_valid bigint, n_rejected bigint, n_train bigint, "
                  "n_test bigint, max_user_id bigint, n_scored bigint, rmse double")


@dataclass
class Recommender:
    spark: SparkSession
    path: str
    movies: DataFrame
    params: AlsParams = field(default_factory=AlsParams)
    #: Table of the models put into service since the build; the newest one is served.
    serving: str | None = None

    # -- stored parts ---------------------------------------------------
    def labelled(self) -> DataFrame:
        """Every export row with ``reason``, ``is_train`` and ``status``."""
        return self.spark.read.parquet(f"{self.path}/ratings")

    def split(self) -> DataFrame:
        """Valid export rows with ``is_train`` (user_id, movie_id, rating, rated_at, is_train)."""
        return (self.labelled().where(F.col("status") == "valid")
                .select("user_id", "movie_id", "rating", "rated_at", "is_train"))

    def quarantine(self) -> DataFrame:
        return self.labelled().where(F.col("status") == "rejected").drop("status", "is_train")

    def store(self) -> RatingsStore:
        return RatingsStore(self.spark, self.split(), f"{self.path}/appended")

    def popular(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/popular")

    def model(self) -> FactorModel:
        return FactorModel.load(self.spark, self.served_model() or f"{self.path}/model", self.params.rank)

    def in_service(self, serving: str) -> "Recommender":
        """This recommender with replaceable models, the build's being the first; ``serving`` records them."""
        live = replace(self, serving=serving)
        live.serve(f"{self.path}/model")
        return live

    def serve(self, model_path: str) -> None:
        """Put a saved model into service: from now on :meth:`model` loads it."""
        row = self.spark.range(1).select(F.lit(model_path).alias("model"), F.current_timestamp().alias("served_at"))
        row.write.mode("append").parquet(self.serving)

    def served_model(self) -> str | None:
        """Where the newest model in service is saved; None if it is still that of the build."""
        if self.serving is None:
            return None
        versions = self.spark.read.schema("model string, served_at timestamp").parquet(self.serving)
        return versions.agg(F.max_by("model", "served_at")).first()[0]

    def metrics(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/metrics")

    def max_user_id(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/state/max_user_id")

    @staticmethod
    def restore(spark: SparkSession, path: str, movies: DataFrame,
                params: AlsParams = AlsParams()) -> "Recommender":
        """Reopen a saved recommender; nothing is recomputed."""
        return Recommender(spark, path, movies, params)


def fit_and_save(spark: SparkSession, train: DataFrame | DealtRatings, path: str, params: AlsParams) -> FactorModel:
    """Fit a model and save it at ``path``; returns the one read back from storage."""
    fit_als(spark, train, params).save(path)
    return FactorModel.load(spark, path, params.rank)


def build_recommender(spark: SparkSession, movies: DataFrame, ratings: DataFrame, path: str,
                      params: AlsParams = AlsParams(), train_pct: int = TRAIN_PCT) -> Recommender:
    """Start-up job: validate, profile, split, train, evaluate and persist.

    ``ratings`` is the raw export (user_id, movie_id, rating, rated_at).  One
    write labels every row (quarantine and split in the same pass); counts
    come from that stored table, which also feeds the fit, so the export is
    read once.
    """
    labelled = (ratings.withColumn("reason", rating_reason())
                .withColumn("status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))))
    labelled = train_test_split(labelled, train_pct).withColumn(
        "is_train", F.when(F.col("status") == "valid", F.col("is_train")))
    labelled.write.mode("overwrite").parquet(f"{path}/ratings")
    rec = Recommender(spark, path, movies, params)

    stored = rec.labelled()
    counts = stored.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    titled = counts.join(movies.select("movie_id", "title"), "movie_id")
    popular = top_by_count(titled, POPULAR_SIZE).select(F.col("rank").cast("int").alias("rank"),
                                                         "movie_id", "title", "n_ratings")
    popular.write.mode("overwrite").parquet(f"{path}/popular")
    profile = stored.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count(F.when(F.col("status") == "valid", 1)).alias("n_valid"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("n_rejected"),
        F.count(F.when(F.col("is_train") == F.lit(True), 1)).alias("n_train"),
        F.count(F.when(F.col("is_train") == F.lit(False), 1)).alias("n_test"),
        F.coalesce(F.max("user_id"), F.lit(0)).cast("bigint").alias("max_user_id"),
    )
    profile.write.mode("overwrite").parquet(f"{path}/state/profile")
    profile = spark.read.parquet(f"{path}/state/profile")
    profile.select("max_user_id").write.mode("overwrite").parquet(f"{path}/state/max_user_id")

    split = rec.split()
    model = fit_and_save(spark, split.where("is_train"), f"{path}/model", params)
    evaluation = evaluate_rmse(model, split.where(~F.col("is_train")))
    metrics = summary_row(spark, METRICS_SCHEMA, movie_count(movies), profile, evaluation)
    metrics.write.mode("overwrite").parquet(f"{path}/metrics")
    return rec


@dataclass
class Retrained:
    """Outcome of adding a batch: the combined split, the refitted model and counts."""

    combined: DataFrame          # user_id, movie_id, rating, is_train (valid rows only)
    model: FactorModel | None    # None when nothing was added
    n_added: int
    path: str


def retrain_with(spark: SparkSession, rec: Recommender, batch: DataFrame, path: str,
                 params: AlsParams | None = None) -> Retrained:
    """Append ``batch`` (new ratings with batch keys), split again, refit and save.

    The append goes to a store local to ``path`` so the base build stays
    unchanged; keys already stored are skipped, so a rerun adds nothing.  When
    nothing was added the previous model is kept and no fit runs.
    """
    params = params or rec.params
    store = RatingsStore(spark, rec.split(), f"{path}/appended")
    n_added = store.append(batch)
    # The stored base plus the appended folder, labelled on the fly: the split is a pure
    # function of the pair, so nothing of the (large) base table is rewritten.
    combined = train_test_split(store.table().where(rating_reason().isNull()))
    if n_added == 0:
        return Retrained(combined, rec.model(), 0, path)
    model = fit_and_save(spark, combined.where("is_train"), f"{path}/model", params)
    return Retrained(combined, model, n_added, path)


def refresh_popular(spark: SparkSession, movies: DataFrame, table: DataFrame, path: str,
                    n: int = POPULAR_SIZE) -> DataFrame:
    """Recompute the most-rated list over ``table`` and store it at ``path``."""
    counts = table.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    titled = counts.join(movies.select("movie_id", "title"), "movie_id")
    popular = top_by_count(titled, n).select(F.col("rank").cast("int").alias("rank"), "movie_id", "title",
                                             "n_ratings")
    popular.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
