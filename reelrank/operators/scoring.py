"""Scoring with a factor model: pair predictions, cold flags and RMSE.

Predictions are two equi-joins (request to user factors, request to movie
factors) and a dot product evaluated by built-in array functions, so the
whole step stays in whole-stage code generation.  Repeated hot pairs are
split across tasks by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot
from reelrank.operators.factors import FactorModel

#: Prediction reported for a pair the model cannot score.
COLD_DEFAULT = -1.0


def attach_factors(model: FactorModel, pairs: DataFrame, how: str = "left") -> DataFrame:
    """``pairs`` with ``uf``/``mf`` factor columns (NULL when the id is untrained)."""
    users = model.users.select(F.col("user_id").alias("_u"), F.col("features").alias("uf"))
    movies = model.movies.select(F.col("movie_id").alias("_m"), F.col("features").alias("mf"))
    joined = pairs.join(users, pairs["user_id"] == users["_u"], how)
    joined = joined.join(movies, joined["movie_id"] == movies["_m"], how)
    return joined.drop("_u", "_m")


def predict_pairs(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Score pairs whose user and movie were both trained; other pairs drop out."""
    scored = attach_factors(model, pairs, "inner")
    return scored.withColumn("prediction", dot("uf", "mf")).drop("uf", "mf")


def predict_or_default(model: FactorModel, pairs: DataFrame, default: float | None = COLD_DEFAULT) -> DataFrame:
    """Score every pair; a cold pair gets ``default`` (NULL when ``None``) and ``is_cold``."""
    scored = attach_factors(model, pairs, "left")
    is_cold = F.col("uf").isNull() | F.col("mf").isNull()
    fallback = F.lit(default).cast("double") if default is not None else F.lit(None).cast("double")
    return (scored
            .withColumn("is_cold", is_cold)
            .withColumn("prediction", F.when(is_cold, fallback).otherwise(dot("uf", "mf")))
            .drop("uf", "mf"))


def cold_flags(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """``user_in_train``, ``movie_in_train`` and ``is_cold`` for every pair."""
    scored = attach_factors(model, pairs, "left")
    return (scored
            .withColumn("user_in_train", F.col("uf").isNotNull())
            .withColumn("movie_in_train", F.col("mf").isNotNull())
            .withColumn("is_cold", ~(F.col("user_in_train") & F.col("movie_in_train")))
            .drop("uf", "mf"))


def evaluate_rmse(model: FactorModel, test: DataFrame) -> DataFrame:
    """One row: ``rmse`` over the scorable test rows (NULL when none), ``n_scored``, ``n_dropped``."""
    scored = predict_or_default(model, test.select("user_id", "movie_id", "rating"), None)
    sq = F.pow(F.col("rating") - F.col("prediction"), 2)
    return scored.agg(
        F.sqrt(F.avg(F.when(~F.col("is_cold"), sq))).alias("rmse"),
        F.count(F.when(~F.col("is_cold"), F.lit(1))).cast("bigint").alias("n_scored"),
        F.count(F.when(F.col("is_cold"), F.lit(1))).cast("bigint").alias("n_dropped"),
    )


def training_membership(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """``user_in_train``, ``movie_in_train`` and ``is_cold`` for every pair.

    Membership is tested against the distinct ids of the training part (made
    distinct with partial aggregation, so popular ids cost one row per
    partition); ids beyond 32 bits or never trained are simply absent.
    """
    users = train.select("user_id").distinct().withColumn("user_in_train", F.lit(True))
    movies = train.select("movie_id").distinct().withColumn("movie_in_train", F.lit(True))
    flagged = pairs.join(users, "user_id", "left").join(movies, "movie_id", "left")
    u = F.coalesce(F.col("user_in_train"), F.lit(False))
    m = F.coalesce(F.col("movie_in_train"), F.lit(False))
    return flagged.select(*pairs.columns, u.alias("user_in_train"), m.alias("movie_in_train"),
                          (~(u & m)).alias("is_cold"))
