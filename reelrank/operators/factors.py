"""Factor models: a user table and a movie table of latent vectors.

A :class:`FactorModel` is what every scoring operator consumes: the fitted vectors or any
other pair of factor tables, such as the fixed stand-in model used to check
scoring exactly.  Scores are dot products computed in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.vectors import RANK, fixed_movie_vector, fixed_user_vector


@dataclass(frozen=True)
class FactorModel:
    """``users``: (user_id BIGINT, features ARRAY), ``movies``: (movie_id BIGINT, features ARRAY)."""

    users: DataFrame
    movies: DataFrame
    rank: int = RANK

    def factor_rows(self) -> DataFrame:
        """Both tables as (side, id, features) rows, side 'user' or 'movie'."""
        return (self.users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
                .unionByName(self.movies.select(F.lit("movie").alias("side"),
                                                F.col("movie_id").alias("id"), "features")))

    def save(self, path: str) -> None:
        """Write both factor tables as Parquet under ``path``."""
        self.users.write.mode("overwrite").parquet(f"{path}/users")
        self.movies.write.mode("overwrite").parquet(f"{path}/movies")

    @staticmethod
    def load(spark: SparkSession, path: str, rank: int = RANK) -> "FactorModel":
        return FactorModel(spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/movies"), rank)


def fixed_factor_model(train: DataFrame, rank: int = RANK) -> FactorModel:
    """The fixed stand-in model over the users and movies of ``train``.

    Vectors are closed-form functions of the id whose components are
    multiples of 1/16, so every score is a multiple of 1/256 and exact in
    floating point; it lets scoring, ranking and ties be checked exactly
    without training.
    """
    users = (train.select("user_id").distinct()
             .select("user_id", fixed_user_vector("user_id", rank).alias("features")))
    movies = (train.select("movie_id").distinct()
              .select("movie_id", fixed_movie_vector("movie_id", rank).alias("features")))
    return FactorModel(users, movies, rank)
