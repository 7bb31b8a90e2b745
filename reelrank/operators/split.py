"""Reproducible train/test labelling of ratings, pair by pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.hashing import bucket

#: Percentage of (user, movie) pairs used for training.
TRAIN_PCT = 80


def train_test_split(ratings: DataFrame, train_pct: int = TRAIN_PCT) -> DataFrame:
    """Add ``is_train``: the pair's bucket is below ``train_pct``.

    The label depends only on ``(user_id, movie_id)``: repeats of a pair fall
    on one side, and appending, reordering or repartitioning changes nothing.
    No shuffle is needed.
    """
    return ratings.withColumn("is_train", bucket(F.col("user_id"), F.col("movie_id")) < train_pct)
