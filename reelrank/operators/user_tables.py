"""Ratings stored by user, for jobs that work user by user."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class RatingsByUser:
    """Two stored tables with the same columns.

    ``table`` is bucketed and sorted by user, so grouping it by ``user_id``, or joining it to
    another table with as many buckets by ``user_id``, needs no shuffle.  Users with more
    rows than a bucket should hold are in ``{table}_active``, which is bucketed by user and movie.
    """

    spark: SparkSession
    table: str

    def regular(self) -> DataFrame:
        return self.spark.table(self.table)

    def active(self) -> DataFrame:
        return self.spark.table(f"{self.table}_active")

    def per_user(self, *summaries: Column) -> DataFrame:
        """Aggregates per user.  Only the partial results of very active users are shuffled."""
        return self.regular().groupBy("user_id").agg(*summaries).union(self.active().groupBy("user_id").agg(*summaries))


def store_by_user(ratings: DataFrame, table: str, path: str, buckets: int) -> RatingsByUser:
    """Write ``ratings`` as tables named ``table`` and ``{table}_active``, with their files under ``path``.

    A user is very active with more than one bucket's share of all rows, so there are fewer such
    users than ``buckets``.  ``ratings`` is read three times.
    """
    counts = ratings.groupBy("user_id").agg(F.count("*").alias("n"))
    share = max(ratings.count() / buckets, 1)
    active = F.broadcast(counts.where(F.col("n") > share).select("user_id"))
    parts = [(table, ratings.join(active, "user_id", "left_anti"), ["user_id"]),
             (f"{table}_active", ratings.join(active, "user_id", "left_semi"), ["user_id", "movie_id"])]
    for name, rows, keys in parts:
        (rows.repartition(buckets, *keys).write.mode("overwrite").option("path", f"{path}/{name}")
         .bucketBy(buckets, *keys).sortBy("user_id", "movie_id").saveAsTable(name))
    return RatingsByUser(ratings.sparkSession, table)
