"""Loading the catalogue and ratings exports from text into stored tables.

Both loads replace any earlier load in ``out`` (so loading the same text
twice leaves the same table) and quarantine rows they cannot store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators.validate import rating_reason
from reelrank.sources import csv as csv_source
from reelrank.sources import sinks


def load_catalogue_table(spark: SparkSession, text_path: str, out: str) -> DataFrame:
    """Catalogue text to a table keyed by movie id.

    Rows whose id is NULL or appears more than once go to ``quarantine`` with a
    reason; the others are written to ``table``, replacing an earlier load.
    """
    movies = csv_source.scan_movies_csv(spark, text_path)
    per_id = Window.partitionBy("movie_id")
    with_id = movies.where(F.col("movie_id").isNotNull()).withColumn(
        "reason", F.when(F.count(F.lit(1)).over(per_id) > 1, F.lit("repeated_id")))
    checked = with_id.union(movies.where(F.col("movie_id").isNull()).withColumn("reason", F.lit("missing_id")))
    checked.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/_labelled")
    labelled = spark.read.parquet(f"{out}/_labelled")
    sinks.write_table(labelled.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return sinks.persist_table(spark, labelled.where(F.col("reason").isNull())
                               .select("movie_id", "title", "genres"), f"{out}/table")


def load_ratings_table(spark: SparkSession, text_path: str, out: str) -> DataFrame:
    """Ratings text to a table of valid rows (user_id INT, movie_id INT, rating).

    Rejected rows and their reason go to ``quarantine``; one labelled write
    feeds both outputs, so the text is parsed once.
    """
    raw = csv_source.scan_ratings_csv(spark, text_path)
    labelled = raw.withColumn("reason", rating_reason())
    labelled.write.mode("overwrite").parquet(f"{out}/_labelled")
    stored = spark.read.parquet(f"{out}/_labelled")
    sinks.write_table(stored.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return sinks.persist_table(spark, stored.where(F.col("reason").isNull())
                               .select("user_id", "movie_id", "rating"), f"{out}/table")
