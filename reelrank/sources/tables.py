"""Reading the stored Parquet tables of a data folder.

Every reader selects only the columns the caller needs, so the Parquet scan
prunes columns and receives pushed-down filters from the plans above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("movies", "ratings", "rating_uploads", "rating_forms", "rating_payloads",
          "prediction_requests", "top_requests")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies").select("movie_id", "title", "genres")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").select("user_id", "movie_id", "rating", "rated_at")


def rating_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_uploads")


def rating_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_forms")


def rating_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_payloads")


def prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_requests")


def top_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "top_requests")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least ``min_partitions`` partitions (default: the cores).

    A Parquet file is split by row group, so a table stored as one row group
    scans in a single task and every stage before the first shuffle runs on one
    core.  One shuffle deals the rows out evenly, whatever their number.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(df.rdd.getNumPartitions(), target))
