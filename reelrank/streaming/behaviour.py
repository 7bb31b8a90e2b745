"""Streams about what users do next: ratings that follow a request, and bursts of ratings.

Rows of either stream may come late by ``LATENESS`` and still count, whatever the batches they
come in.  State is kept in the checkpoint, and dropped once no row can need it any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.streaming.io import BatchTables, run_available

LATENESS = "20 days"
#: Ratings up to so many hours after a request are an answer to it.
ANSWER_HOURS = 30 * 24
#: So many ratings of one user within an hour are more than a person can give.
BURST = 100
_HOUR = 3_600_000_000


def match_requests_stream(spark: SparkSession, requests: DataFrame, ratings: DataFrame, out: str, checkpoint: str,
                          lateness: str = LATENESS, within_hours: int = ANSWER_HOURS) -> DataFrame:
    """Every request with each rating that its user then gave to its movie, within ``within_hours``.

    Both sides wait in the state for partners yet to come.  The time range lets Spark work out
    from the two watermarks when a row can't find any more.
    """
    asked = requests.select("request_id", "user_id", "movie_id", "requested_at").withWatermark("requested_at", lateness)
    given = ratings.select("source", "source_id", "item_no", F.col("user_id").alias("rater_id"),
                           F.col("movie_id").alias("rated_id"), "rated_at", "rating").withWatermark("rated_at", lateness)
    answered = F.expr(f"user_id = rater_id AND movie_id = rated_id AND rated_at >= requested_at "
                      f"AND rated_at <= requested_at + INTERVAL {within_hours} HOURS")
    matched = asked.join(given, answered).select("request_id", "source", "source_id", "item_no", "user_id", "movie_id",
                                                 "requested_at", "rated_at", "rating")
    run_available(matched.writeStream.outputMode("append").format("parquet").option("path", f"{out}/matched"), checkpoint)
    return spark.read.schema(matched.schema).parquet(f"{out}/matched")


def _first_burst(times: Column, start: Column, size: int) -> Column:
    """The first of the sorted ``times`` from ``start`` on that ends an hour with ``size`` rows, and how many there were.

    Times are microseconds, one for each row.  An array of one struct, or an empty one if there is no such hour.
    """
    ends = F.filter(times, lambda t, i: (t >= start) & (t - F.get(times, i - (size - 1)) < _HOUR))
    return F.transform(F.slice(ends, 1, 1), lambda at: F.struct(
        at.alias("at"), F.size(F.filter(times, lambda t: (t > at - _HOUR) & (t <= at))).alias("n_recent")))


def rating_bursts_stream(spark: SparkSession, ratings: DataFrame, out: str, checkpoint: str,
                         lateness: str = LATENESS, size: int = BURST) -> DataFrame:
    """Users with ``size`` ratings or more within an hour, when that first came about, and with how many.

    Every row is watched in its own hour and the next, apart from the user's other hours, so
    the state of a very active user is spread out too: the times of the user's rows in these two
    hours.  An hour reports again when a late row changes what it found, and the newest report of
    each hour counts.
    """
    tables = BatchTables(spark, out)
    hours = ratings.withWatermark("rated_at", lateness).groupBy("user_id", F.window("rated_at", "2 hours", "1 hour")).agg(
        F.collect_list(F.unix_micros("rated_at")).alias("times"))
    busy = hours.where(F.size("times") >= size).select(
        "user_id", F.unix_micros("window.end").alias("end"), F.array_sort("times").alias("times"))

    def report(batch: DataFrame, batch_id: int) -> None:
        found = batch.select("user_id", "end", F.inline(_first_burst(F.col("times"), F.col("end") - _HOUR, size)))
        tables.write(found, "reports", batch_id)

    run_available(busy.writeStream.outputMode("update").foreachBatch(report), checkpoint)
    newest = tables.read("reports").groupBy("user_id", "end").agg(F.max(F.struct("batch_id", "at", "n_recent")).alias("last"))
    return newest.groupBy("user_id").agg(F.min(F.struct("last.at", "last.n_recent")).alias("first")).select(
        "user_id", F.timestamp_micros("first.at").alias("flagged_at"), "first.n_recent")
