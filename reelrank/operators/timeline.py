"""Questions about the order of a user's events: what came last before a moment, and spells of activity.

Nothing here sorts all events of a user in one task.  Events are first cut into days, which
are worked on apart, and what the days hand on to each other is one row per user and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A longer pause ends a spell.
PAUSE_HOURS = 30 * 24


def _day(time: str) -> Column:
    return F.floor(F.unix_micros(time) / 86_400_000_000)


def latest_before(asks: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each distinct (user_id, requested_at) the user's latest rating strictly before that time.

    Of ratings given at one time the lowest movie_id counts, then the highest rating.  Users
    and moments without an earlier rating are left out, and so are ratings without a time.
    Both inputs are read twice, so store them first if they are costly.
    """
    moments = asks.select("user_id", F.col("requested_at").alias("at")).distinct()
    choice = F.min(F.struct("movie_id", (-F.col("rating")).alias("minus_rating")))
    given = (ratings.where(F.col("rated_at").isNotNull())
             .join(moments.select("user_id").distinct(), "user_id", "left_semi")
             .groupBy("user_id", F.col("rated_at").alias("at")).agg(choice.alias("choice")))
    rating = F.struct("at", "choice")
    events = (given.select("user_id", "at", F.lit(True).alias("rated"), rating.alias("given"))
              .unionByName(moments.withColumn("rated", F.lit(False)), allowMissingColumns=True)
              .withColumn("day", _day("at")))
    # At one time moments come first, so that they only see what is earlier.
    within = Window.partitionBy("user_id", "day").orderBy("at", "rated").rowsBetween(Window.unboundedPreceding, 0)
    today = events.withColumn("given", F.last("given", ignorenulls=True).over(within)).where(~F.col("rated"))
    days = events.groupBy("user_id", "day").agg(F.max("given").alias("given"))
    until = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("user_id", "day", F.last("given", ignorenulls=True).over(until).alias("carried"))
    found = today.join(before, ["user_id", "day"]).select(
        "user_id", F.col("at").alias("requested_at"), F.coalesce("given", "carried").alias("given"))
    return found.where(F.col("given").isNotNull()).select(
        "user_id", "requested_at", F.col("given.choice.movie_id").alias("last_movie_id"),
        (-F.col("given.choice.minus_rating")).alias("last_rating"), F.col("given.at").alias("last_rated_at"))


def activity_by_day(ratings: DataFrame) -> DataFrame:
    """Rows, first and last time per (user_id, day, movie_id).

    Such summaries can be kept and merged with those of later or late rows: counts add up, and
    the earlier first and later last time stay.
    """
    return (ratings.where(F.col("rated_at").isNotNull()).groupBy("user_id", _day("rated_at").alias("day"), "movie_id")
            .agg(F.count("*").alias("n"), F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at")))


def spells(activity: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Each user's spells of activity: stretches without a pause of more than ``pause_hours``, a day at least.

    ``activity`` comes from :func:`activity_by_day`, and is read twice.  As days are put in order
    only here, a late row joins the spells on both sides of it if it closes the gap.
    """
    if pause_hours < 24:
        raise ValueError("a pause within a day can't be told from daily summaries")
    days = activity.groupBy("user_id", "day").agg(
        F.sum("n").alias("n"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    order = Window.partitionBy("user_id").orderBy("day")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(order))
    begins = F.when(F.coalesce(pause > pause_hours * 3_600_000_000, F.lit(True)), F.col("first_at"))
    placed = (days.withColumn("begins", begins)
              .withColumn("started_at", F.last("begins", ignorenulls=True).over(order)))
    movies = (activity.join(placed.select("user_id", "day", "started_at"), ["user_id", "day"])
              .select("user_id", "started_at", "movie_id").distinct()
              .groupBy("user_id", "started_at").agg(F.count("*").alias("n_movies")))
    return (placed.groupBy("user_id", "started_at").agg(F.max("last_at").alias("ended_at"), F.sum("n").alias("n_ratings"))
            .join(movies, ["user_id", "started_at"]).select("user_id", "started_at", "ended_at", "n_ratings", "n_movies"))
