"""User operators: listing, highest id, known test, id allocation, history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.scalars import value_of


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Every non-null user id occurring in ``ratings``, once."""
    return ratings.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def max_user_id(ratings: DataFrame) -> DataFrame:
    """One row: the highest non-null user id, 0 when there is none.

    A plain ``max`` aggregates partially on every partition; no id is shuffled.
    """
    return ratings.agg(F.coalesce(F.max("user_id"), F.lit(0)).cast("bigint").alias("max_user_id"))


def user_known(requests: DataFrame, max_id: DataFrame) -> DataFrame:
    """``is_known``: the request's user id is not null and at most the highest id.

    This is deliberately not a membership test: any id up to the maximum counts.
    ``max_id`` is a one-row table, read once as a scalar subquery.
    """
    highest = value_of(max_id, "max_user_id")
    return requests.withColumn("is_known", F.coalesce(F.col("user_id") <= highest, F.lit(False)))


def user_rating_history(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Every stored rating of the distinct users in ``users`` (a semi join).

    The user list is made distinct first (combined per partition), so a user
    who asked many times reaches the join as one row.
    """
    wanted = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return ratings.join(wanted, "user_id", "left_semi").select("user_id", "movie_id", "rating")


def allocate_user_ids(spark: SparkSession, requests: DataFrame, start_max: DataFrame,
                      order_cols: list[str], key: str, blocks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Assign user ids to requests in ``order_cols`` order, as a sequential counter would.

    Rule per request, with ``h`` starting at ``start_max``: a NULL id gets
    ``h + 1`` and becomes ``h``; an id above ``h`` is kept and becomes ``h``;
    any other id is kept.  Both new cases are flagged ``is_new``.

    Closed form: with ``c_i`` the number of anonymous requests up to and
    including ``i`` and ``R_i`` the running maximum of ``id_j - c_j`` over
    named requests, ``h_i = c_i + max(h_0, R_i)``.  That is a prefix scan,
    computed without a single-partition window: requests are range-partitioned
    into ordered blocks, each block scans itself, the small per-block summary
    is scanned once, and its exclusive prefix is broadcast back to the blocks.

    The starting maximum is read once (one small job) and used as a literal.
    Returns ``(assigned, final_max)``: the requests with ``user_id`` and
    ``is_new``, and one row holding the highest id after the last request.
    """
    nblocks = blocks or max(1, spark.sparkContext.defaultParallelism)
    start = start_max.select("max_user_id").first()
    h0 = F.lit(start[0] if start is not None and start[0] is not None else 0).cast("bigint")
    ordered = (requests.select(key, "user_id", *[c for c in order_cols if c != key])
               .repartitionByRange(nblocks, *order_cols)
               .withColumn("block", F.spark_partition_id())
               .checkpoint(eager=True))
    order = [F.col(c).asc() for c in order_cols]
    upto = Window.partitionBy("block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    anon = F.col("user_id").isNull().cast("bigint")
    local = (ordered
             .withColumn("anon", anon)
             .withColumn("c_local", F.sum("anon").over(upto))
             .withColumn("v_local", F.col("user_id") - F.col("c_local"))
             .withColumn("m_local", F.max("v_local").over(upto))
             .withColumn("m_local_prev", F.max("v_local").over(before)))
    summary = local.groupBy("block").agg(F.sum("anon").alias("c_tot"), F.max("v_local").alias("m_tot"))
    prev_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary
               .withColumn("c_before", F.coalesce(F.sum("c_tot").over(prev_blocks), F.lit(0)).cast("bigint"))
               .withColumn("m_shift", F.col("m_tot") - F.col("c_before"))
               .withColumn("m_before", F.max("m_shift").over(prev_blocks)))
    joined = local.join(F.broadcast(summary.select("block", "c_before", "m_before")), "block")
    c_i = F.col("c_before") + F.col("c_local")
    r_i = F.greatest(F.col("m_before"), F.col("m_local") - F.col("c_before"))
    r_prev = F.greatest(F.col("m_before"), F.col("m_local_prev") - F.col("c_before"))
    h_i = c_i + F.greatest(h0, r_i)
    h_prev = (c_i - F.col("anon")) + F.greatest(h0, r_prev)
    assigned = joined.select(
        key,
        F.coalesce(F.col("user_id"), h_i).cast("bigint").alias("user_id"),
        (F.col("user_id").isNull() | (F.col("user_id") > h_prev)).alias("is_new"),
    )
    return assigned, highest_assigned(assigned, h0)


def highest_assigned(assigned: DataFrame, start) -> DataFrame:
    """One row: the highest id after an allocation, from its assignments.

    The counter only ever moves to an id it assigns, so the final value is the
    larger of the start and the largest assigned id; computing it from stored
    assignments avoids re-running the allocation.
    """
    start = start if isinstance(start, Column) else F.lit(start)
    return assigned.agg(F.greatest(start.cast("bigint"), F.max("user_id")).cast("bigint").alias("max_user_id"))
