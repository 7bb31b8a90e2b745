"""Form ingestion that can stop and resume from saved state.

State is one table, ``assigned``: a row per processed form with its id, ``is_new``
and the number of rows it added.  The highest id so far follows from it, so a stop
between two writes cannot leave forms and counter at odds.  A run takes the forms it is given, skips those
already in ``assigned``, allocates ids from the highest one in
(submitted_at, form_id) order, appends the usable triples to the ratings
store (keyed by form and triple, so a repeated run adds nothing) and saves the
new state.  Runs over consecutive slices of the arrival order therefore end
exactly where a single run over all forms would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.ingest import RatingsStore, collect_new_ratings
from reelrank.operators.users import allocate_user_ids
from reelrank.sources.forms import parse_form_triples


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def ingest_forms_run(spark: SparkSession, forms: DataFrame, start_max: DataFrame, state: str,
                     store: RatingsStore) -> int:
    """Process the not yet processed ``forms``; returns how many forms this run handled."""
    done = _read_or_none(spark, f"{state}/assigned")
    todo = forms.select("form_id", "user_id", "submitted_at", "fields")
    if done is not None:
        todo = todo.join(done.select("form_id"), "form_id", "left_anti")
    todo = todo.persist()
    n_forms = todo.count()
    if n_forms == 0:
        todo.unpersist()
        return 0
    h0 = start_max.select("max_user_id")
    if done is not None:
        h0 = h0.union(done.select("user_id")).agg(F.max("max_user_id").alias("max_user_id"))
    assigned, _ = allocate_user_ids(spark, todo.select("form_id", "user_id", "submitted_at"), h0,
                                    ["submitted_at", "form_id"], "form_id")
    assigned = assigned.checkpoint(eager=True)
    rows = parse_form_triples(todo.select("form_id", "fields").join(
        assigned.select("form_id", F.col("user_id").alias("allocated")), "form_id"), "allocated").persist()
    store.append(collect_new_ratings(form_rows=rows))
    added = rows.where(F.col("error").isNull()).groupBy("form_id").agg(F.count(F.lit(1)).alias("n_added"))
    record = (assigned.join(added, "form_id", "left")
              .select("form_id", "user_id", "is_new", F.coalesce("n_added", F.lit(0)).cast("bigint").alias("n_added")))
    record.write.mode("append").parquet(f"{state}/assigned")
    rows.unpersist()
    todo.unpersist()
    return n_forms
