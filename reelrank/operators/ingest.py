"""Combining new ratings from the live sources and appending them exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.scalars import value_of

SOURCE_FORM = "form"
SOURCE_UPLOAD = "upload"
SOURCE_JSON = "json"
SOURCE_EXPORT = "ratings"

BATCH_KEY = ["source", "source_id", "item_no"]


def _usable(df: DataFrame, source: str, source_id: str, item_no: str) -> DataFrame:
    return (df.where(F.col("error").isNull())
            .select(F.lit(source).alias("source"), F.col(source_id).cast("bigint").alias("source_id"),
                    F.col(item_no).cast("int").alias("item_no"),
                    F.col("user_id").cast("bigint").alias("user_id"),
                    F.col("movie_id").cast("bigint").alias("movie_id"),
                    F.col("rating").cast("double").alias("rating")))


def collect_new_ratings(form_rows: DataFrame | None = None, upload_rows: DataFrame | None = None,
                        json_rows: DataFrame | None = None) -> DataFrame:
    """Usable rows (error NULL) of the three live sources as one typed batch.

    Each row keeps its batch key ``(source, source_id, item_no)``: the form id
    and triple number, the upload id and line number, or the payload id and
    element number.  Nothing is deduplicated.
    """
    parts = []
    if form_rows is not None:
        parts.append(_usable(form_rows, SOURCE_FORM, "form_id", "triple_no"))
    if upload_rows is not None:
        parts.append(_usable(upload_rows, SOURCE_UPLOAD, "upload_id", "line_no"))
    if json_rows is not None:
        parts.append(_usable(json_rows, SOURCE_JSON, "payload_id", "element_no"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def judge_submissions(items: DataFrame, submissions: DataFrame) -> DataFrame:
    """Accept or refuse each submission as a whole: one unusable item refuses it.

    ``items`` has (source, source_id, item_no, error), ``submissions`` every (source,
    source_id) handed in, those without items included.  ``first_error`` is the error of
    the lowest item number that has one.
    """
    rows = items.select("source", "source_id", "item_no", "error", F.lit(1).alias("n")).unionByName(
        submissions.select("source", "source_id", F.lit(0).alias("n")), allowMissingColumns=True)
    failed = F.col("error").isNotNull()
    return (rows.groupBy("source", "source_id")
            .agg(F.sum("n").alias("n_items"), F.count(F.when(failed, 1)).alias("n_errors"),
                 F.min(F.when(failed, F.struct("item_no", "error")))["error"].alias("first_error"))
            .withColumn("accepted", F.col("n_errors") == 0)
            .select("source", "source_id", "n_items", "n_errors", "accepted",
                    F.when(F.col("accepted"), F.col("n_items")).otherwise(0).alias("n_added"), "first_error"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): its latest rating, when it was given, and its number of rows.

    A missing time is earlier than any other; of equally late ratings the highest counts.
    """
    return (ratings.groupBy("user_id", "movie_id")
            .agg(F.max(F.struct("rated_at", "rating")).alias("last"), F.count("*").alias("n_rows"))
            .select("user_id", "movie_id", "last.rating", "last.rated_at", "n_rows"))


def rejection_counts(produced: DataFrame, source: str, reason_col: str) -> DataFrame:
    """Per reason: rows rejected for it and the share of all rows the source produced."""
    total = value_of(produced.agg(F.count(F.lit(1)).alias("n_total")), "n_total")
    by_reason = (produced.where(F.col(reason_col).isNotNull())
                 .groupBy(F.col(reason_col).alias("reason")).agg(F.count(F.lit(1)).alias("n_rows")))
    return by_reason.select(F.lit(source).alias("source"), "reason", F.col("n_rows").cast("bigint").alias("n_rows"),
                            (F.col("n_rows") / total).cast("double").alias("share"))


class RatingsStore:
    """The stored ratings table: a base export plus appended batches.

    The base is the stored, validated export; appended rows live in a
    separate folder and carry their batch key, so the key columns double as
    the record of applied items: appending skips keys already stored, and a
    rerun adds nothing.  Each append is one Parquet write, committed as a
    whole by Spark's job commit, so a failed run leaves no partial batch.
    ``columns`` are those that base and batches have and the table keeps.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, appended_path: str,
                 columns: tuple[str, ...] = ("user_id", "movie_id", "rating")):
        self.spark = spark
        self.columns = columns
        self.base = base.select(*columns)
        self.appended_path = appended_path

    def appended(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.appended_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) \
                    or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def table(self) -> DataFrame:
        """All stored rows, base and appended."""
        extra = self.appended()
        if extra is None:
            return self.base
        return self.base.unionByName(extra.select(*self.columns))

    def append(self, batch: DataFrame) -> int:
        """Append the batch rows whose key is not stored yet; returns the number added."""
        new = batch.select(*BATCH_KEY, *self.columns)
        done = self.appended()
        if done is not None:
            new = new.join(done.select(*BATCH_KEY), BATCH_KEY, "left_anti")
        new = new.dropDuplicates(BATCH_KEY)
        staged = new.cache()
        n = staged.count()
        if n:
            staged.write.mode("append").parquet(self.appended_path)
        staged.unpersist()
        return n
