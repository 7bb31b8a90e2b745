"""Writers: Parquet tables, quarantine tables and JSON-lines records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing an earlier one by default."""
    df.write.mode(mode).parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def persist_table(spark: SparkSession, df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` and return the stored table (this also cuts the lineage)."""
    write_table(df, path, mode)
    return read_back(spark, path)


def json_record(*cols: str) -> Column:
    """The columns as one JSON object; NULL values are written as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def export_json_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as a JSON object in column ``json`` (keys are the column names).

    With ``key`` set, that column is kept beside the text.
    """
    record = json_record(*df.columns).alias("json")
    return df.select(key, record) if key else df.select(record)


def write_json_lines(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as gzipped JSON-lines files, one object per row, keeping NULL fields."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false").option("compression", "gzip")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)


def apply_on_error(rows: DataFrame, on_error: str = "keep", error_col: str = "error") -> DataFrame:
    """Apply an error policy to parsed rows that carry a reason column.

    ``keep`` returns every row with its reason, ``drop`` only the usable ones,
    and ``raise`` fails with the first unusable row (one small job) or returns
    the rows unchanged when there is none.
    """
    if on_error == "keep":
        return rows
    if on_error == "drop":
        return rows.where(F.col(error_col).isNull())
    if on_error == "raise":
        bad = rows.where(F.col(error_col).isNotNull()).limit(1).collect()
        if bad:
            raise ValueError(f"unusable input row: {bad[0].asDict()}")
        return rows
    raise ValueError(f"on_error must be keep, drop or raise, not {on_error!r}")
