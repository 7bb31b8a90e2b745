"""Intermediate tables, written to the shared folder so that lost executors never force a full rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.session import new_workspace


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet under ``spark.checkpoint.dir`` and read them back."""
    spark = rows.sparkSession
    path = f"{new_workspace(spark, name)}/{name}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
