"""One-row results: attaching them to other rows, and assembling summary rows.

A single value used once in a plan is attached as a scalar subquery: Catalyst
runs it once and hands it to every row, with no join.  A summary made of
several one-row aggregates is assembled from their values instead, so each
aggregate runs exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def value_of(df: DataFrame, column: str) -> Column:
    """One column of the one-row ``df`` as a scalar subquery (use it once per plan)."""
    return df.select(column).scalar()


def summary_row(spark, schema: str, *parts) -> DataFrame:
    """A one-row DataFrame with ``schema`` from dicts and one-row DataFrames.

    Each one-row DataFrame is evaluated once (a single job); later parts
    override earlier ones on equal names.
    """
    values: dict = {}
    for part in parts:
        if isinstance(part, DataFrame):
            row = part.first()
            values.update(row.asDict() if row is not None else {})
        else:
            values.update(part)
    names = [f.split()[0] for f in schema.split(",")]
    return spark.createDataFrame([tuple(values.get(n) for n in names)], schema)
