"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("movies", "ratings", "rating_uploads", "rating_forms", "rating_payloads",
          "prediction_requests", "top_requests")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    cols, drows = duck_rows(data_dir, sql)
    scols = spark_df.columns
    if cols != scols:
        return False, f"columns differ: spark {scols} vs sql {cols}"
    srows = [tuple(r) for r in spark_df.collect()]
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a == b:
        return True, f"{len(srows)} rows match"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, (f"spark {len(srows)} rows, sql {len(drows)} rows; only in spark: {only_s}; "
                   f"only in sql: {only_d}")
