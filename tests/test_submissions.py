"""Whole-submission acceptance and current ratings, against plain Python over the parsed items."""

import os
from datetime import datetime

import pytest

from reelrank.operators.ingest import RatingsStore, latest_ratings
from reelrank.plans import jobs
from reelrank.sources import tables

SOURCES = [("form", jobs.ingest_rating_forms, tables.rating_forms, "form_id", "triple_no"),
           ("upload", jobs.ingest_rating_uploads, tables.rating_uploads, "upload_id", "line_no"),
           ("json", jobs.ingest_rating_json, tables.rating_payloads, "payload_id", "element_no")]


def test_batches_merge_alike_in_any_order(spark, small_dir, tmp_path):
    columns = ("user_id", "movie_id", "rating", "rated_at")
    schema = "user_id long, movie_id long, rating double, rated_at timestamp"
    base = spark.createDataFrame([(1, 1, 3.0, None)], schema)
    day = datetime(2026, 1, 1)
    rows = [("form", n, 0, 1, 1 + n % 2, float(n), day) for n in range(6)]
    batch = spark.createDataFrame(rows, f"source string, source_id long, item_no int, {schema}")
    results = []
    for name, cuts in {"at once": ["true"], "parts": ["source_id > 3", "source_id <= 3", "source_id > 1"]}.items():
        store = RatingsStore(spark, base, f"{tmp_path}/{name}", columns)
        for cut in cuts:
            store.append(batch.where(cut))
        results.append({tuple(r) for r in latest_ratings(store.table()).collect()})
    assert results[0] == results[1] == {(1, 1, 4.0, day, 4), (1, 2, 5.0, day, 3)}
