"""Streams and builds follow the stored tables, however they are stored."""

from reelrank.plans import modeling
from reelrank.session import new_workspace
from reelrank.sources.payloads import parse_payload_elements
from reelrank.sources.tables import read_table


def _copy(spark, source, names, rows=None):
    out = new_workspace(spark, "copied-tables")
    for name in names:
        table = read_table(spark, source, name)
        (table.limit(rows) if rows and name == "ratings" else table).repartition(3).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return out


def test_changed_ratings_are_built_anew(spark, small_dir):
    folder = _copy(spark, small_dir, ["movies", "ratings"])
    before = modeling.build_recommender(spark, folder).first().n_ratings
    read_table(spark, small_dir, "ratings").limit(2000).write.mode("overwrite").parquet(f"{folder}/ratings.parquet")
    assert before > 2000
    assert modeling.build_recommender(spark, folder).first().n_ratings == 2000


def test_only_standard_json_is_taken(spark):
    # Made-up payloads: trailing text, single quotes, an object inside a string, and a sound one.
    item = '{"userId": 1, "movieId": 2, "rating": 3.5}'
    payloads = ['{"ratings": [%s]} x' % item, "{'ratings': []}", '{"ratings": ["%s"]}' % item.replace('"', '\\"'),
                '{"ratings": [%s]}' % item, '{"ratings": [null]}', '[{"ratings": []}]']
    rows = spark.createDataFrame(list(enumerate(payloads)), "payload_id bigint, payload string")
    got = {r.payload_id: r.error for r in parse_payload_elements(rows).collect()}
    assert got == {0: "bad_payload", 1: "bad_payload", 2: "bad_user_id", 3: None, 4: "bad_user_id", 5: "bad_payload"}
