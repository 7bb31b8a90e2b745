import numpy as np
from pyspark.sql import functions as F

from reelrank.llm.permutation_index import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>"


def test_recall_against_all_distances(spark):
    vectors = np.random.default_rng(4).normal(size=(3000, 24)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found: dict[int, list] = {}
    for r in nearest_vectors(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits, exact = 0, vectors.astype(float)
    for query, near in found.items():
        away = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        hits += len({v for v, _ in near} & set(np.argsort(away)[:10].tolist()))
        assert all(np.isclose(s, away[v]) for v, s in near)
    assert len(found) == 30 and hits >= 0.9 * 300


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest_vectors(table, F.col("vec_id") % 100 == 0).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0)]
    assert nearest_vectors(table.where("false"), F.lit(True)).count() == 0


def test_ties_go_to_smaller_ids(spark):
    """Two thousand copies of a vector, and queries of another length that have neighbours of their own."""
    table = spark.range(2000).selectExpr("id * 2 vec_id", "array(0.5f, 1f) embedding").union(
        spark.range(3).selectExpr("10000 + id * 100", "array(1f, 1f, cast(id as float))")).repartition(3, F.expr("vec_id % 7"))
    got: dict = {}
    for r in nearest_vectors(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got[0] == list(range(2, 22, 2)) and got[100] == list(range(0, 20, 2))
    assert got[10000] == [10100, 10200] and got[10100] == [10000, 10200]
