import random

from pyspark.sql import functions as F

from reelrank.functions.hashing import bucket, bucket_py
from reelrank.functions.parsing import parse_id, parse_rating, strip_ws


def test_bucket_matches_exact_integer_arithmetic(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-2**40, 2**40), rng.randint(-2**40, 2**40)) for _ in range(300)]
    pairs += [(0, 0), (2147483646, 2147483646), (2147483647, 1), (-1, -1), (2**62, 5)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = {(r.a, r.b): r.k for r in df.select("a", "b", bucket("a", "b").alias("k")).collect()}
    for a, b in pairs:
        assert got[(a, b)] == bucket_py(a, b)
        assert 0 <= got[(a, b)] < 100


def test_parse_id_and_rating(spark):
    cases = ["7", "+7", "-0", "007", "-3", "2147483647", "2147483648", "99999999999999999999999",
             "7.0", "1e3", "", " 7", "abc", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = dict(df.select("t", parse_id(F.col("t")).alias("v")).collect())
    assert got["7"] == 7 and got["+7"] == 7 and got["-0"] == 0 and got["007"] == 7
    assert got["2147483647"] == 2147483647
    for bad in ("-3", "2147483648", "99999999999999999999999", "7.0", "1e3", "", " 7", "abc"):
        assert got[bad] is None, bad
    ratings = ["4", "4.5", "-1", ".5", "5.", "1e1", "NaN", "inf", "1e999", "4,5", "four", ""]
    df = spark.createDataFrame([(c,) for c in ratings], "t string")
    got = dict(df.select("t", parse_rating(F.col("t")).alias("v")).collect())
    assert got["4"] == 4.0 and got["4.5"] == 4.5 and got["-1"] == -1.0 and got[".5"] == 0.5
    assert got["5."] == 5.0 and got["1e1"] == 10.0
    for bad in ("NaN", "inf", "1e999", "4,5", "four", ""):
        assert got[bad] is None, bad


def test_strip_ws_removes_unicode_space(spark):
    text = "　\t title  \r\n"
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strip_ws(F.col("t"))).first()[0] == text.strip()
