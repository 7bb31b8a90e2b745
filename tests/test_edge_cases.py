"""Hand-built inputs covering the odd cases of each operator."""

import datetime as dt

from pyspark.sql import functions as F

from reelrank.operators import catalog, users, validate
from reelrank.operators.ingest import RatingsStore, collect_new_ratings
from reelrank.operators.split import train_test_split
from reelrank.session import new_workspace
from reelrank.sources import csv as csv_source
from reelrank.sources.forms import parse_form_triples
from reelrank.sources.payloads import parse_payload_elements
from reelrank.sources.uploads import parse_upload_lines


def test_quoted_title_round_trip(spark, tmp_path):
    text = ('movieId,title,genres\n'
            '2,"The ""Big"" One, Again (2001)",C\n'
            '3,"",\n'
            '4," padded ","a|b|"\n'
            '5,"two\nlines",x\n'
            'x,bad id,y\n')
    (tmp_path / "m.csv").write_text(text)
    rows = {r.title: r for r in csv_source.scan_movies_csv(spark, str(tmp_path)).collect()}
    assert rows['The "Big" One, Again (2001)'].movie_id == 2
    assert rows['The "Big" One, Again (2001)'].genres == "C"
    assert rows[""].genres is None
    assert rows[" padded "].genres == "a|b|"
    assert rows["two\nlines"].movie_id == 5
    assert rows["bad id"].movie_id is None


def test_upload_lines(spark):
    body = "\ufeff7,4\r\n\n x,4\n7\n7,NaN\n7,4,junk\n 8 ; 3\n9, 4.5 \n-1,3\n"
    df = spark.createDataFrame([(1, 42, body), (2, 43, "")], "upload_id bigint, user_id bigint, body string")
    got = {r.line_no: r for r in parse_upload_lines(df).collect()}
    assert got[1].movie_id == 7 and got[1].rating == 4.0 and got[1].error is None and got[1].user_id == 42
    assert 2 not in got
    assert got[3].error == "bad_movie_id"
    assert got[4].error == "missing_field"
    assert got[5].error == "bad_rating" and got[5].movie_id is None
    assert got[6].movie_id == 7 and got[6].rating == 4.0 and got[6].error is None
    assert got[7].error == "missing_field"
    assert got[8].movie_id == 9 and got[8].rating == 4.5
    assert got[9].error == "bad_movie_id"
    assert len(got) == 8


def test_form_triples(spark):
    f = lambda n, v: {"name": n, "value": v}
    fields = [f("title_0", "A"), f("movieId_0", " 12 "), f("rating_0", "4"),
              f("title_1", " 　 "), f("movieId_1", "13"), f("rating_1", "5"),
              f("title_2", None), f("movieId_2", "14"), f("rating_2", "5"),
              f("title_3", "D"), f("movieId_3", "12.0"), f("rating_3", "3"),
              f("title_4", "E"), f("movieId_4", "15"), f("rating_4", "five"),
              f("title_5", "F"), f("movieId_5", "16")]
    schema = "form_id bigint, user_id bigint, fields array<struct<name:string,value:string>>"
    df = spark.createDataFrame([(1, 5, fields), (2, None, [])], schema)
    got = {r.triple_no: r for r in parse_form_triples(df).collect()}
    assert set(got) == {0, 3, 4}
    assert got[0].movie_id == 12 and got[0].rating == 4.0 and got[0].user_id == 5
    assert got[3].error == "bad_movie_id"
    assert got[4].error == "bad_rating" and got[4].movie_id is None


def test_json_payloads(spark):
    rows = [
        (1, '{"ratings": [{"userId": 1, "movieId": 2, "rating": 4.5}, {"rating": "3", "movieId": "5", "userId": "6", "x": 1}]}'),
        (1, '{"ratings": [{"userId": 1, "movieId": 2, "rating": 4.5}, {"rating": "3", "movieId": "5", "userId": "6", "x": 1}]}'),
        (2, '{"ratings": [{"movieId": 2, "rating": 1}, {"userId": 1, "movieId": 2.5, "rating": 1}, {"userId": 1, "movieId": 2, "rating": null}, 7]}'),
        (3, '{"ratings": [{"userId": 1'),
        (4, '[{"userId": 1, "movieId": 2, "rating": 3}]'),
        (5, '{"rating": []}'),
        (6, '{"ratings": []}'),
        (7, '{"ratings": "[]"}'),
    ]
    df = spark.createDataFrame(rows, "payload_id bigint, payload string")
    got = sorted((r.payload_id, r.element_no if r.element_no is not None else -1, r.user_id, r.movie_id, r.rating, r.error)
                 for r in parse_payload_elements(df).collect())
    assert got == [
        (1, 0, 1, 2, 4.5, None), (1, 1, 6, 5, 3.0, None),
        (2, 0, None, None, None, "bad_user_id"), (2, 1, None, None, None, "bad_movie_id"),
        (2, 2, None, None, None, "bad_rating"), (2, 3, None, None, None, "bad_user_id"),
        (3, -1, None, None, None, "bad_payload"), (4, -1, None, None, None, "bad_payload"),
        (5, -1, None, None, None, "bad_payload"), (7, -1, None, None, None, "bad_payload"),
    ]


def test_validate_reasons(spark):
    rows = [(1, 2, 3.0), (None, 2, 3.0), (1, 2, None), (-1, 2, 3.0), (1, 2**31, 3.0), (1, 2, float("nan")),
            (1, 2, float("inf")), (1, 2, 10.0), (1, 2, 0.0)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    reasons = [r.reason for r in validate.validate_ratings(df).collect()]
    assert reasons == [None, "missing", "missing", "id_range", "id_range", "not_finite", "not_finite", None, None]


def test_user_known_is_not_membership(spark):
    ratings = spark.createDataFrame([(1, 1, 1.0), (5, 1, 1.0)], "user_id bigint, movie_id bigint, rating double")
    reqs = spark.createDataFrame([(1, 3), (2, 6), (3, None)], "form_id bigint, user_id bigint")
    got = {r.form_id: r.is_known for r in users.user_known(reqs, users.max_user_id(ratings)).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_allocation_example(spark):
    t0 = dt.datetime(2026, 7, 1)
    reqs = spark.createDataFrame([(i, u, t0 + dt.timedelta(minutes=i)) for i, u in
                                  enumerate([None, 3, 10, None, 7])], "form_id bigint, user_id bigint, submitted_at timestamp")
    start = spark.createDataFrame([(5,)], "max_user_id bigint")
    new_workspace(spark, "test")
    assigned, final = users.allocate_user_ids(spark, reqs, start, ["submitted_at", "form_id"], "form_id", blocks=3)
    got = sorted((r.form_id, r.user_id, r.is_new) for r in assigned.collect())
    assert got == [(0, 6, True), (1, 3, False), (2, 10, True), (3, 11, True), (4, 7, False)]
    assert final.first()[0] == 11


def test_empty_ratings_max_is_zero(spark):
    empty = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double")
    assert users.max_user_id(empty).first()[0] == 0


def test_popularity_ties_and_orphans(spark):
    movies = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", None), (4, "unrated", None)],
                                   "movie_id bigint, title string, genres string")
    ratings = spark.createDataFrame([(1, 3, 1.0), (2, 2, 1.0), (3, 2, None), (4, 3, float("nan")), (5, 99, 1.0),
                                     (6, None, 1.0), (7, 1, 1.0)], "user_id bigint, movie_id bigint, rating double")
    top = [(r.rank, r.movie_id, r.n_ratings) for r in catalog.most_rated_movies(movies, ratings, n=2).collect()]
    assert top == [(1, 2, 2), (2, 3, 2)]
    counts = {r.movie_id: r.n_ratings for r in catalog.movie_rating_counts(movies, ratings).collect()}
    assert counts == {1: 1, 2: 2, 3: 2}


def test_append_is_exactly_once(spark, tmp_path):
    base = spark.createDataFrame([(1, 1, 4.0), (1, 1, 4.0)], "user_id bigint, movie_id bigint, rating double")
    base.write.parquet(str(tmp_path / "base"))
    store = RatingsStore(spark, spark.read.parquet(str(tmp_path / "base")), str(tmp_path / "appended"))
    form_rows = spark.createDataFrame([(10, 0, 900, 3, 5.0, None), (10, 1, 900, 3, 2.0, None), (11, 0, 901, 4, 1.0, "bad_rating")],
                                      "form_id bigint, triple_no int, user_id bigint, movie_id bigint, rating double, error string")
    batch = collect_new_ratings(form_rows=form_rows)
    assert store.append(batch) == 2
    assert store.append(batch) == 0
    table = store.table()
    assert table.count() == 4
    assert table.where("user_id = 900 AND movie_id = 3").count() == 2
    assert table.where("user_id = 3").count() == 0


def test_split_is_stable_under_append_and_repartition(spark):
    rows = [(u, m, 1.0) for u in range(40) for m in range(30)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    a = {(r.user_id, r.movie_id): r.is_train for r in train_test_split(df).collect()}
    more = df.unionByName(df.limit(100)).repartition(7)
    b = {(r.user_id, r.movie_id): r.is_train for r in train_test_split(more).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.7 < share < 0.9


def test_sample_catalog_depends_on_id_only(spark):
    movies = spark.range(0, 5000).select(F.col("id").alias("movie_id"), F.lit("t").alias("title"),
                                         F.lit("g").alias("genres"))
    a = {r.movie_id for r in catalog.sample_catalog(movies).collect()}
    b = {r.movie_id for r in catalog.sample_catalog(movies.repartition(5).where("movie_id < 2500")).collect()}
    assert b == {m for m in a if m < 2500}
    assert 10 < len(a) < 100


def test_training_without_rows_fails_clearly(spark):
    import pytest
    from reelrank.operators.als import fit_als
    empty = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double")
    with pytest.raises(ValueError, match="no training rows"):
        fit_als(spark, empty)


def test_upload_files_from_a_folder(spark, tmp_path):
    from reelrank.sources.sinks import apply_on_error
    from reelrank.sources.uploads import read_upload_files
    (tmp_path / "user_id=5").mkdir()
    (tmp_path / "user_id=7").mkdir()
    (tmp_path / "user_id=5" / "mine.csv").write_text("10,4\n11,x\n")
    (tmp_path / "user_id=7" / "ratings.csv").write_text("12,3.5\r\n\n13,2\n")
    rows = parse_upload_lines(read_upload_files(spark, str(tmp_path)))
    got = sorted(((r.user_id, r.movie_id, r.rating, r.error) for r in rows.collect()),
                 key=lambda t: (t[0], t[1] if t[1] is not None else -1))
    assert got == [(5, None, None, "bad_rating"), (5, 10, 4.0, None), (7, 12, 3.5, None), (7, 13, 2.0, None)]
    kept = sorted((r.user_id, r.movie_id) for r in apply_on_error(rows, "drop").collect())
    assert kept == [(5, 10), (7, 12), (7, 13)]
    import pytest
    with pytest.raises(ValueError, match="unusable input row"):
        apply_on_error(rows, "raise")
    single = parse_upload_lines(read_upload_files(spark, str(tmp_path / "user_id=7"), user_id=99))
    assert {r.user_id for r in single.collect()} == {99}


def test_repeated_keys_do_not_spoil_a_payload(spark):
    """Made-up payloads: a key repeated beside the ratings, in a rating, and strings that only look like ratings."""
    from reelrank.sources.payloads import parse_payload_elements
    good = '{"userId": 1, "movieId": 2, "rating": 3.5'
    payloads = [(1, '{"ratings": [%s}], "note": 1, "note": 2}' % good), (2, '{"ratings": [%s, "x": 1, "x": 2}]}' % good),
                (3, '{"ratings": ["{\\"userId\\": 1}", %s}]}' % good), (4, '{"ratings": [%s}]} {}' % good), (5, "{'ratings': []}")]
    got = parse_payload_elements(spark.createDataFrame(payloads, "payload_id long, payload string")).collect()
    assert sorted((r.payload_id, r.element_no, r.rating, r.error) for r in got if r.payload_id < 4) == [
        (1, 0, 3.5, None), (2, 0, 3.5, None), (3, 0, None, "bad_user_id"), (3, 1, 3.5, None)]
    assert {(r.payload_id, r.error) for r in got if r.payload_id > 3} == {(4, "bad_payload"), (5, "bad_payload")}
