from reelrank import cli


def test_runs_a_job_into_a_table(spark, small_dir, tmp_path):
    out = str(tmp_path / "popular")
    assert cli.main(["most_rated_movies", small_dir, "--out", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["rank", "movie_id", "title", "n_ratings"]
    assert stored.count() > 0
