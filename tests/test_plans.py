"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from reelrank.plans import jobs, modeling

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_counts_aggregate_before_the_shuffle_and_prune_columns(spark, small_dir, capsys):
    plan = plan_text(jobs.movie_rating_counts(spark, small_dir), capsys)
    assert "partial_count" in plan
    assert "ReadSchema: struct<movie_id:bigint>" in plan


def test_semi_join_keys_are_aggregated_first(spark, small_dir, capsys):
    plan = plan_text(jobs.user_rating_history(spark, small_dir), capsys)
    assert "LeftSemi" in plan
    assert plan.count("HashAggregate") >= 1
    assert "ReadSchema: struct<user_id:bigint>" in plan


@pytest.mark.parametrize("name", ["pick_movie_to_rate", "user_known", "ingest_rejections_summary",
                                  "approx_most_rated_movies", "join_movies_ratings", "lookup_movies"])
def test_no_pairwise_joins(spark, small_dir, capsys, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir), capsys)
    assert not any(j in plan for j in PAIR_JOINS), name


def test_predictions_are_equi_joins(spark, small_dir, capsys):
    plan = plan_text(modeling.predict_requested_pairs(spark, small_dir), capsys)
    assert not any(j in plan for j in PAIR_JOINS)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
