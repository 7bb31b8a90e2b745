"""Rerunning ingestion or retraining with nothing new changes nothing."""

from pyspark.sql import functions as F

from reelrank.operators.ingest import RatingsStore, collect_new_ratings
from reelrank.operators.users import max_user_id
from reelrank.operators.validate import valid_ratings
from reelrank.plans import modeling
from reelrank.plans.recommender import retrain_with
from reelrank.plans.resumable import ingest_forms_run
from reelrank.session import new_workspace
from reelrank.sources import tables


def test_resumed_ingest_adds_nothing_twice(spark, small_dir):
    out = new_workspace(spark, "test-resume")
    ratings = tables.ratings(spark, small_dir)
    forms = tables.rating_forms(spark, small_dir)
    store = RatingsStore(spark, valid_ratings(ratings), f"{out}/appended")
    start = max_user_id(ratings)
    cutoff = F.timestamp_seconds(F.lit(int(modeling.RESUME_CUTOFF.timestamp())))
    first = ingest_forms_run(spark, forms.where(F.col("submitted_at") < cutoff), start, f"{out}/state", store)
    second = ingest_forms_run(spark, forms, start, f"{out}/state", store)
    appended = store.appended().count()
    assert first + second == forms.count()
    assert ingest_forms_run(spark, forms, start, f"{out}/state", store) == 0
    assert store.appended().count() == appended
    assert spark.read.parquet(f"{out}/state/assigned").count() == forms.count()


def test_retrain_without_new_rows_keeps_the_model(spark, small_dir):
    rec = modeling.recommender(spark, small_dir)
    empty = collect_new_ratings(form_rows=spark.createDataFrame(
        [], "form_id bigint, triple_no int, user_id bigint, movie_id bigint, rating double, error string"))
    retrained = retrain_with(spark, rec, empty, new_workspace(spark, "test-retrain"))
    assert retrained.n_added == 0
    before = {r.user_id: list(r.features) for r in rec.model().users.collect()}
    after = {r.user_id: list(r.features) for r in retrained.model.users.collect()}
    assert before == after
