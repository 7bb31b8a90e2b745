"""A recommender saved by one process answers alike in another, which has only its folder."""

import json
import os
import subprocess
import sys

from reelrank.operators.scoring import predict_or_default
from reelrank.plans import modeling
from reelrank.sources import tables

#: Run by the second process: restore, answer the requests, and report the highest user id.
RESTORE = """
import json, sys
from reelrank.operators.scoring import predict_or_default
from reelrank.plans.recommender import Recommender
from reelrank.session import local_session
from reelrank.sources import tables
path, data_dir = sys.argv[1:]
spark = local_session(2, shuffle_partitions=4)
rec = Recommender.restore(spark, path, tables.movies(spark, data_dir))
requests = tables.prediction_requests(spark, data_dir).select("request_id", "user_id", "movie_id")
answers = {r.request_id: r.prediction for r in predict_or_default(rec.model(), requests).collect()}
print(json.dumps([rec.max_user_id().first()[0], rec.split().count(), answers]))
"""


def test_restored_in_a_new_process(spark, small_dir):
    rec = modeling.recommender(spark, small_dir)
    requests = tables.prediction_requests(spark, small_dir).select("request_id", "user_id", "movie_id")
    before = {str(r.request_id): r.prediction for r in predict_or_default(rec.model(), requests).collect()}
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", RESTORE, rec.path, small_dir], capture_output=True, text=True, check=True,
                          timeout=180, env={**os.environ, "PYTHONPATH": root})
    assert json.loads(done.stdout.splitlines()[-1]) == [rec.max_user_id().first()[0], rec.split().count(), before]
