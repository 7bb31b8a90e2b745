"""The distributed id allocation equals running the rule one request at a time."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.operators.users import allocate_user_ids
from reelrank.session import checkpoint_root


def sequential(ids, h):
    out = []
    for uid in ids:
        if uid is None:
            h += 1
            out.append((h, True))
        elif uid > h:
            h = uid
            out.append((uid, True))
        else:
            out.append((uid, False))
    return out, h


@settings(max_examples=12, deadline=None)
@given(ids=st.lists(st.one_of(st.none(), st.integers(0, 60)), min_size=0, max_size=40),
       h0=st.integers(0, 30), blocks=st.integers(1, 6))
def test_matches_sequential_rule(spark, ids, h0, blocks):
    checkpoint_root(spark)
    t0 = dt.datetime(2026, 7, 1)
    # equal timestamps in pairs, so form_id breaks ties
    rows = [(i, uid, t0 + dt.timedelta(seconds=i // 2)) for i, uid in enumerate(ids)]
    reqs = spark.createDataFrame(rows, "form_id bigint, user_id bigint, submitted_at timestamp")
    start = spark.createDataFrame([(h0,)], "max_user_id bigint")
    assigned, final = allocate_user_ids(spark, reqs, start, ["submitted_at", "form_id"], "form_id", blocks=blocks)
    got = sorted((r.form_id, r.user_id, r.is_new) for r in assigned.collect())
    expect, h = sequential(ids, h0)
    assert got == [(i, u, n) for i, (u, n) in enumerate(expect)]
    assert final.first()[0] == h
