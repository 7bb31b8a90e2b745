import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.extensions import Extensions
from reelrank.llm.queries import repeat_digests
from reelrank.llm.repeats import collapse_repeats, find_runs


def plain_runs(words):
    """Every maximal stretch by definition, for its smallest period only."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(
    st.lists(st.integers(0, 2), max_size=60),
    st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(1, 8)).map(lambda r: r[0] * r[1])), max_size=5))
def test_runs_match_their_definition(texts):
    codes = np.array([w for t in texts for w in t], np.int32)
    runs = find_runs(codes, np.cumsum([0, *map(len, texts)]))
    assert runs.tolist() == [[i, *run] for i, text in enumerate(texts) for run in plain_runs(text)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 1), min_size=2, max_size=300), st.integers(1, 5), st.data())
def test_common_extensions(entries, copies, data):
    sequence = np.array(entries * copies + [9])
    left = data.draw(st.integers(0, len(sequence) - 2))
    right = data.draw(st.integers(left + 1, len(sequence) - 1))
    equal = next(i for i in range(len(sequence)) if sequence[left + i] != sequence[right + i])
    assert Extensions(sequence).common(np.array([left]), np.array([right])).tolist() == [equal]


def test_documents_lose_their_repeats(spark):
    rows = [(1, None, 7), (2, "", 7), (3, " \n ", 7), (4, "a b " * 5, 7), (4, "a b " * 5, 7), (5, " x  y\tz\v", None),
            (6, "word " * 30_000 + "end", 7), (None, "go go go go go go on", 7), (7, "ä ö " * 3 + "ä ö", 7)]
    got = collapse_repeats(spark.createDataFrame(rows, "doc_id long, text string, runs int"))
    assert got.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    found = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()}
    assert got.count() == len(rows)
    assert found == {1: (0, [], ""), 2: (0, [], ""), 3: (0, [], ""), 4: (10, [(0, 10, 2)], "a b"), 5: (3, [], "x y z"),
                     6: (30_001, [(0, 30_000, 1)], "word end"), None: (7, [(0, 6, 1)], "go on"), 7: (8, [(0, 8, 2)], "ä ö")}
    assert collapse_repeats(got.select("text").limit(0)).count() == 0


def test_digests_of_documents(spark, documents):
    docs = documents.selectExpr("doc_id", "if(doc_id % 3 = 0, concat(text, ' ', repeat(concat(text, ' '), 4)), text) text")
    got = {r.doc_id: r for r in repeat_digests(docs).collect()}
    texts = docs.collect()
    assert len(got) == len(texts)
    for doc in texts:
        words = (doc.text or "").encode().split()
        if len(words) > 3000:
            continue
        runs, row = plain_runs(words), got[doc.doc_id]
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(b" ".join(plain_collapse(words, runs))).hexdigest()
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (best[1] * 1000 // best[2] if runs else None)
