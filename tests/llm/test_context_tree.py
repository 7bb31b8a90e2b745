import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import context_tree
from reelrank.llm.context_tree import byte_strings, score_documents, string_parts, weigh_strings


def plain_scores(training, texts, depth):
    """Context-tree weighting by the book: one byte at a time, with exact products for the estimates."""
    def steps(text):
        data = text.encode().lower()
        for i, byte in enumerate(data):
            context = (bytes(depth) + data)[i:i + depth]
            for bit in range(8):
                yield context, (1 << bit) | byte >> (8 - bit), byte >> (7 - bit) & 1

    counts, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text in training:
        for context, prefix, one in steps(text):
            for d in range(depth + 1):
                counts[context[depth - d:], prefix][one] += 1
                if d:
                    children[context[depth - d + 1:], prefix].add((context[depth - d:], prefix))

    def kt(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @cache
    def weighted(node):
        own = kt(*counts[node])
        if len(node[0]) == depth:
            return own
        deeper = sum(weighted(child) for child in children[node])
        return max(own, deeper) + math.log1p(math.exp(-abs(own - deeper))) - math.log(2)

    def chance(context, prefix, d=0):
        """Of a 1, by the contexts of ``d`` and more bytes."""
        node = (context[depth - d:], prefix)
        zeros, ones = counts.get(node, (0, 0))
        own = (ones + 0.5) / (zeros + ones + 1)
        if d == depth or node not in counts:
            return own
        stop = math.exp(kt(zeros, ones) - math.log(2) - weighted(node))
        return stop * own + (1 - stop) * chance(context, prefix, d + 1)

    return [sum(math.log10(p if one else 1 - p) for context, prefix, one in steps(text) for p in [chance(context, prefix)])
            for text in texts]


@pytest.mark.parametrize("depth, common", [(1, 1 << 22), (2, 8), (4, 1 << 22), (4, 40), (6, 1)])
def test_scores_equal_plain_weighting(spark, monkeypatch, depth, common):
    """Whether strings are looked up in memory or joined, and also for strings that no training text has."""
    monkeypatch.setattr(context_tree, "COMMON", common)
    texts = ["the cat sat on the mat", "The cat ate the rat", "the the the", "", "ñandú 日本", "a cat sat", "zzz the qat", "xyzzy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in score_documents(docs, F.col("doc_id") < 5, depth=depth).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(plain_scores(texts[:5], texts, depth), abs=1e-7)


def test_bytes_after_a_context_sum_to_one(spark):
    """Every byte after a known and after an unknown context."""
    seen = {97 << 8 | 98: 5, 97 << 8 | 99: 2, 98 << 8 | 97: 1}
    keys = [(context << 8 | byte, seen.get(context << 8 | byte, 0)) for context in (97, 98, 120) for byte in range(256)]
    logs = weigh_strings(spark.createDataFrame(keys, "key bigint, n bigint"), 1)
    sums = logs.groupBy(F.shiftright("key", 8)).agg(F.sum(F.pow(F.lit(10.0), "log"))).collect()
    assert len(sums) == 3 and all(total == pytest.approx(1) for _, total in sums)


def test_a_long_text_in_parts(monkeypatch):
    data = np.frombuffer(b"Some text, long enough for a few parts." * 3, np.uint8)
    whole = byte_strings(data, np.array([0, len(data)]))
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 7)
    parts = [strings for strings, _ in string_parts(data, np.array([0, len(data)]), context_tree.DEPTH)]
    assert len(parts) > 2 and (np.concatenate(parts) == whole).all()


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert score_documents(docs, F.lit(True)).collect() == []


def test_base_score_against_counting(documents, odd_documents):
    docs = documents.select("doc_id", "text").union(odd_documents.selectExpr("doc_id + 100000", "text"))
    rows = docs.collect()
    words = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(w for r in rows if r.doc_id % 3 for w in words(r.text))
    total, distinct = sum(counts.values()), len(counts)
    want = Counter()
    for r in rows:
        want[r.doc_id] = (len(words(r.text)), sum(counts[w] > 0 for w in words(r.text)),
                          sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words(r.text)))
    got = score_documents(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*want[r.doc_id][:2], total)
        assert r.base_score == pytest.approx(want[r.doc_id][2]) and r.score <= 0
