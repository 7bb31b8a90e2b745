import numpy as np

from reelrank.llm import simhash
from reelrank.llm.simhash import link_fingerprints, near_duplicates
from reelrank.llm.components import connected_components


def _groups(prints, distance):
    """The smallest fingerprint reachable from each one, by comparing all pairs."""
    prints = np.unique(prints)
    root = prints.copy()
    close = np.bitwise_count(prints[:, None] ^ prints) <= distance
    while True:
        least = np.array([root[row].min() for row in close])
        if (least == root).all():
            return dict(zip(prints.tolist(), root.tolist(), strict=True))
        root = least


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 200)
    monkeypatch.setattr(simhash, "LEAF", 16)
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 62, 150, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 5), replace=False)) for _ in range(900)], np.uint64)
    prints = np.unique(np.concatenate([centres, rng.choice(centres, 900) ^ flips]))
    table = spark.createDataFrame([(int(p),) for p in prints], "fingerprint bigint")
    found = {r.node: r.root for r in connected_components(link_fingerprints(table, 4)).collect()}
    want = _groups(prints, 4)
    assert {p: found.get(p, p) for p in want} == want


def test_fingerprint_is_the_majority_of_spark_hashes(spark):
    text = "The  quick\tbrown fox jumps over"
    shingles = ["the quick brown fox", "quick brown fox jumps", "brown fox jumps over"]
    hashes = [r[0] & (2**64 - 1) for r in spark.createDataFrame([(s,) for s in shingles], "s string").selectExpr("xxhash64(s)").collect()]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 3)
    assert simhash.simhash(text.encode(), 4) == want


def test_odd_rows(odd_documents):
    rows = {r.doc_id: r for r in near_duplicates(odd_documents).collect()}
    assert rows[1].component_id == rows[2].component_id == rows[3].component_id == 1
    assert rows[1].fingerprint == 0 and rows[5].component_id == 5
    assert near_duplicates(odd_documents.where("false")).count() == 0
