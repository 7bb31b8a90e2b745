import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import words
from reelrank.llm.queries import version_likeness
from reelrank.llm.sketches import SHARE, likeness, merged, sketch_texts
from reelrank.llm.words import PUNCTUATION, WordReader


def _texts(n, rng):
    return " ".join(f"w{i}" for i in rng.integers(0, 10 ** 9, n))


@pytest.fixture(scope="module")
def pair(spark):
    """A long text, and a short one of which half lies in it."""
    rng = np.random.default_rng(5)
    long = _texts(20_000, rng)
    short = " ".join(long.split()[3_000:5_000]) + " " + _texts(2_000, rng)
    return sketch_texts(spark.createDataFrame([(1, long, short)], "doc_id long, a string, b string"), {"a": "x", "b": "y"}, ["doc_id"])


def test_containment_of_unequal_texts(pair):
    row = pair.select(likeness("x", "y").alias("near"), F.size("x").alias("n"), likeness("x", "x").alias("self")).first()
    assert abs(row.near - 0.5) < 0.08 and row.self == 1
    assert abs(row.n / 20_000 - SHARE) < 0.01


def test_merged_sketch_is_that_of_both_texts(spark):
    docs = spark.createDataFrame([("a b c d e f g h", "i j k l m n o p")], "a string, b string")
    both = sketch_texts(docs.select("a", "b", F.concat_ws(" ", "a", "b").alias("c")), {"a": "a", "b": "b", "c": "c"}, [], share=1.0)
    row = both.select(F.array_except(merged("a", "b"), "c").alias("only"), F.size("c").alias("n")).first()
    assert row.only == [] and row.n == 12


def test_kept_hashes_match_plain_sets(spark, odd_documents):
    """With all hashes kept, likeness is that of the sets of shingles."""
    got = sketch_texts(odd_documents, {"text": "score"}, ["doc_id"], share=1.0)
    sizes = {r.doc_id: len(r.score) for r in got.collect()}
    assert got.count() == odd_documents.count()
    assert sizes == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1, 6: 1, 7: 1}
    assert sketch_texts(odd_documents.limit(0), {"text": "s"}, ["doc_id"]).count() == 0


def test_equal_texts_have_equal_fingerprints(spark):
    rows = [(1, "One, two!", "one two", ""), (2, None, "", None), (3, "a b c d e f", "a b c d e f", "u v w x y z")]
    got = {r.doc_id: r for r in version_likeness(spark.createDataFrame(rows, "doc_id long, text string, edited string, next string")).collect()}
    assert got[1].fingerprint == got[1].edited_fingerprint != ""
    assert (got[1].near_edited, got[1].near_next, got[2].near_edited, got[2].near_next) == (1, 0, 1, 1)
    assert (got[3].near_edited, got[3].near_next, got[3].n_chars, got[2].n_chars) == (1, 0, 11, 0)


def test_long_texts_are_read_in_slices(monkeypatch):
    text = np.frombuffer(("один two  three, " * 200 + "x" * 500 + " end").encode(), np.uint8)
    reader, edges = WordReader(PUNCTUATION), np.array([0, len(text)])
    whole = reader.read(text, edges).hashes
    monkeypatch.setattr(words, "BLOCK_BYTES", 64)
    found, first = reader.hashes(text, edges)
    assert found.tolist() == whole.tolist() and first.tolist() == [0, len(whole)]
