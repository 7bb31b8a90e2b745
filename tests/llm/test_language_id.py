import numpy as np
import pytest

from reelrank.llm.language_id import (LanguageModel, default_vocabulary, fit_language_model, identify_language)


def _all_cuts(word, probability):
    """Summed probability over every segmentation, by recursion."""
    if not word:
        return 1.0
    return sum(probability.get(word[:n], 0) * _all_cuts(word[n:], probability) for n in range(1, len(word) + 1))


def test_word_probability_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba", b"aba"]
    model = LanguageModel(["x"], pieces)
    probability = dict.fromkeys(pieces, 1 / len(pieces))
    for word in (b"a", b"ab", b"aba", b"babab"):
        assert np.isclose(np.exp(model.word_scores([word])[0, 0]), _all_cuts(b" " + word, probability))


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents.where("doc_id % 5 != 0"), default_vocabulary())


def test_held_out_accuracy(documents, model):
    held = identify_language(documents.where("doc_id % 5 = 0"), model).select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_odd_rows(odd_documents, model):
    rows = identify_language(odd_documents, model).collect()
    assert {r.doc_id: r.lang_pred for r in rows if r.doc_id < 5} == dict.fromkeys(range(1, 5), "und")
    assert len(rows) == odd_documents.count()
    assert identify_language(odd_documents.where("false"), model).count() == 0


def test_nothing_learned(odd_documents):
    nothing = fit_language_model(odd_documents.selectExpr("text", "cast(null as string) lang"), default_vocabulary())
    assert {r.lang_pred for r in identify_language(odd_documents, nothing).collect()} == {"und"}
