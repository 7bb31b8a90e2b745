import numpy as np

from reelrank.llm.license_rules import patterns, wordings
from reelrank.llm.license_scan import scan_licenses, scanner


def test_places_labels_and_suppression(spark):
    texts = ["All rights reserved. CC-BY, cc by!", "GNU General Public License, version 3.", "under the MIT License",
             "ccby general public", None, ""]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (7, 3, 0, 5, "cc-by,reserved"), (6, 1, 1, 1, "gpl"), (4, 0, None, None, ""), (3, 0, None, None, ""),
        (0, 0, None, None, ""), (0, 0, None, None, "")]
    assert rows[1].labels == "gpl,gpl-3.0"  # the shorter general detection lies inside the one with a version
    assert rows[2].labels == "mit" and rows[3].score == 0


def test_odd_rows(odd_documents):
    assert scan_licenses(odd_documents).count() == odd_documents.count()


def test_no_table_rows(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_keywords_lose_no_match():
    """Each wording of each rule is a match of it, and the keywords have the rule tried."""
    known = scanner()
    for number, (_, pattern, _) in enumerate(patterns()):
        for wording in wordings(pattern):
            text = wording.replace("~", " ")
            text = text.replace("*", "24" if "[0-9]" in pattern else " , ")
            data = np.frombuffer(text.encode(), np.uint8)
            assert known.rules[number].pattern.search(text), text
            assert number in known.keyword_rules(known.reader.read(data, np.array([0, len(data)])))[0], text


def test_suppression_against_all_pairs():
    """A match goes if one of a rule with higher priority covers it."""
    known = scanner()
    text = ("released under the gnu general public licence version 3.0 or any later version. cc by-sa 4.0, mit license. "
            "new bsd license, all rights reserved; (c) free documentation license ") * 20
    every = [(m.start(), m.end(), n) for n, rule in enumerate(known.rules) for m in rule.pattern.finditer(text)]
    want = sorted((a, b, known.rules[n].label) for a, b, n in every
                  if not any(k < n and c <= a and b <= d for c, d, k in every))
    got = sorted((a, b, rule.label) for a, b, rule in known.detect(text, set(range(len(known.rules)))))
    assert got == want and len(got) >= 100
