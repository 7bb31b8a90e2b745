"""Licence notices in documents: phrase counts, and detections by ordered signature rules."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.license_rules import PHRASES, Rule, build_rules
from reelrank.llm.words import PUNCTUATION, WordReader, Words, text_blocks

_FOUND = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class Scanner:
    """The rules by keyword, and the phrases as word hashes."""

    def __init__(self):
        self.reader = WordReader(PUNCTUATION)
        self.rules = build_rules()
        self.phrases = [(label, np.array([self.reader.hash_of(w.encode()) for w in phrase.split()], np.uint64))
                        for phrase, label in PHRASES.items()]
        self.by_keyword: dict[np.uint64, list[int]] = {}
        for number, rule in enumerate(self.rules):
            for word in rule.keywords:
                self.by_keyword.setdefault(self.reader.hash_of(word.encode()), []).append(number)
        self.keywords = np.array(sorted(self.by_keyword), np.uint64)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.keywords >> np.uint64(48)] = True

    def phrase_places(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases in the block, in order, and the number of each one's phrase."""
        places, kinds = [], []
        for kind, (_, phrase) in enumerate(self.phrases):
            at = np.flatnonzero(words.hashes[:max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0])
            for step, word in enumerate(phrase[1:], 1):
                at = at[words.hashes[at + step] == word]
            at = at[np.searchsorted(words.first, at, "right") == np.searchsorted(words.first, at + len(phrase) - 1, "right")]
            places.append(at)
            kinds.append(np.full(len(at), kind))
        places, kinds = np.concatenate(places), np.concatenate(kinds)
        order = np.argsort(places, kind="stable")
        return places[order], kinds[order]

    def keyword_rules(self, words: Words) -> dict[int, set[int]]:
        """For each text of the block with any keyword, the rules to try."""
        at = np.flatnonzero(self.maybe[words.hashes >> np.uint64(48)])
        at = at[np.isin(words.hashes[at], self.keywords)]
        found: dict[int, set[int]] = {}
        for text, word in set(zip((np.searchsorted(words.first, at, "right") - 1).tolist(), words.hashes[at], strict=True)):
            found.setdefault(text, set()).update(self.by_keyword[word])
        return found

    def detect(self, text: str, numbers: set[int]) -> list[tuple[int, int, Rule]]:
        """Matches of the rules, without those that lie inside one of higher priority."""
        kept: list[tuple[int, int, Rule]] = []
        starts, reach = np.empty(0, int), np.empty(0, int)
        for number in sorted(numbers):
            spans = [match.span() for match in self.rules[number].pattern.finditer(text)]
            if not spans:
                continue
            # A match lies inside another if, of those that start no later, one reaches as far.
            before = np.searchsorted(starts, [start for start, _ in spans], "right")
            furthest = np.concatenate([[-1], reach])[before]
            new = [(start, end, self.rules[number]) for (start, end), far in zip(spans, furthest, strict=True) if end > far]
            if new:
                kept = sorted(kept + new, key=lambda x: x[:2])
                starts = np.array([start for start, *_ in kept])
                reach = np.maximum.accumulate([end for _, end, _ in kept])
        return kept


@cache
def scanner() -> Scanner:
    """One scanner for each Python worker, as compiling the rules takes a while."""
    return Scanner()


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its licence phrases and detections.

    Words are runs of letters, digits and other characters outside ASCII; A-Z count as a-z.
    ``n_base`` counts the places of the fixed phrases, ``first_word`` and ``last_word`` are
    the smallest and largest word numbers at which one starts (null if there is none), and
    ``base_labels`` names them.  ``labels`` also has the labels of ``detections``, the places in
    characters where rules match.  ``score`` is the weight of the surest finding, 0 without
    any.  A null text has no words.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = scanner()
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                words, n = known.reader.read(data, offsets), len(offsets) - 1
                places, kinds = known.phrase_places(words)
                bounds = np.searchsorted(places, words.first)
                many = np.diff(bounds)
                first, last = np.full(n, -1), np.full(n, -1)
                some = np.flatnonzero(many)
                first[some] = places[bounds[some]] - words.first[some]
                last[some] = places[bounds[some + 1] - 1] - words.first[some]
                base, labels, score, found = [""] * n, [""] * n, many.astype(bool).astype(float), [[]] * n
                rules = known.keyword_rules(words)
                for i in {*some.tolist(), *rules}:
                    own = {known.phrases[k][0] for k in kinds[bounds[i]:bounds[i + 1]]}
                    lowered = data[offsets[i]:offsets[i + 1]].tobytes().lower().decode("utf-8", "replace")
                    hits = known.detect(lowered, rules.get(i, set()))
                    base[i] = ",".join(sorted(own))
                    labels[i] = ",".join(sorted(own | {rule.label for *_, rule in hits}))
                    score[i] = max([score[i], *(rule.weight for *_, rule in hits)])
                    found[i] = [{"label": rule.label, "start": a, "end": b} for a, b, rule in hits]
                none = many == 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(np.diff(words.first)), pa.array(many),
                     pa.array(first, mask=none), pa.array(last, mask=none), pa.array(base), pa.array(labels),
                     pa.array(score), pa.array(found, _FOUND)],
                    names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score",
                           "detections"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
                                 "base_labels string, labels string, score double, "
                                 "detections array<struct<label: string, start: int, end: int>>")
