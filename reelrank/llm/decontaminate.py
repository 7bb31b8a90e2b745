"""Documents that contain benchmark items, found by greedy string tiling.

Shared runs of ``MATCH`` words are the seeds: their rolling (Karp-Rabin) hashes are looked
up among those of the benchmark.  For a document and an item with enough seeds the longest
common run of unmarked words is marked, again and again, until none of ``MATCH`` words is
left.  The share of the item's words that is marked tells how much of it the document
holds, in whatever order its parts stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.words import PUNCTUATION, WordReader, text_blocks

MATCH = 5
COVERAGE = 0.8
#: Benchmark items looked for in one pass over the documents, which bounds what is broadcast.
ITEMS_PER_PASS = 20_000

_ROLL = np.uint64(0xD6E8FEB86659FD93)
_RESULT = ("item_id {item}, doc_id {doc}, coverage double, "
           "tiles array<struct<doc_word: long, item_word: long, words: long>>")


def rolling_hashes(words: np.ndarray, size: int = MATCH) -> np.ndarray:
    """A hash for each run of ``size`` word hashes."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        out = out * _ROLL + words[i:i + len(out)]
    return out ^ (out >> np.uint64(29))


class Benchmark:
    """Items by the hashes of their runs of words.  Items of fewer than ``MATCH`` words have none."""

    def __init__(self, ids: list, texts: pa.Array):
        self.ids = ids
        self.reader = WordReader(PUNCTUATION)
        self.lengths = np.zeros(len(ids), np.int64)
        runs, items, places = [], [], []
        for row, data, offsets in text_blocks(pc.utf8_lower(texts)):
            words = self.reader.read(data, offsets)
            self.lengths[row:row + len(offsets) - 1] = np.diff(words.first)
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                runs.append(rolling_hashes(words.hashes[a:b]))
                items.append(np.full(len(runs[-1]), row + i))
                places.append(np.arange(len(runs[-1])))
        runs = np.concatenate([np.empty(0, np.uint64), *runs])
        order = np.argsort(runs, kind="stable")
        self.runs = runs[order]
        self.items, self.places = (np.concatenate([np.empty(0, np.int64), *x])[order] for x in (items, places))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.runs >> np.uint64(42)] = True

    def seeds(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every run that an item shares: its place in ``runs``, the item, its place there."""
        at = np.flatnonzero(self.maybe[runs >> np.uint64(42)])
        low, high = np.searchsorted(self.runs, runs[at]), np.searchsorted(self.runs, runs[at], "right")
        many = high - low
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.repeat(at, many), self.items[entry], self.places[entry]


def tile(doc: np.ndarray, item: np.ndarray, size: int = MATCH) -> list[tuple[int, int, int]]:
    """Greedy tiles (document word, item word, words) from seeds of ``size`` common words.

    Longest first; of equal ones the first in the document.  No word is in two tiles.
    """
    order = np.lexsort((doc, doc - item))
    doc, item = doc[order], item[order]
    breaks = np.flatnonzero((np.diff(doc) != 1) | (np.diff(doc - item) != 0)) + 1
    runs = [(int(doc[a]), int(item[a]), int(b - a + size - 1))
            for a, b in zip([0, *breaks], [*breaks, len(doc)], strict=True)]
    tiles, in_doc, in_item = [], set(), set()
    by_length: dict[int, list] = {}
    for d, i, n in runs:
        by_length.setdefault(n, []).append((d, i))
    while by_length:
        n = max(by_length)
        for d, i in sorted(by_length.pop(n)):
            free = [d + k not in in_doc and i + k not in in_item for k in range(n)]
            if all(free):
                tiles.append((d, i, n))
                in_doc.update(range(d, d + n))
                in_item.update(range(i, i + n))
                continue
            edges = np.flatnonzero(np.diff(np.array([False, *free, False], np.int8)))
            for a, b in edges.reshape(-1, 2).tolist():
                if b - a >= size:
                    by_length.setdefault(b - a, []).append((d + a, i + a))
    return tiles


def _found(benchmark: Benchmark, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, list]]:
    for row, data, offsets in text_blocks(pc.utf8_lower(texts)):
        words = benchmark.reader.read(data, offsets)
        at, item, place = benchmark.seeds(rolling_hashes(words.hashes))
        doc = np.searchsorted(words.first, at, "right") - 1
        whole = at + MATCH <= words.first[doc + 1]
        at, item, place, doc = at[whole], item[whole], place[whole], doc[whole]
        order = np.lexsort((item, doc))
        cuts = np.flatnonzero(np.diff(doc[order], prepend=-1, append=-1) | np.diff(item[order], prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            pair = order[a:b]
            length = benchmark.lengths[item[pair[0]]]
            reach = len(np.unique(place[pair][:, None] + np.arange(MATCH)))
            if reach >= coverage * length:
                tiles = tile(at[pair] - words.first[doc[pair[0]]], place[pair])
                share = sum(n for *_, n in tiles) / length
                if share >= coverage:
                    yield row + int(doc[pair[0]]), int(item[pair[0]]), share, tiles


def find_contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                       doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item of which it holds at least ``coverage``.

    Words are runs of letters and digits in any case.  ``tiles`` says where the common
    parts stand.  Null and empty texts match nothing, nor do items of fewer than five
    words.  Repeated items and documents each give their own rows.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).where("text is not null")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    passes = items.count() // ITEMS_PER_PASS + 1
    fields = _RESULT.format(item=items.schema["item_id"].dataType.simpleString(),
                            doc=rows.schema["doc_id"].dataType.simpleString())
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).toArrow()
        matches = _search(rows, Benchmark(part["item_id"].to_pylist(), part["text"].combine_chunks()), coverage, fields, part["item_id"].type)
        found = matches if found is None else found.union(matches)
    return found.select("doc_id", "item_id", "coverage", "tiles")


def _search(rows: DataFrame, benchmark: Benchmark, coverage: float, fields: str, item_type: pa.DataType) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(benchmark)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, found = shared.value, list(_found(shared.value, batch.column(1), coverage))
            tiles = [[{"doc_word": d, "item_word": i, "words": n} for d, i, n in x[3]] for x in found]
            kind = pa.list_(pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([known.ids[x[1]] for x in found], item_type),
                 batch.column(0).take(pa.array([x[0] for x in found], pa.int64())),
                 pa.array([x[2] for x in found], pa.float64()), pa.array(tiles, kind)],
                names=["item_id", "doc_id", "coverage", "tiles"])

    return rows.mapInArrow(search, fields)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item; one without ``doc_id`` is kept."""
    return docs.join(find_contamination(docs, benchmark, coverage).select("doc_id").distinct(), "doc_id", "left_anti")
