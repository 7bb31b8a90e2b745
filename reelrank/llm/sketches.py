"""Document fingerprints that tell how much of one text lies in another, whatever their lengths.

A sketch keeps every hash of a text's word shingles that lies below a fixed share of all
hashes.  What is kept depends on the shingle alone, so sketches of equal share can be
compared and merged: the sketch of two texts together is the union of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.words import PUNCTUATION, WordReader, text_blocks

SHINGLE = 5
#: The share of all possible hashes that sketches keep.
SHARE = 1 / 8


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on every bit of the given ones (the finaliser of SplitMix64)."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and the place of each text's first one.

    A text with fewer words has one shingle of them all, one without words has none.
    """
    n = np.diff(first)
    count = np.maximum(n - size + 1, np.minimum(n, 1))
    begin = np.append(0, np.cumsum(count))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], count)
    width = np.repeat(np.minimum(n, size), count)
    hashes = width.astype(np.uint64)
    for step in range(size):
        on = slice(None) if step == 0 else np.flatnonzero(width > step)
        hashes[on] = _mixed(hashes[on] + words[at[on] + step])
    return hashes, begin


def sketch(words: np.ndarray, first: np.ndarray, size: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of all texts, in order and each once, and the place of each text's first one."""
    hashes, begin = shingle_hashes(words, first, size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(begin))
    kept = hashes <= np.uint64(int(share * 2 ** 64) - 1)
    some = np.flatnonzero(np.diff(begin))
    if len(some):  # the smallest always stays
        kept |= hashes == np.minimum.reduceat(hashes, begin[some])[np.searchsorted(some, text)]
    text, hashes = text[kept], hashes[kept]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[:len(text)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(first)))


def sketch_texts(docs: DataFrame, texts: dict[str, str], keep: list[str], size: int = SHINGLE,
                 share: float = SHARE) -> DataFrame:
    """The columns ``keep``, and for each column of ``texts`` its sketches under the name given there.

    A sketch is a sorted array of longs.  Words are runs of letters and digits, A-Z in lower
    case, so equal texts have equal sketches, also if case and punctuation differ.  The
    smallest hash of a text is always kept; only texts without words, null ones among them,
    have an empty sketch.
    """
    rows = docs.select(*keep, *(F.col(text).alias(name) for text, name in texts.items()))

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(PUNCTUATION)
        for batch in batches:
            columns = batch.columns
            for place in range(len(keep), len(columns)):
                hashes, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
                for _, data, offsets in text_blocks(columns[place]):
                    found, first = sketch(*reader.hashes(data, offsets), size, share)
                    hashes.append(found)
                    counts.append(np.diff(first))
                edges = np.cumsum(np.concatenate(counts)).astype(np.int32)
                columns[place] = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(hashes).view(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    schema = rows.select(*keep).schema
    for name in texts.values():
        schema = schema.add(name, T.ArrayType(T.LongType()))
    return rows.mapInArrow(sketches, schema)


def likeness(a: str, b: str) -> Column:
    """The share of the smaller text's shingles that the other has, from their sketches.

    Two texts without words are alike (1); a text without words is unlike any other (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def merged(a: str, b: str) -> Column:
    """The sketch of two texts together."""
    return F.array_sort(F.array_union(a, b))
