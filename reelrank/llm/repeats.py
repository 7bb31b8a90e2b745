"""Passages that repeat a few words over and over, and texts without the repeats.

A run is a stretch of words that repeats its first ``period`` words at least ``REPEATS`` times
and cannot be made longer.  It covers every multiple of three periods near it, so for each
period only those words are compared with the ones a period later, and what agrees
is extended to both sides.  Over all periods these are n log n words of a text of n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelrank.llm.extensions import Extensions

#: A run has at least ``REPEATS`` periods and ``SHORTEST`` words.
REPEATS, SHORTEST = 4, 6
#: Texts are taken together up to this many bytes, and compared in portions of so many words.
_BLOCK_BYTES = 1 << 20
_PORTION = 1 << 20


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and the number of the first word of each text."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    before = np.append(0, np.cumsum(real))
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    return words.filter(pa.array(real)), before[np.append(0, ends)]


def _grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield text, word and period for every multiple of three periods, in portions."""
    most = np.where(sizes >= SHORTEST, sizes // REPEATS, 0)
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    points = -((period - sizes[text]) // (period * (REPEATS - 1)))
    until = np.cumsum(points)
    start = 0
    while start < len(text):
        end = max(start + 1, int(np.searchsorted(until, until[start] + _PORTION)))
        count = points[start:end]
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        step = np.repeat(period[start:end], count)
        yield np.repeat(text[start:end], count), number * step * (REPEATS - 1), step
        start = end


def _agreeing(sequence: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Grid points whose word and enough neighbours equal those a period later: text, position, period.

    A run agrees with itself in ``SHORTEST - 1`` places in a row or more.
    """
    for text, word, period in _grid(sizes):
        at = first[text] + word
        on = np.flatnonzero(sequence[at] == sequence[at + period])
        text, at, period = text[on], at[on], period[on]
        row = np.ones(len(at), np.int64)
        for side in (1, -1):
            going = np.arange(len(at))
            for step in range(1, SHORTEST - 1):
                near = at[going] + side * step
                going = going[sequence[near] == sequence[near + period[going]]]
                row[going] += 1
        on = np.flatnonzero(row >= SHORTEST - 1)
        if len(on):
            yield text[on], at[on], period[on]


def _separated(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One sequence with an entry of its own before, between and after the texts, and where each begins."""
    sizes = np.diff(first)
    sequence = np.arange(len(codes) + len(sizes) + 1, dtype=np.int32) + np.int32(len(codes))
    begin = first[:-1] + np.arange(len(sizes)) + 1
    sequence[np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes) + 1] = codes
    return sequence, begin


def find_runs(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of the texts whose words are ``codes``: rows of text, start, length and period.

    They are ordered by text, start and period.
    ``first`` has the place of each text's first word in ``codes``, and the end.
    """
    sizes = np.diff(first)
    sequence, begin = _separated(codes, first)
    repeating = np.unique(np.concatenate([np.empty(0, np.int64), *(np.unique(t) for t, _, _ in _agreeing(sequence, begin, sizes))]))
    if len(repeating) < len(sizes):  # the others need no sorting
        if not len(repeating):
            return np.empty((0, 4), np.int64)
        kept = np.repeat(np.isin(np.arange(len(sizes)), repeating), sizes)
        runs = find_runs(codes[kept], np.append(0, np.cumsum(sizes[repeating])))
        runs[:, 0] = repeating[runs[:, 0]]
        return runs
    ahead, back, last = Extensions(sequence), Extensions(sequence[::-1]), len(sequence) - 1
    found = [np.empty((0, 4), np.int64)]
    for text, at, period in _agreeing(sequence, begin, sizes):
        right = ahead.common(at, at + period)
        left = back.common(last - at - period, last - at) - 1
        length = left + period + right
        runs = np.column_stack([text, at - left - begin[text], length, period])
        found.append(np.unique(runs[length >= np.maximum(SHORTEST, REPEATS * period)], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # The same stretch also repeats every multiple of its period; the smallest comes first.
    runs = runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(words: pa.Array, first: np.ndarray, runs: np.ndarray) -> pa.Array:
    """Each text without the words that a run contains after its first period, joined by blanks."""
    change = np.zeros(len(words) + 1, np.int64)
    start = first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, start + runs[:, 3], 1)
    np.add.at(change, start + runs[:, 2], -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.append(0, np.cumsum(kept))[first]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.filter(pa.array(kept))), " ")


def collapse_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with their repeats, and their texts without them.

    New columns: ``n_words``, ``runs`` (start, length and period of each, by start, then period)
    and ``collapsed``, the text in which every run is cut down to one period.  Words lie between
    ASCII white space.  A null text has no words and is collapsed to an empty one.  Columns that
    already have one of these names are replaced.
    """
    made = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    names = ["n_words", "runs", "collapsed"]
    docs = docs.select(*(c for c in docs.columns if c not in names))
    place = docs.columns.index(text)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False)
            block = np.cumsum(size.astype(np.int64)) // _BLOCK_BYTES
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges, edges[1:]):
                if end > start:
                    yield batch.slice(start, end - start)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, first = split_words(batch.column(place).fill_null(""))
            runs = find_runs(words.dictionary_encode().indices.to_numpy(), first)
            edges = pa.array(np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32))
            parts = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T[1:]], ["start", "length", "period"])
            new = [pa.array(np.diff(first)), pa.ListArray.from_arrays(edges, parts), _collapsed(words, first, runs)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *names])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(collapse, f"{schema}, {made}")
