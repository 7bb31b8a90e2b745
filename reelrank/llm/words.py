"""Words of many texts at once, as numpy arrays.

A block of texts is one byte buffer.  Word boundaries come from a table of
separator bytes, and every word gets a 64-bit polynomial hash from one running
sum over the buffer, so no Python object is made per word.  ``SlotCache`` then
keeps what was worked out for a word (scores, token ids) for its next use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

#: Texts are taken in blocks of this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, up to ``n``."""
    global _powers
    if _powers.shape[1] <= n:
        grown = np.empty((2, n + 1), np.uint64)
        grown[0], grown[1] = _BASE, _INVERSE
        grown[:, 0] = 1
        _powers = np.multiply.accumulate(grown, axis=1)
    return _powers[0], _powers[1]


def _byte_weights(fold_case: bool) -> np.ndarray:
    """An odd random number per byte value; A-Z share those of a-z if case is folded."""
    weights = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        weights[65:91] = weights[97:123]
    return weights


@dataclass
class Words:
    """Words of a block: where they lie in ``data``, their hashes, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of(self, word: int) -> bytes:
        return self.data[self.starts[word]:self.ends[word]].tobytes()

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of texts; a null text counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class WordReader:
    """Finds and hashes the words between ``separators``; equal words have equal hashes."""

    def __init__(self, separators: bytes, fold_case: bool = True):
        self.separator = np.zeros(256, bool)
        self.separator[list(separators)] = True
        self.weights = _byte_weights(fold_case)

    def read(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~self.separator[data]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        edges = offsets[(offsets > 0) & (offsets < n)]
        begins[edges] = inside[edges + 1]
        stops[edges - 1] = inside[edges]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        return Words(data, starts, ends, self.spans(data, starts, ends), np.searchsorted(starts, offsets))

    def hashes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and the number of each text's first word.

        A text longer than a block is read in slices that end between words, so that memory
        beyond the hashes themselves doesn't grow with it.
        """
        if len(offsets) > 2:
            words = self.read(data, offsets)
            return words.hashes, words.first
        found, start = [], 0
        while start < len(data):
            end = start + BLOCK_BYTES
            while end < len(data) and not self.separator[data[end:end + BLOCK_BYTES]].any():
                end += BLOCK_BYTES
            if end < len(data):
                end += int(self.separator[data[end:end + BLOCK_BYTES]].argmax())
            part = data[start:end]
            found.append(self.read(part, np.array([0, len(part)])).hashes)
            start = end
        hashes = np.concatenate([np.empty(0, np.uint64), *found])
        return hashes, np.array([0, len(hashes)])

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums from which :meth:`between` takes the hash of any span."""
        up, _ = _base_powers(len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.weights[data] * up[:len(data)], out=total[1:])
        return total

    @staticmethod
    def between(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        _, down = _base_powers(len(total))
        return (total[ends] - total[starts]) * down[starts]

    def spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.between(self.sums(data), starts, ends)

    def hash_of(self, word: bytes) -> np.uint64:
        data = np.frombuffer(word, np.uint8)
        return self.spans(data, np.array([0]), np.array([len(data)]))[0]


class SlotCache:
    """Values of words seen lately.  Each hash has one slot; a new word takes the slot over."""

    def __init__(self, width: int, dtype: type = np.float64, bits: int = 19):
        self.shift = np.uint64(64 - bits)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.zeros((1 << bits, width), dtype)

    def get(self, hashes: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """A row of values per hash; ``compute`` gets one position in ``hashes`` per unknown word."""
        slots = (hashes >> self.shift).astype(np.int64)
        out = self.values[slots]
        missed = np.flatnonzero(self.keys[slots] != hashes)
        if len(missed):
            new, at, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            values = compute(missed[at])
            out[missed] = values[back]
            taken = slots[missed[at]]
            self.keys[taken], self.values[taken] = new, values
        return out
