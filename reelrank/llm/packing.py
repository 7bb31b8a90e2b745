"""Packing tokenised documents into fixed-length training sequences.

Only lengths decide how pieces share sequences, and there are at most ``capacity`` of
them.  So the driver packs a table of how many pieces there are of each length, not the
pieces: pieces above a third of the capacity are matched first, at most two to a
sequence, and the smaller ones fill the tightest gap that takes them.  The plan assigns
runs of equal pieces to runs of sequences; Spark numbers the pieces of each length and
looks their places up in it.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.storage import stored
from reelrank.llm.words import SlotCache, WordReader, Words, text_blocks

CAPACITY = 2048
#: Pieces of one length are numbered in groups of about this many.
GROUP = 100_000
#: Token ids remembered by a worker before it starts afresh.
POOL = 4_000_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text's own mark of the end of a text is one token, the next after all others.
END_MARK = "<|endoftext|>"
#: Blanks beside other white space, white space outside ASCII, and the end mark.
_UNEVEN = r"<\|endoftext\|>|^ | $| \s|\s |[\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def default_ranks() -> str:
    """The byte-level vocabulary of 50,256 tokens in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TextEncoder:
    """Token ids of whole texts, with those of words met lately kept at hand.

    The vocabulary's split pattern never joins what stands before a blank between two words
    with what follows, so a text can be encoded word by word, each with its blank.  Texts
    with other white space beside a blank, or with the mark of a text's end, are encoded at one go.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._encoding: tiktoken.Encoding | None = None

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_encoding": None}

    def _start(self) -> None:
        self._encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=self.ranks,
                                           special_tokens={END_MARK: len(self.ranks)})
        self.size = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.size[list(self.ranks.values())] = [len(token) for token in self.ranks]
        self.reader = WordReader(b" ", fold_case=False)
        self._forget()

    def _forget(self) -> None:
        self.cache = SlotCache(2, np.int64, bits=20)
        self.pool, self.used = np.empty(POOL, np.uint32), 0

    def _encode(self, data: bytes) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(data.decode("utf-8", "replace")), np.uint32)

    def _learn(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Put the ids of adjoining words in the pool; return where each word's ids start and how many there are."""
        ids = self._encode(data.tobytes())
        stops = np.searchsorted(np.cumsum(self.size[ids]), np.cumsum(lengths)) + 1
        starts = np.concatenate([[0], stops[:-1]])
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.used], np.empty(max(POOL, len(ids)), np.uint32)])
        self.pool[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        return np.stack([self.used - len(ids) + starts, stops - starts], axis=1)

    def encode_blocks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids of a run of texts in one array, and the offset of each text in it."""
        if self._encoding is None:
            self._start()
        uneven = pc.match_substring_regex(texts, _UNEVEN).fill_null(False).to_numpy(zero_copy_only=False)
        for row, data, offsets in text_blocks(texts):
            if self.used > POOL:
                self._forget()
            words = self.reader.read(data, offsets)
            opening = np.zeros(len(words.hashes), bool)
            opening[words.first[:-1][np.diff(words.first) > 0]] = True
            keys = np.where(opening, words.hashes ^ np.uint64(0x5851F42D4C957F2D), words.hashes)
            spans = self.cache.get(keys, lambda new: self._spans_of(words, opening, new))
            many = spans[:, 1]
            ends = np.concatenate([[0], np.cumsum(many)])
            ids = self.pool[np.repeat(spans[:, 0] - ends[:-1], many) + np.arange(ends[-1])]
            bounds = ends[words.first]
            whole = np.flatnonzero(uneven[row:row + len(offsets) - 1])
            if len(whole):
                parts = np.split(ids, bounds[1:-1])
                for i in whole:
                    whole_text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
                    parts[i] = np.array(self._encoding.encode(whole_text, allowed_special="all"), np.uint32)
                ids, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
            yield ids, bounds

    def _spans_of(self, words: Words, opening: np.ndarray, new: np.ndarray) -> np.ndarray:
        out = np.zeros((len(new), 2), np.int64)
        first = opening[new]
        for i in np.flatnonzero(first):
            a, b = words.starts[new[i]], words.ends[new[i]]
            out[i] = self._learn(words.data[a:b], np.array([b - a]))[0]
        rest = new[~first]
        if len(rest):
            starts, lengths = words.starts[rest] - 1, words.ends[rest] - words.starts[rest] + 1
            ends = np.cumsum(lengths)
            out[~first] = self._learn(words.data[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])], lengths)
        return out


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's token ids and a closing ``end_id``, cut only where longer than ``capacity``.

    All pieces but the first are then full.  ``ids`` holds little-endian 32-bit ids and
    ``ids_crc32`` their checksum; ``start`` counts the document's ids before the piece.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(ranks))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for ids, bounds in encoder.value.encode_blocks(batch.column(1)):
                owner, piece, start, data = [], [], [], []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True), row):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    head = len(own) % capacity
                    cuts = [0, *range(head or capacity, len(own) + 1, capacity)]
                    for k, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        owner.append(i)
                        piece.append(k)
                        start.append(x)
                        data.append(own[x:y].tobytes())
                row += len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in data], pa.int64()),
                     pa.array([zlib.crc32(x) for x in data], pa.int64()), pa.array(data, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    fields = rows.select("doc_id").schema
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids_crc32", "long"), ("ids", "binary")):
        fields = fields.add(name, kind)
    return rows.mapInArrow(cut, fields)


class _Gaps:
    """Runs of sequences by free room; a run is (first sequence, how many)."""

    def __init__(self, capacity: int):
        self.capacity, self.room, self.runs, self.next = capacity, [], {}, 0

    def add(self, room: int, first: int, many: int) -> None:
        if room and many:
            if room not in self.runs:
                insort(self.room, room)
                self.runs[room] = []
            self.runs[room].append((first, many))

    def take(self, size: int) -> tuple[int, int, int]:
        """The tightest run that takes ``size``, or as many new sequences as one may want."""
        at = bisect_left(self.room, size)
        if at == len(self.room):
            return self.capacity, self.next, -1
        room = self.room[at]
        first, many = self.runs[room].pop()
        if not self.runs[room]:
            del self.runs[room]
            self.room.pop(at)
        return room, first, many


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where to put ``counts[length]`` pieces of each length.

    Rows are (length, first piece, first sequence, pieces to a sequence, offset): from that
    piece on, pieces fill consecutive sequences, each from ``offset``.
    """
    gaps, plan = _Gaps(capacity), []
    left = {size: n for size, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)

    def put(size: int, many: int, sequence: int, each: int, offset: int) -> None:
        plan.append((size, placed[size], sequence, each, offset))
        placed[size] += many
        left[size] -= many

    large = sorted(size for size in left if 3 * size > capacity)
    while large:
        size = large[-1]
        at = bisect_left(large, capacity - size + 1) - 1
        mate = large[at] if at >= 0 else 0
        many = left[size] if not mate else left[size] // 2 if mate == size else min(left[size], left[mate])
        if not many:  # one piece is left that could only pair with its own length
            mate = large[at - 1] if at > 0 else 0
            many = 1
        put(size, many, gaps.next, 1, 0)
        if mate:
            put(mate, many, gaps.next, 1, size)
        gaps.add(capacity - size - mate, gaps.next, many)
        gaps.next += many
        large = [x for x in large if left[x]]
    for size in sorted((x for x in left if left[x]), reverse=True):
        while left[size]:
            room, first, many = gaps.take(size)
            each = room // size
            if many < 0:
                many = -(-left[size] // each)
                gaps.next += many
            full, rest = min(many, left[size] // each), 0
            if full:
                put(size, full * each, first, each, capacity - room)
                gaps.add(room - each * size, first, full)
            if full < many:
                rest = left[size]
                if rest:
                    put(size, rest, first + full, rest, capacity - room)
                    gaps.add(room - rest * size, first + full, 1)
                gaps.add(room, first + full + bool(rest), many - full - bool(rest))
    return plan


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of given ``length`` (1 to ``capacity``).

    Pieces of one length are numbered in groups, so a length that very many pieces share is
    spread over tasks.  Equal rows count as separate pieces.
    """
    spark = pieces.sparkSession
    groups = pieces.count() // GROUP + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = np.array(sorted(plan_packing(counts, capacity)), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(plan)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
            row = table[np.searchsorted(keys, length << 48 | number, "right") - 1]
            ahead = number - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + ahead // row[:, 3]),
                 pa.array(row[:, 4] + ahead % row[:, 3] * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = (dealt.withColumn("_number", F.row_number().over(order).cast("long") - 1).join(firsts, ["length", "_group"])
                .select(*pieces.columns, (F.col("_number") + F.col("_before")).alias("_number")))
    return numbered.mapInArrow(look_up, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY) -> tuple[DataFrame, DataFrame]:
    """Tokenise and pack all documents: the pieces with their places, and the pieces with their ids.

    A null text is an empty document of one closing id.  Extra columns are left out.
    ``row`` tells pieces apart, also those of repeated rows and of documents without an id;
    :func:`assemble_sequences` joins the two tables by it.
    """
    pieces = stored(token_pieces(docs, ranks, capacity).withColumn("row", F.monotonically_increasing_id()), "pieces")
    return place_pieces(pieces.drop("ids"), capacity), pieces.select("row", "ids")


def assemble_sequences(places: DataFrame, tokens: DataFrame) -> DataFrame:
    """The token ids of each sequence, end to end, and the documents in it."""
    parts = places.join(tokens, "row").groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return parts.select("sequence_id", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids"))
