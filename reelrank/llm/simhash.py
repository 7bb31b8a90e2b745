"""Near-duplicate documents: SimHash fingerprints linked through vantage-point trees.

Documents whose 64-bit fingerprints differ in few bits belong together.  Two fingerprints
within ``distance`` bits are within ``distance // BANDS`` bits in at least one of
``BANDS`` equal shares of the bits, so there is one tree per share.  A node of a tree
splits fingerprints by their Hamming distance to a vantage point; one that lies
so near the boundary that a partner may be on the other side also goes there,
as a guest.  The top of each tree deals fingerprints out to shards, and the same split
goes on inside a shard until all pairs can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.storage import stored

SEED = 42
BANDS = 3
MASKS = [sum(1 << bit for bit in range(64) if bit * BANDS // 64 == band) for band in range(BANDS)]
#: Fingerprints to a shard, about; compared pairwise once a part has at most ``LEAF`` of them.
SHARD = 50_000
LEAF = 256
#: Sampled fingerprints for each shard, from which vantage points and radii are chosen.
SAMPLES = 32

#: Lower-cases A-Z and makes all white space blanks.
_SPACED = bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\x0b\x0c\r", b"     "))
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8) * 256


def simhash(text: bytes, size: int) -> int:
    """Majority bits of the XXH64 hashes of all runs of ``size`` words; 0 without words."""
    text = text.translate(_SPACED)
    if b"  " in text or text[:1] == b" " or text[-1:] == b" ":
        text = b" ".join(text.split())
    if not text:
        return 0
    blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    ends = [*blanks.tolist(), len(text)]
    starts = [0, *(blanks + 1).tolist()]
    spans = map(slice, starts, ends[size - 1:] or ends[-1:])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(text.__getitem__, spans), repeat(SEED)), np.uint64)
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _LANES).ravel(), minlength=2048).reshape(8, 256)
    ones = (counts @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its bits as a long) of every document; a null text has no words."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_buffer().to_pybytes(), size) if t.is_valid else 0 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(prints, rows.select("doc_id").schema.add("fingerprint", "long"))


def _split(bits: np.ndarray, home: np.ndarray, vantage: int, radius: int, slack: int) -> tuple:
    """Rows (and whether they are at home) within ``radius`` of ``vantage``, then those beyond.

    Pairs across the boundary meet inside, where the outer partner is a guest.
    """
    away = np.bitwise_count(bits ^ np.uint64(vantage)).astype(np.int64)
    inside = np.flatnonzero(away <= radius + slack)
    outside = np.flatnonzero(np.where(home, away > radius, away > radius - slack))
    return (inside, home[inside] & (away[inside] <= radius)), (outside, home[outside])


class ShardTree:
    """Top of a vantage-point tree over one band of bits, grown on a sample."""

    def __init__(self, sample: np.ndarray, mask: int, slack: int, leaves: int):
        self.mask, self.slack, self.leaves = np.uint64(mask), slack, 0
        self.root = self._grow(np.unique(sample & self.mask), leaves)

    def _grow(self, sample: np.ndarray, leaves: int) -> tuple | int:
        if leaves > 1 and len(sample) > 1:
            vantage = int(sample[len(sample) // 2])
            away = np.bitwise_count(sample ^ np.uint64(vantage))
            radius = int(np.median(away))
            if (away > radius).any():
                return (vantage, radius, self._grow(sample[away <= radius], leaves // 2),
                        self._grow(sample[away > radius], leaves - leaves // 2))
        self.leaves += 1
        return self.leaves - 1

    def deal(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (shard, rows, whether at home) for every shard that rows belong to or visit."""
        todo = [(self.root, np.arange(len(prints)), np.ones(len(prints), bool))]
        while todo:
            node, rows, home = todo.pop()
            if isinstance(node, int):
                yield node, rows, home
                continue
            for child, (at, stays) in zip(node[2:], _split(prints[rows] & self.mask, home, *node[:2], self.slack),
                                          strict=True):
                if len(at):
                    todo.append((child, rows[at], stays))


def near_links(prints: np.ndarray, home: np.ndarray, mask: int, slack: int, distance: int) -> Iterator[np.ndarray]:
    """Links (pairs of rows) that connect all rows of a shard that lie within ``distance`` bits.

    Not every close pair is listed, but any close pair is connected through the links.
    """
    todo = [(np.arange(len(prints)), home)]
    while todo:
        rows, own = todo.pop()
        if not own.any():
            continue
        if own.sum() > LEAF:
            bits = prints[rows] & np.uint64(mask)
            vantage = int(bits[own][0])
            away = np.bitwise_count(bits[own] ^ np.uint64(vantage))
            parts = _split(bits, own, vantage, int(np.median(away)), slack)
            if all(stays.any() for _, stays in parts):
                todo += [(rows[at], stays) for at, stays in parts]
                continue
        yield from _leaf_links(prints, rows, own, distance)


def _leaf_links(prints: np.ndarray, rows: np.ndarray, own: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    values = prints[rows]
    root = np.arange(len(rows))
    hosts = np.flatnonzero(own)
    step = max(1, (1 << 21) // len(rows))
    for at in range(0, len(hosts), step):
        block = hosts[at:at + step]
        close = np.bitwise_count(values[block, None] ^ values) <= distance
        for host, near in zip(block[close.sum(axis=1) > 1], close[close.sum(axis=1) > 1], strict=True):
            met = np.unique(root[near])
            if len(met) > 1:
                root[np.isin(root, met)] = met[0]
    moved = np.flatnonzero(root != np.arange(len(rows)))
    if len(moved):
        yield np.stack([rows[moved], rows[root[moved]]])


def link_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints within ``distance`` bits, enough to connect all such pairs."""
    spark = distinct.sparkSession
    slack = distance // BANDS
    shards = distinct.count() // SHARD + 1
    drawn = distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLES * shards).toArrow()
    sample = drawn["fingerprint"].to_numpy().view(np.uint64)
    trees = spark.sparkContext.broadcast([ShardTree(sample, mask, slack, shards) for mask in MASKS])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for band, tree in enumerate(trees.value):
                for shard, rows, home in tree.deal(prints):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), shard * BANDS + band)), pa.array(prints[rows].view(np.int64)),
                         pa.array(home)], names=["shard", "fingerprint", "home"])

    def link(key: tuple, rows: pa.Table) -> pa.Table:
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        found = near_links(prints, rows["home"].to_numpy(), MASKS[key[0].as_py() % BANDS], slack, distance)
        a, b = prints[np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)].view(np.int64)
        return pa.table({"a": a, "b": b})

    return (distinct.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long, home boolean")
            .groupBy("shard").applyInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 4, distance: int = 4,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    A component is everything reachable through fingerprints that differ in at most
    ``distance`` bits; its id is its smallest ``doc_id``.  Null texts and texts without
    words have fingerprint 0 and are linked like any other.  A repeated row gives a
    repeated result, and an empty table an empty one.
    """
    prints = stored(fingerprints(docs, size, doc_id, text), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(link_fingerprints(distinct, distance))
    grouped = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
