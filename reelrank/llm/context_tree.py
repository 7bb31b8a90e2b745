"""Language-model scores by context-tree weighting, beside word frequencies.

Every byte is eight binary decisions.  For each context of up to ``depth`` preceding bytes
a decision has a Krichevsky-Trofimov estimate, and the tree of contexts mixes the
estimates of all depths by how well each has coded the training texts.  The training
counts are counts of byte strings.  Each depth of the tree is a table with every context
that occurs, weighed by Spark from the deepest up, so the model grows with the corpus.
The probability of a byte after its context is then one value for each distinct string:
tasks hold those of common strings in memory and join the others, as they do with words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import stored
from reelrank.llm.words import BLOCK_BYTES, WHITE_SPACE, SlotCache, WordReader, text_blocks

DEPTH = 4
#: A word or string is looked up in memory if it has at least a ``1 / COMMON`` share of all places.
COMMON = 1 << 22
SMOOTHING = 0.1
#: Keys that a task counts before it hands their sums on.
TALLY = 1 << 21
#: Hash that stands for the end of a text among the words.
END = np.uint64(0x632BE59BD9B4E019)
WORD, STRING = 0, 1

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def byte_strings(data: np.ndarray, offsets: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Each byte with the ``depth`` bytes before it, A-Z lower-cased; zeros stand before a text."""
    low = _LOWER[data].astype(np.uint64)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = low.copy()
    for back in range(1, depth + 1):
        out[back:] |= np.where(place[back:] >= back, low[:-back], 0).astype(np.uint64) << np.uint64(8 * back)
    return out


def string_parts(data: np.ndarray, offsets: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The strings of a block of texts and each text's first; those of one very long text come in parts."""
    if len(offsets) > 2:
        yield byte_strings(data, offsets, depth), offsets
        return
    for start in range(0, len(data), BLOCK_BYTES):
        before = min(start, depth)
        part = data[start - before:start + BLOCK_BYTES]
        strings = byte_strings(part, np.array([0, len(part)]), depth)[before:]
        yield strings, np.array([0, len(strings)])


def _log_gamma(x: Column) -> Column:
    """Stirling's series after shifting the argument by eight."""
    y = x + 8
    shift = math.prod((x + k for k in range(1, 8)), start=x)
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5)))
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - F.log(shift)


def log_kt(zeros: Column, ones: Column) -> Column:
    """Natural log of the Krichevsky-Trofimov probability of a string with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _shorter(node: str, depth: int) -> Column:
    """The key of the decision ``node`` after only the last ``depth`` bytes of its context."""
    return F.col(node).bitwiseAND((1 << 8 * (depth + 1)) - 1)


def weigh_strings(strings: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Add ``log``: the log10 probability of the last byte of each string ``key`` after the others.

    ``key`` has ``depth + 1`` bytes, the last one lowest, and occurs ``n`` times in the training
    texts.  Strings that only occur elsewhere have an ``n`` of 0 and get their share of the
    probability as well.
    """
    if not 1 <= depth <= 6:
        raise ValueError("depth must be from 1 to 6")
    # A decision's key is its context, then the byte's bits so far after a 1.
    context, symbol = F.col("key").bitwiseAND(-256), F.col("key").bitwiseAND(255)
    decisions = strings.select("key", "n", F.explode(F.array(*[
        F.struct(context.bitwiseOR(F.lit(1 << bit)).bitwiseOR(F.shiftright(symbol, 8 - bit)).alias("node"),
                 F.shiftright(symbol, 7 - bit).bitwiseAND(1).alias("one")) for bit in range(8)])).alias("at")
    ).select("key", "n", "at.*")

    own, deeper = log_kt(F.col("n0"), F.col("n1")), F.col("deeper")
    levels = [stored(decisions.groupBy("node").agg(F.sum(F.col("n") * (1 - F.col("one"))).alias("n0"),
                                                   F.sum(F.col("n") * F.col("one")).alias("n1"))
                     .withColumn("coded", own).withColumn("stop", F.lit(1.0)), f"depth{depth}")]
    for d in reversed(range(depth)):
        sums = levels[0].groupBy(_shorter("node", d).alias("node")).agg(
            F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("coded").alias("deeper")).withColumn("own", own)
        gain = deeper - F.col("own")
        levels.insert(0, stored(sums.select(
            "node", "n0", "n1",
            (F.greatest("own", "deeper") + F.log1p(F.exp(-F.abs(gain))) - math.log(2)).alias("coded"),
            (1 / (1 + F.exp(gain))).alias("stop")), f"depth{d}"))

    # From the root down: the chance of a 1 by the contexts so far, and the weight left for longer ones.
    estimate = F.col("stop") * (F.col("n1") + 0.5) / (F.col("n0") + F.col("n1") + 1)
    mixed = levels[0].select("node", estimate.alias("chance"), (1 - F.col("stop")).alias("left"))
    for d, level in enumerate(levels[1:]):
        above = mixed.withColumnRenamed("node", "above")
        mixed = level.join(above, _shorter("node", d) == F.col("above")).select(
            "node", (F.col("chance") + F.col("left") * estimate).alias("chance"),
            (F.col("left") * (1 - F.col("stop"))).alias("left"))
    taken = F.when(F.col("one") == 1, F.col("chance")).otherwise(1 - F.col("chance"))
    return decisions.join(mixed, "node").groupBy("key").agg(F.first("n").alias("n"), F.sum(F.log10(taken)).alias("log"))


class _Tally:
    """Counts by 64-bit key."""

    def __init__(self):
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray, counted: np.ndarray) -> None:
        """Count the keys for which ``counted`` holds; the others are only noted."""
        keys, at = np.unique(keys, return_inverse=True)
        self.keys.append(keys)
        self.counts.append(np.bincount(at, counted, len(keys)))
        self.size += len(keys)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The sums so far; counting starts afresh."""
        keys, at = np.unique(np.concatenate([np.empty(0, np.uint64), *self.keys]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([np.empty(0), *self.counts]), len(keys)).astype(np.int64)
        self.__init__()
        return keys, counts


def count_corpus(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """How often (``n``) each word and byte string of ``text`` occurs in the rows with ``training``.

    ``kind`` tells words from strings.  What occurs in other rows only has an ``n`` of 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, tallies, ends = WordReader(WHITE_SPACE), [_Tally(), _Tally()], 0
        for batch in batches:
            training = batch.column(1).to_numpy(zero_copy_only=False)
            ends += int(training.sum())
            for row, data, offsets in text_blocks(batch.column(0)):
                chosen = training[row:row + len(offsets) - 1]
                hashes, first = reader.hashes(data, offsets)
                tallies[WORD].add(hashes, np.repeat(chosen, np.diff(first)))
                for strings, bounds in string_parts(data, offsets, depth):
                    tallies[STRING].add(strings, np.repeat(chosen, np.diff(bounds)))
                    for kind, tally in enumerate(tallies):
                        if tally.size > TALLY:
                            yield from _rows(kind, *tally.take())
        for kind, tally in enumerate(tallies):
            yield from _rows(kind, *tally.take())
        if ends:
            yield from _rows(WORD, np.array([END]), np.array([ends]))

    return (texts.select("text", F.coalesce("training", F.lit(False))).mapInArrow(count, "kind int, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _rows(kind: int, keys: np.ndarray, counts: np.ndarray, size: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(keys), size):
        part = keys[at:at + size].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(part), kind, np.int32)), pa.array(part), pa.array(counts[at:at + size])],
            names=["kind", "key", "n"])


class _Common:
    """Values of common keys, held in memory."""

    def __init__(self, values: pa.Table):
        keys = values["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys, self.logs = keys[order], values["log"].to_numpy()[order]

    def finder(self) -> _Finder:
        return _Finder(self)


class _Finder:
    """Looks keys up for one task; those seen lately are at hand."""

    def __init__(self, common: _Common):
        self.common, self.cache = common, SlotCache(2, bits=20)

    def _search(self, keys: np.ndarray) -> np.ndarray:
        known, logs = self.common.keys, self.common.logs
        if not len(known):
            return np.zeros((len(keys), 2))
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        found = known[at] == keys
        return np.stack([found, np.where(found, logs[at], 0.0)], axis=1)

    def sums(self, keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text: how many of its keys are common and the sum of their values; the rare keys and how many."""
        # The product mixes a key's bytes into its slot and, being by an odd number, tells keys apart.
        found = self.cache.get((keys + np.uint64(1)) * _SPREAD, lambda new: self._search(keys[new]))
        common, logs = np.diff(np.concatenate([np.zeros((1, 2)), np.cumsum(found, axis=0)])[first], axis=0).T
        return common.astype(np.int64), logs, keys[found[:, 0] == 0], np.diff(first) - common.astype(np.int64)


def _lists(keys: list[np.ndarray], many: np.ndarray) -> pa.Array:
    flat = np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(many)]), pa.int32()), pa.array(flat))


def score_documents(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text",
                    depth: int = DEPTH) -> DataFrame:
    """Score all documents with models learned from those for which ``training`` holds.

    ``score`` is the tree's log10 probability of the whole lower-cased text, each byte after
    up to ``depth`` others.  ``base_score`` adds up the smoothed log10 frequencies of its words
    and of its end, which counts as a token; ``n_known`` of the ``n_tokens`` occur in the
    ``train_tokens`` training tokens.  A null text is empty, and a repeated row is scored once
    for each copy.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), training.alias("training"))
    counts = stored(count_corpus(rows, depth), "counts")
    totals = {r.kind: r for r in counts.groupBy("kind").agg(
        F.sum("n").alias("places"), F.count(F.when(F.col("n") > 0, 1)).alias("distinct"),
        F.sum(F.when(F.col("key") == int(END.view(np.int64)), F.col("n"))).alias("ends")).collect()}
    places = {kind: totals[kind].places if kind in totals else 0 for kind in (WORD, STRING)}
    distinct, ends = (totals[WORD].distinct, totals[WORD].ends or 0) if WORD in totals else (0, 0)
    scale = places[WORD] + SMOOTHING * (distinct + 1)

    log = F.log10((F.col("n") + SMOOTHING) / scale)
    words = counts.where((F.col("kind") == WORD) & (F.col("n") > 0)).select("kind", "key", log.alias("log"), "n")
    strings = weigh_strings(counts.where(F.col("kind") == STRING).select("key", "n"), depth)
    values = stored(words.union(strings.select(F.lit(STRING), "key", "log", "n")), "values")
    share = F.when(F.col("kind") == WORD, places[WORD]).otherwise(places[STRING])
    is_common = (F.col("n") > 0) & (F.col("n") * COMMON >= share)
    common = values.where(is_common).select("kind", "key", "log")
    model = spark.sparkContext.broadcast([_Common(common.where(F.col("kind") == kind).toArrow()) for kind in (WORD, STRING)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, (word_finder, string_finder) = WordReader(WHITE_SPACE), [common.finder() for common in model.value]
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                hashes, first = reader.hashes(data, offsets)
                known, base, rare_words, n_rare = word_finder.sums(hashes, first)
                total, rare_strings, n_strings = np.zeros(len(known)), [], np.zeros(len(known), np.int64)
                for strings, bounds in string_parts(data, offsets, depth):
                    _, logs, rare, many = string_finder.sums(strings, bounds)
                    total += logs
                    n_strings += many
                    rare_strings.append(rare)
                part = batch.slice(row, len(known))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(np.diff(first) + 1), pa.array(known), pa.array(base),
                     pa.array(total), _lists([rare_words], n_rare), _lists(rare_strings, n_strings)],
                    names=["doc_id", "training", "n_tokens", "known", "base", "total", "words", "strings"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select("doc_id", "training").schema)
    scored = rows.mapInArrow(score, f"{fields}, n_tokens long, known long, base double, total double, "
                                    "words array<bigint>, strings array<bigint>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")

    rare = (scored.select("row", F.lit(WORD).alias("kind"), F.explode("words").alias("key"))
            .union(scored.select("row", F.lit(STRING), F.explode("strings"))))
    is_word, times = F.col("kind") == WORD, F.col("times")
    unseen = math.log10(SMOOTHING / scale)
    tails = (rare.groupBy("row", "kind", "key").agg(F.count("*").alias("times"))
             .join(values.where(~is_common), ["kind", "key"], "left").groupBy("row")
             .agg(F.sum(F.when(is_word & (F.col("n") > 0), times).otherwise(0)).alias("rare_known"),
                  F.sum(F.when(is_word, times * F.coalesce("log", F.lit(unseen))).otherwise(0.0)).alias("rare_base"),
                  F.sum(F.when(is_word, 0.0).otherwise(times * F.col("log"))).alias("rare_total")))
    return scored.join(tails, "row", "left").select(
        "doc_id", "training", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(places[WORD]).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + math.log10((ends + SMOOTHING) / scale)).alias("base_score"),
        (F.col("total") + F.coalesce("rare_total", F.lit(0.0))).alias("score"))
