"""Language identification by unigram pieces, summed over every segmentation of a text.

A language is a probability for each piece of a fixed public vocabulary.  The
probability of a word is the sum over all ways to cut it into pieces, found with
the forward algorithm; that of a text is the product over its words.  The piece
probabilities are fitted by expectation maximisation on a bounded sample.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.words import PUNCTUATION, SlotCache, WordReader, text_blocks

UNDETERMINED = "und"
#: Longer words are scored in sections of this many bytes, which keeps products within a double's range.
SECTION = 32
LONGEST_PIECE = 8
#: Words fitted at a time, which bounds the memory of a round.
FIT_WORDS = 20_000


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a vocabulary file with a base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        pieces = (base64.b64decode(line.split()[0]) for line in lines)
        return [p for p in pieces if len(p) <= LONGEST_PIECE and p == p.lower()]


class Pieces:
    """The vocabulary by hash.  A bit per hash prefix rules out most strings that are no piece."""

    def __init__(self, pieces: list[bytes], reader: WordReader):
        self.hashes = np.unique(np.array([reader.hash_of(p) for p in pieces], np.uint64))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``keys`` that hold a piece, and the numbers of these pieces."""
        at = np.flatnonzero(self.maybe[keys >> np.uint64(44)])
        piece = np.minimum(np.searchsorted(self.hashes, keys[at]), len(self.hashes) - 1)
        known = self.hashes[piece] == keys[at]
        return at[known], piece[known]


class Lattice:
    """Every piece of the vocabulary found in a list of words, ready for sums over segmentations."""

    def __init__(self, words: list[bytes], reader: WordReader, pieces: Pieces):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths)
        word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(data))
        left = ends[word] - place
        sums = reader.sums(data)
        found = []
        for size in range(1, LONGEST_PIECE + 1):
            at = place[left >= size]
            hit, piece = pieces.find(reader.between(sums, at, at + size))
            found.append((at[hit], at[hit] + size, piece))
        begin, end, self.piece = (np.concatenate(x) for x in zip(*found, strict=True))
        # States are the places between bytes: each word has one more than it has bytes.
        self.word = word[begin] if len(data) else begin
        self.begin, self.end = begin + self.word, end + self.word
        self.first = ends - lengths + np.arange(len(words))
        self.last = self.first + lengths
        self.depth = end - (ends - lengths)[self.word]
        self.rest = ends[self.word] - begin
        self.states = len(data) + len(words)

    def _sweep(self, steps: np.ndarray, source: np.ndarray, target: np.ndarray,
               seeds: np.ndarray, probability: np.ndarray) -> np.ndarray:
        """Sum over paths from ``seeds``; ``steps`` is how far each arc's target lies from its seed."""
        total = np.zeros((self.states, probability.shape[1]))
        total[seeds] = 1.0
        order = np.lexsort((target, steps))
        source, target, piece = source[order], target[order], self.piece[order]
        cuts = np.flatnonzero(np.diff(steps[order], prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            groups = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            total[target[a:b][groups]] = np.add.reduceat(total[source[a:b]] * probability[piece[a:b]], groups)
        return total

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations up to each state, per language."""
        return self._sweep(self.depth, self.begin, self.end, self.first, probability)

    def backward(self, probability: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations from each state to its word's end."""
        return self._sweep(self.rest, self.end, self.begin, self.last, probability)


class LanguageModel:
    """Piece probabilities per language, and the scores of words met lately."""

    def __init__(self, languages: list[str], pieces: list[bytes]):
        self.languages = languages
        self.reader = WordReader(PUNCTUATION)
        self.pieces = Pieces(pieces, self.reader)
        size = len(self.pieces.hashes)
        self.probability = np.full((size, len(languages)), 1.0 / size)
        self._cache: SlotCache | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_cache": None}

    def fit(self, words: list[bytes], counts: np.ndarray, rounds: int = 3, floor: float = 0.01) -> LanguageModel:
        """Refine the piece probabilities; ``counts`` has a row per word and a column per language."""
        for _ in range(rounds):
            expected = np.full_like(self.probability, floor)
            for at in range(0, len(words), FIT_WORDS):
                sections = [_sections(w) for w in words[at:at + FIT_WORDS]]
                lattice = Lattice([s for x in sections for s in x], self.reader, self.pieces)
                weight = np.repeat(counts[at:at + FIT_WORDS], [len(x) for x in sections], axis=0)
                ahead, behind = lattice.forward(self.probability), lattice.backward(self.probability)
                whole = ahead[lattice.last]
                share = (ahead[lattice.begin] * self.probability[lattice.piece] * behind[lattice.end]
                         * (weight / np.maximum(whole, 1e-300))[lattice.word])
                for column in range(len(self.languages)):
                    expected[:, column] += np.bincount(lattice.piece, share[:, column], len(expected))
            self.probability = expected / expected.sum(axis=0)
        return self

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Natural log probability of each word in each language."""
        sections = [_sections(w) for w in words]
        lattice = Lattice([s for x in sections for s in x], self.reader, self.pieces)
        scores = np.log(np.maximum(lattice.forward(self.probability)[lattice.last], 1e-300))
        return np.add.reduceat(scores, np.cumsum([0] + [len(x) for x in sections[:-1]]))

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Natural log probability of each whole text in each language."""
        if self._cache is None:
            self._cache = SlotCache(len(self.languages), np.float32, bits=20)
        out = np.zeros((len(texts), len(self.languages)))
        for row, data, offsets in text_blocks(pc.utf8_lower(texts)):
            words = self.reader.read(data, offsets)
            scores = self._cache.get(words.hashes, lambda new: self.word_scores([words.text_of(i) for i in new]))
            running = np.zeros((len(scores) + 1, scores.shape[1]))
            np.cumsum(scores, axis=0, out=running[1:])
            out[row:row + len(offsets) - 1] = running[words.first[1:]] - running[words.first[:-1]]
        return out


def _sections(word: bytes) -> list[bytes]:
    """The word with a leading blank, cut where it is too long."""
    word = b" " + word
    return [word[i:i + SECTION] for i in range(0, len(word), SECTION)]


def fit_language_model(labelled: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang",
                       docs_per_language: int = 200) -> LanguageModel:
    """Fit on about ``docs_per_language`` whole texts of each language, picked by a hash of the text.

    Rows without text or language are left out.  Without any labelled row the model
    knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(totals)
    model = LanguageModel(languages, read_pieces(vocabulary))
    if not languages:
        return model
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / totals[k]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    counted = (rows.where(draw < share[F.col("lang")])
               .select("lang", F.explode(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")).alias("word"))
               .where("word != ''").groupBy("word", "lang").count().toArrow())
    words = counted["word"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(words.dictionary), len(languages)))
    column = {k: i for i, k in enumerate(languages)}
    of_lang = np.fromiter((column[k] for k in counted["lang"].to_pylist()), np.int64, len(words))
    counts[words.indices.to_numpy(), of_lang] = counted["count"].to_numpy()
    return model.fit([w.encode() for w in words.dictionary.to_pylist()], counts)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's posterior probability) to each document.

    Only the text is looked at, and all of it.  A null text or one without a letter is
    ``und`` with score 0, as is every text if no language was learned.  Languages that
    score alike are settled by name.  ``keep`` names the columns to return (all if not
    given); a column that is already called ``lang_pred`` or ``score`` is replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in (keep if keep is not None else docs.columns) if c not in ("lang_pred", "score")]
    source = docs.select(*kept, F.col(text).alias("_text"), has_letter(F.col(text)).alias("_letter"))
    shared = spark.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in batches:
            letter = batch.column("_letter").to_numpy(zero_copy_only=False)
            best, score = np.full(len(letter), len(names) - 1), np.zeros(len(letter))
            if known.languages:
                logs = known.text_scores(batch.column("_text"))
                chosen = logs.argmax(axis=1)
                sure = 1.0 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                best, score = np.where(letter, chosen, best), np.where(letter, sure, score)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in range(len(kept))), pa.array(names[best], pa.string()), pa.array(score)],
                names=[*kept, "lang_pred", "score"])

    fields = source.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return source.mapInArrow(label, fields)


def default_vocabulary() -> str:
    """The multilingual piece vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
