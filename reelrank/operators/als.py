"""Alternating least squares, the fit of the rating model.

:func:`fit_als` trains a model from a random start (explicit feedback, regularisation
scaled by each user's and movie's row count).  :func:`alternate` runs the rounds, from any
starting point, and :func:`solve_side` performs one exact least-squares half step with the
other side held fixed.

Ratings are dealt out once, in blocks, and neither sums nor vectors are sent between tasks: the
vectors of the fixed side are stored in blocks too, and each task reads them beside its ratings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.scalars import value_of
from reelrank.functions.vectors import RANK, dot
from reelrank.operators.factors import FactorModel
from reelrank.session import new_workspace
from reelrank.sources import sinks


@dataclass(frozen=True)
class AlsParams:
    """Model settings: 10 factors, 9 rounds, regularisation 0.05 (times row counts)."""

    rank: int = RANK
    max_iter: int = 9
    reg_param: float = 0.05
    seed: int = 12345
    blocks: int | None = None


#: A lighter model: 5 rounds and regularisation 0.01.
LIGHT_PARAMS = AlsParams(max_iter=5, reg_param=0.01)

#: Ratings to a block of users or movies, once there are more blocks than cores.
RATINGS_PER_BLOCK = 10_000_000
#: Ratings gathered in a task before they are dealt out, and before they are summed.
RATINGS_PER_PIECE = 2_000_000
RATINGS_AT_ONCE = 2_000_000
#: Ratings whose products are computed at once.
PRODUCTS_AT_ONCE = 20_000
#: Vectors solved for, or handed back to Spark, at once.
VECTORS_AT_ONCE = 20_000

_CELLS = "key_block int, other_block int, since int, keys array<int>, others array<int>, ratings array<double>"
_CELL_COLUMNS = ["key_block", "other_block", "since", "keys", "others", "ratings"]


@dataclass(frozen=True)
class DealtRatings:
    """Ratings in blocks by movie and by user, dealt out once for any number of fits."""

    by_movie: DataFrame
    by_user: DataFrame
    blocks: int

    def until(self, period: int) -> "DealtRatings":
        """Only the ratings that count in ``period``, those with a ``since`` up to it."""
        return DealtRatings(self.by_movie.where(F.col("since") <= period), self.by_user.where(F.col("since") <= period), self.blocks)

    def release(self) -> None:
        self.by_movie.unpersist()
        self.by_user.unpersist()


def deal_out(ratings: DataFrame, blocks: int | None = None) -> DealtRatings:
    """(user_id, movie_id, rating) rows for several fits; with a column ``since``, for fits of several periods."""
    blocks = blocks or _block_count(ratings)
    by_movie, by_user = (_dealt(ratings, *keys, blocks).persist(StorageLevel.MEMORY_AND_DISK)
                         for keys in (("movie_id", "user_id"), ("user_id", "movie_id")))
    return DealtRatings(by_movie, by_user, blocks)


def fit_als(spark: SparkSession, train: DataFrame | DealtRatings, params: AlsParams = AlsParams()) -> FactorModel:
    """Fit a model on (user_id, movie_id, rating) rows; every row counts.

    Rows must be valid (no NULLs, ids within 32 bits, finite ratings).  Raises on empty input.
    """
    if (train.by_user if isinstance(train, DealtRatings) else train).limit(1).count() == 0:
        raise ValueError("cannot train the rating model: no training rows")
    return alternate(spark, train, None, params, new_workspace(spark, "fit_als"))


# --- ratings and vectors in blocks ------------------------------------------

def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of ``batches``, lists as arrays that are not copied."""
    for batch in batches:
        for i in range(batch.num_rows):
            cells = [column[i] for column in batch.columns]
            yield tuple(cell.values.to_numpy(zero_copy_only=False) if isinstance(cell, pa.ListScalar) else cell.as_py() for cell in cells)


def _lists(values: np.ndarray, starts: np.ndarray | tuple = (0,)) -> pa.ListArray:
    """``values`` as one list from each of ``starts`` up to the next."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single ratings as pieces of cells, so that few and large rows are dealt out."""
    def packed() -> pa.RecordBatch:
        key_block, other_block, since, *columns = (column.to_numpy() for column in pa.Table.from_batches(held).columns)
        pair = key_block.astype(np.int64) * (int(other_block.max()) + 1) + other_block
        pair = pair * (int(since.max()) + 1) + since
        order = np.argsort((pair << 32) + columns[0])
        starts = np.flatnonzero(np.append(True, np.diff(pair[order]) != 0))
        return pa.RecordBatch.from_arrays(
            [*(pa.array(cell[order[starts]]) for cell in (key_block, other_block, since)), *(_lists(column[order], starts) for column in columns)],
            names=_CELL_COLUMNS)

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= RATINGS_PER_PIECE:
            yield packed()
            held, n = [], 0
    if n:
        yield packed()


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of each cell as one row."""
    pieces: dict[tuple, list] = {}
    for key_block, other_block, since, *columns in _rows(batches):
        pieces.setdefault((key_block, other_block, since), []).append(columns)
    for cell, parts in pieces.items():
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([number], pa.int32()) for number in cell), *(_lists(np.concatenate(column)) for column in zip(*parts, strict=True))],
            names=_CELL_COLUMNS)


def _block(column: str, blocks: int):
    return F.pmod(F.xxhash64(F.col(column).cast("int")), F.lit(blocks)).cast("int")


def _dealt(ratings: DataFrame, key: str, other: str, blocks: int) -> DataFrame:
    """``ratings`` in cells, all those of a block of ``key`` in one partition."""
    since = F.col("since") if "since" in ratings.columns else F.lit(0)
    rows = ratings.select(_block(key, blocks).alias("key_block"), _block(other, blocks).alias("other_block"), since.cast("int").alias("since"),
                          F.col(key).cast("int").alias("keys"), F.col(other).cast("int").alias("others"),
                          F.col("rating").cast("double").alias("ratings")).dropna()
    return rows.mapInArrow(_pack, _CELLS).repartitionById(blocks, "key_block").mapInArrow(_merge, _CELLS)


def _packed(vectors: DataFrame, key: str, blocks: int) -> DataFrame:
    """Vectors as one row for each block: sorted ids, and the components one vector after the other."""
    rows = F.array_sort(F.collect_list(F.struct(F.col(key).cast("int").alias("id"), "features")))
    return vectors.groupBy(_block(key, blocks).alias("block")).agg(rows.alias("v")).select(
        "block", F.col("v.id").alias("ids"), F.flatten("v.features").alias("features"))


def _random_start(cells: DataFrame, params: AlsParams) -> DataFrame:
    """Random vectors of length 1, in blocks, for the side that ``cells`` are dealt by.

    No component is negative: as ratings are positive, the rounds then come closer to them.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for block, keys in _rows(batches):
            found[block] = np.union1d(found.get(block, keys[:0]), keys)
        for block, ids in found.items():
            vectors = np.abs(np.random.default_rng([params.seed, block]).normal(size=(len(ids), params.rank)))
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), _lists(ids), _lists(vectors.ravel().astype(np.float32))],
                                             names=["block", "ids", "features"])
    return cells.select("key_block", "keys").mapInArrow(draw, "block int, ids array<int>, features array<float>")


def _unpacked(packed: DataFrame, key: str, rank: int) -> DataFrame:
    """Blocks of vectors as (``key``, features) rows."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, features in _rows(batches):
            for at in range(0, len(ids), VECTORS_AT_ONCE):
                some = ids[at:at + VECTORS_AT_ONCE].astype(np.int64)
                vectors = features[at * rank:(at + len(some)) * rank]
                yield pa.RecordBatch.from_arrays([pa.array(some), _lists(vectors, np.arange(len(some)) * rank)], names=[key, "features"])
    return packed.select("ids", "features").mapInArrow(rows, f"{key} bigint, features {packed.schema['features'].dataType.simpleString()}")


# --- least squares ------------------------------------------------------------

def _find(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` is in the sorted ``ids``; -1 for those that are not."""
    if len(ids) and 0 <= ids[0] and ids[-1] < 16 * (len(ids) + len(wanted)):  # a table pays
        table = np.full(int(ids[-1]) + 2, -1, np.int32)  # the last place is for ids out of range
        table[ids] = np.arange(len(ids))
        return table[np.clip(wanted.astype(np.int64), -1, len(table) - 1)]
    at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    return np.where(ids[at] == wanted, at, -1)


class _Equations:
    """Normal equations of a block's users or movies, summed as their ratings come in."""

    def __init__(self, rank: int):
        self.rank = rank
        rows, columns = np.triu_indices(rank + 1)
        self.upper = rows * (rank + 1) + columns
        self.ids, self.place = np.empty(0, np.int32), np.empty(0, np.int64)
        self.sums = np.zeros((0, len(self.upper)))
        self.held: list[tuple] = []

    def _places(self, keys: np.ndarray) -> np.ndarray:
        new = np.setdiff1d(keys, self.ids, assume_unique=True)
        if len(new):
            ids = np.append(self.ids, new)
            place = np.append(self.place, np.arange(len(self.ids), len(ids)))
            order = np.argsort(ids)
            self.ids, self.place = ids[order], place[order]
            self.sums = np.concatenate([self.sums, np.zeros((len(new), self.sums.shape[1]))])
        return self.place[np.searchsorted(self.ids, keys)]

    def add(self, keys: np.ndarray, others: np.ndarray, ratings: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take ratings of ``others``; those without a vector don't count."""
        at = _find(ids, others)
        known = at >= 0
        if not known.all():
            keys, at, ratings = keys[known], at[known], ratings[known]
        for begin in range(0, len(keys), RATINGS_AT_ONCE):
            part = slice(begin, begin + RATINGS_AT_ONCE)
            self.held.append((keys[part], vectors[at[part]], ratings[part]))
            if sum(len(piece[0]) for piece in self.held) >= RATINGS_AT_ONCE:
                self._sum()

    def _sum(self) -> None:
        """Add the products of the held ratings."""
        keys, vectors, ratings = (np.concatenate(parts) for parts in zip(*self.held, strict=True))
        self.held = []
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, np.diff(keys) != 0))
        ends = np.append(starts[1:], len(keys))
        sums = np.empty((len(starts), len(self.upper)))
        cuts = np.flatnonzero(np.diff(ends // PRODUCTS_AT_ONCE)) + 1
        for low, high in zip(np.append(0, cuts), np.append(cuts, len(starts)), strict=True):
            chosen = order[starts[low]:ends[high - 1]]
            rows = np.column_stack([vectors[chosen], ratings[chosen]])
            products = np.empty((high - low, self.rank + 1, self.rank + 1))
            bounds = (starts[low:high] - starts[low]).tolist()
            for begin, end, product in zip(bounds, [*bounds[1:], len(rows)], products, strict=True):
                own = rows[begin:end]
                np.dot(own.T, own, out=product)
            sums[low:high] = products.reshape(high - low, -1)[:, self.upper]
        sums[:, -1] = ends - starts
        places = self._places(keys[starts])
        self.sums[places] += sums

    def solve(self, reg: float) -> np.ndarray:
        """The vectors of ``ids``, one after the other."""
        if self.held:
            self._sum()
        solved, side = np.empty((len(self.ids), self.rank)), self.rank + 1
        for begin in range(0, len(self.ids), VECTORS_AT_ONCE):
            sums = self.sums[self.place[begin:begin + VECTORS_AT_ONCE]]
            full = np.zeros((len(sums), side * side))
            full[:, self.upper] = sums
            full = full.reshape(-1, side, side)
            gram = full[:, :-1, :-1] + np.triu(full[:, :-1, :-1], 1).transpose(0, 2, 1)
            gram += (reg * sums[:, -1])[:, None, None] * np.eye(self.rank)
            solved[begin:begin + VECTORS_AT_ONCE] = np.linalg.solve(gram, full[:, :-1, -1:])[:, :, 0]
        return solved.ravel()


def _half_step(cells: DataFrame, fixed: DataFrame, reg: float, rank: int, number: str = "double") -> DataFrame:
    """New vectors, in blocks, of the side that ``cells`` are dealt by; ``number`` is the type of their components."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, _Equations] = {}
        for block, keys, others, ratings, ids, features in _rows(batches):
            blocks.setdefault(block, _Equations(rank)).add(keys, others, ratings, ids, features.reshape(-1, rank))
        for block, equations in blocks.items():
            vectors = equations.solve(reg).astype(np.float32 if number == "float" else np.float64)
            if len(vectors):
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), _lists(equations.ids), _lists(vectors)],
                                                 names=["block", "ids", "features"])

    # A difference instead of an equality: an equal join would send every vector to every task
    # through a shuffle, while this one lets each task read the stored table past its own cells.
    met = fixed.coalesce(1).join(cells, F.col("block") - F.col("other_block") == 0)
    return met.select("key_block", "keys", "others", "ratings", "ids", "features").mapInArrow(
        solve, f"block int, ids array<int>, features array<{number}>")


def _block_count(ratings: DataFrame) -> int:
    return max(ratings.sparkSession.sparkContext.defaultParallelism, ratings.count() // RATINGS_PER_BLOCK + 1)


def alternate(spark: SparkSession, ratings: DataFrame | DealtRatings, users: DataFrame | None, params: AlsParams, out: str) -> FactorModel:
    """The vectors after ``params.max_iter`` rounds from those of ``users``: movies first, then users, each round.

    Without ``users``, the rounds start from random vectors and keep them in single precision.
    Every half step is written as a table under ``out`` and read back: each is computed once,
    and the lineage does not grow with the rounds.
    """
    dealt = ratings if isinstance(ratings, DealtRatings) else deal_out(ratings, params.blocks)
    number = "float" if users is None else "double"

    def stored(vectors: DataFrame, path: str) -> DataFrame:
        sinks.write_table(vectors, path)
        return spark.read.schema(vectors.schema).parquet(path)  # the known schema saves a job in each half step

    u = stored(_random_start(dealt.by_user, params) if users is None else _packed(users, "user_id", dealt.blocks), f"{out}/start")
    for r in range(params.max_iter):
        v = stored(_half_step(dealt.by_movie, u, params.reg_param, params.rank, number), f"{out}/round-{r}/movies")
        u = stored(_half_step(dealt.by_user, v, params.reg_param, params.rank, number), f"{out}/round-{r}/users")
    if dealt is not ratings:
        dealt.release()
    return FactorModel(_unpacked(u, "user_id", params.rank), _unpacked(v, "movie_id", params.rank), params.rank)


def solve_side(ratings: DataFrame, fixed: DataFrame, key: str, other: str, reg: float,
               rank: int = RANK) -> DataFrame:
    """Exact ridge update of every ``key`` vector with the ``other`` side held fixed.

    For each ``key`` value with ``n`` rows ``(key, other, r)`` it returns the
    vector ``x`` minimising ``sum (r - x.v_other)^2 + reg * n * |x|^2``.

    ``ratings``: (key, other, rating), ids within 32 bits; ``fixed``: (other, features).
    Output: (key, features ARRAY<DOUBLE>).
    """
    blocks = _block_count(ratings)
    solved = _half_step(_dealt(ratings, key, other, blocks), _packed(fixed, other, blocks), reg, rank)
    return _unpacked(solved, key, rank)


def regularised_loss(ratings: DataFrame, model: FactorModel, reg: float) -> DataFrame:
    """One row ``loss``: squared error plus ``reg * n * |x|^2`` for both sides."""
    u = model.users.select(F.col("user_id"), F.col("features").alias("uf"))
    m = model.movies.select(F.col("movie_id"), F.col("features").alias("mf"))
    rows = ratings.select("user_id", "movie_id", "rating").join(u, "user_id").join(m, "movie_id")
    err = rows.agg(F.sum(F.pow(F.col("rating") - dot("uf", "mf"), 2)).alias("e"))
    def penalty(side: DataFrame, key: str, col: str, name: str) -> DataFrame:
        n = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return side.join(n, key).agg(F.coalesce(F.sum(F.col("n") * dot(col, col)), F.lit(0.0)).alias(name))
    pu = value_of(penalty(u, "user_id", "uf", "pu"), "pu")
    pm = value_of(penalty(m, "movie_id", "mf", "pm"), "pm")
    return err.select((F.col("e") + F.lit(reg) * (pu + pm)).alias("loss"))
