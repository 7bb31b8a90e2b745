"""Nearest neighbours through pivot permutations.

A vector is represented by its nearest pivots in order.  Each block of vectors keeps, for
every pivot, the list of vectors that have it among theirs, and at which place.  A
query reads the lists of its own pivots, which gives the footrule distance between its
order and every listed one; the best share of the block is then measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 64
#: How many nearest pivots represent a vector.
ORDERED = 32
#: Share of each block that is measured exactly, and the least number of vectors that are.
RERANKED = 0.3
AT_LEAST = 200
#: Queries searched for in one pass over the table, which bounds what is broadcast.
QUERIES_PER_PASS = 5_000
_FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, ordered: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    away = (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(away, axis=1, kind="stable")[:, :ordered]


class Postings:
    """For each pivot the vectors that have it among their nearest ones, with its place there."""

    def __init__(self, order: np.ndarray, pivots: int):
        self.size, self.ordered = order.shape
        flat = order.ravel()
        entries = np.argsort(flat, kind="stable")
        self.vectors, self.places = np.divmod(entries, self.ordered)
        self.bounds = np.searchsorted(flat[entries], np.arange(pivots + 1))

    def footrule(self, query: np.ndarray) -> np.ndarray:
        """Footrule distance from the query's order; a pivot missing from an order counts as last."""
        spans = [slice(self.bounds[p], self.bounds[p + 1]) for p in query]
        # Without a shared pivot the distance is greatest; each shared one takes off twice its later place's distance
        # from the end.
        nearer = [self.ordered - np.maximum(self.places[s], place) for place, s in enumerate(spans)]
        shared = np.bincount(np.concatenate([self.vectors[s] for s in spans]), np.concatenate(nearer), self.size)
        return self.ordered * (self.ordered + 1) - 2 * shared


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows to each row for which ``is_query`` holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.
    A query is no neighbour of its own, while copies under other ids are.  Vectors that are null,
    zero or not finite take no part.  Vectors are compared with those of their own length.
    """
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("query"))
    rows = rows.where(usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count_if("query").alias("queries")).where("queries > 0")
    found = table.sparkSession.createDataFrame([], _FOUND)
    for size, queries in sizes.orderBy("size").collect():
        alike = rows.where(F.size("vector") == size)
        pivots = _matrix(alike.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()["vector"].combine_chunks())
        passes = queries // QUERIES_PER_PASS + 1
        for number in range(passes):
            part = alike.where("query").where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow()
            found = found.union(_search(alike.select("vec_id", "vector"), part, pivots, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, queries: pa.Table, pivots: np.ndarray, k: int) -> DataFrame:
    ids, vectors = queries["vec_id"].to_numpy(), np.empty((0, pivots.shape[1]))
    if len(ids):
        vectors = _matrix(queries["vector"].combine_chunks())
    shared = rows.sparkSession.sparkContext.broadcast((ids, vectors, pivots))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, pivots = shared.value
        ordered = min(ORDERED, len(pivots))
        orders = pivot_order(queries, pivots, ordered)
        best_ids = np.full((len(ids), k), np.iinfo(np.int64).max)
        best = np.full((len(ids), k), np.inf)
        for batch in filter(len, batches):
            own, block = batch.column(0).to_numpy(), _matrix(batch.column(1))
            postings = Postings(pivot_order(block, pivots, ordered), len(pivots))
            take = min(len(own), max(AT_LEAST, int(RERANKED * len(own))))
            by_id = np.empty(len(own), np.int64)
            by_id[np.argsort(own, kind="stable")] = np.arange(len(own))
            for i, (query, order) in enumerate(zip(queries, orders, strict=True)):
                # Of equally near orders the smaller id comes first.
                near = np.argpartition(postings.footrule(order).astype(np.int64) * len(own) + by_id, take - 1)[:take]
                near = near[own[near] != ids[i]]
                away = np.sqrt(((block[near] - query) ** 2).sum(axis=1))
                all_ids, all_away = np.concatenate([best_ids[i], own[near]]), np.concatenate([best[i], away])
                first = np.lexsort((all_ids, all_away))[:k]
                best_ids[i], best[i] = all_ids[first], all_away[first]
        query, place = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[query]), pa.array(best_ids[query, place]), pa.array(best[query, place])],
            names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(search, _FOUND)
