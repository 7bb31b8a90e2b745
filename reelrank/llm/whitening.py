"""Whitening of integer vectors, such as quantised embeddings.

The fit counts each distinct vector once, so copies carry no weight.  Tasks sum products of
centred vectors; only the covariance itself, as large as a vector squared, reaches the
driver, where spectrum slicing finds the leading eigenpairs.  Vectors are then projected on
them and scaled to variance 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.spectrum import Spectrum
from reelrank.llm.storage import stored

#: An eigenvalue below this share of the greatest is rounding error: nothing varies in its direction.
LEAST = 1e-11
_SUMS = "size int, row int, sums binary"
_LONGEST = float(2 ** 63)


@dataclass
class Whitening:
    """The fit for vectors of one size: how many, their sums, and the leading components as rows."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def spread(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, without rounding."""
        return self.n * vectors - self.sums

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return self.spread(vectors) / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components.T / np.sqrt(self.variances)


def usable(vector: str) -> Column:
    """Whether a vector is not null and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))


def _by_size(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row numbers and a matrix for the vectors of each size; empty vectors are left out."""
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    sizes = np.diff(ends, prepend=0)
    values = column.flatten().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows, values[(ends[rows] - size)[:, None] + np.arange(size)]


def _totals(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], dtype: type) -> dict[int, np.ndarray]:
    """For each size of vector the sum of the matrices that ``part`` makes of batches.

    Every task sends its own sums by row of the matrix; those of one row meet in one task,
    so neither a task nor the driver holds more than sums.
    """
    def record(sums: dict) -> Iterator[pa.RecordBatch]:
        keys = np.array(list(sums), np.int32).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            names=["size", "row", "sums"])

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for _, matrix in _by_size(batch.column(0)):
                size = matrix.shape[1]
                sums[size] = sums.get(size, 0) + part(matrix)
        yield from record({(size, i): row for size, rows in sums.items() for i, row in enumerate(rows)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for size, row, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[size, row] = sums.get((size, row), 0) + np.frombuffer(values, dtype)
        yield from record(sums)

    totals = {}
    summed = vectors.mapInArrow(begin, _SUMS).repartition("size", "row").mapInArrow(add, _SUMS)
    for size, _, values in sorted((r.size, r.row, r.sums) for r in summed.collect()):
        totals.setdefault(size, []).append(np.frombuffer(values, dtype))
    return {size: np.array(rows) for size, rows in totals.items()}


def fit_whitening(rows: DataFrame, vector: str = "vector", count: int = 16) -> dict[int, Whitening]:
    """The whitening of the distinct vectors, at most ``count`` components, by size of vector.

    ``vector`` holds arrays of longs.  Null vectors and those with a null entry take no part.
    Vectors of different sizes are fitted apart.  Directions in which nothing varies give no
    component, so a single vector has none.
    """
    distinct = rows.where(usable(vector)).select(F.col(vector).cast("array<bigint>").alias("vector")).distinct()
    fit = stored(distinct, "distinct_vectors")
    counted = _totals(fit, lambda m: np.append(m.sum(0), len(m))[None], np.int64)
    plain = {size: Whitening(int(sums[0, -1]), sums[0, :-1], *[np.empty(0)] * 3) for size, sums in counted.items()}

    def scatter(matrix: np.ndarray) -> np.ndarray:
        centred = plain[matrix.shape[1]].centred(matrix)
        return centred.T @ centred

    models = {}
    for size, total in _totals(fit, scatter, np.float64).items():
        n, sums = plain[size].n, plain[size].sums
        covariance = (total + total.T) / (2 * n)
        values, vectors = Spectrum(covariance).leading(count)
        real = values > max(LEAST * values[0], 0)
        models[size] = Whitening(n, sums, vectors[real], values[real], values[real] / max(np.trace(covariance), 1e-300))

    def product(matrix: np.ndarray) -> np.ndarray:
        white = models[matrix.shape[1]].whitened(matrix)
        return white.T @ white

    for size, total in _totals(fit, product, np.float64).items():
        models[size].identity_error = float(np.abs(total / models[size].n - np.eye(len(total))).max())
    return models


def whiten(rows: DataFrame, models: dict[int, Whitening], vector: str = "vector") -> DataFrame:
    """The rows with a usable vector and, in new columns, what the fit says of it.

    ``n`` is the number of fitted vectors, ``deviation`` the squared distance from their mean
    times ``n`` squared (exact; null beyond 64 bits), ``whitened`` and ``explained`` have one
    entry per component, and ``identity_error`` tells how far the covariance of the whitened
    vectors is from the identity.  Columns that already have one of these names are replaced.
    A vector of a size that was not fitted gets nulls.
    """
    made = "n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    names = [part.split()[0] for part in made.split(", ")]
    kept = rows.where(usable(vector)).select(*(c for c in rows.columns if c not in names)) \
        .withColumn(vector, F.col(vector).cast("array<bigint>"))
    place = kept.columns.index(vector)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[None] * batch.num_rows for _ in names]
            for at, matrix in _by_size(batch.column(place)):
                model = models.get(matrix.shape[1])
                if model is None:
                    continue
                spread = model.spread(matrix)
                fits = (spread.astype(float) ** 2).sum(1) < _LONGEST * 0.999
                exact = (spread ** 2).sum(1)
                for row, deviation, fit, white in zip(at.tolist(), exact.tolist(), fits.tolist(), model.whitened(matrix), strict=True):
                    values = model.n, deviation if fit else None, white, model.explained, model.identity_error
                    for column, value in zip(out, values, strict=True):
                        column[row] = value
            types = [pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.float64()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, out, types)], names=[*batch.schema.names, *names])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(extend, f"{schema}, {made}")
