"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The matrix is first brought to tridiagonal form, which keeps its eigenvalues.  The factors
LDL' of the form shifted by s then have as many positive pivots as there are eigenvalues
above s, so counting at a few shifts isolates the eigenvalue of any number.  Rayleigh
quotient iteration takes it from there, and two more counts confirm its number.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``t`` and an orthogonal ``q`` with ``matrix = q t q'``, where ``t`` is tridiagonal."""
    t, q = np.array(matrix, float), np.eye(len(matrix))
    for i in range(len(t) - 2):
        v = t[i + 1:, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if not size:
            continue
        v *= np.sqrt(2) / size
        t[i + 1:, i] -= v * (v @ t[i + 1:, i])
        t[i, i + 1:] = t[i + 1:, i]
        inner = t[i + 1:, i + 1:] @ v
        inner -= (v @ inner) / 2 * v
        t[i + 1:, i + 1:] -= np.outer(v, inner) + np.outer(inner, v)
        q[:, i + 1:] -= np.outer(q[:, i + 1:] @ v, v)
    return t, q


class Spectrum:
    """Eigenvalues of a symmetric matrix, numbered from 1 by falling value."""

    def __init__(self, matrix: np.ndarray):
        self.t, self.q = tridiagonal(matrix)
        self.diagonal = np.diagonal(self.t).tolist()
        self.squares = [0.0, *(np.diagonal(self.t, 1) ** 2).tolist()]
        #: No eigenvalue is further from zero than ``bound``; ``tiny`` is its rounding error.
        self.bound = float(np.abs(np.triu(np.tril(self.t, 1), -1)).sum(1).max()) or 1.0
        self.tiny = self.bound * _EPS * 4

    def above(self, shift: float) -> int:
        """How many eigenvalues are greater than ``shift``: the positive pivots of the shifted factors."""
        count, pivot = 0, 1.0
        for entry, square in zip(self.diagonal, self.squares, strict=True):
            pivot = entry - shift - square / pivot
            if abs(pivot) < self.tiny * _EPS:
                pivot = -self.tiny * _EPS
            count += pivot > 0
        return count

    def _step(self, shift: float, x: np.ndarray, known: np.ndarray) -> np.ndarray:
        """One inverse iteration, kept orthogonal to the ``known`` vectors."""
        shifted = self.t - shift * np.eye(len(x))
        try:
            x = np.linalg.solve(shifted, x)
        except np.linalg.LinAlgError:
            x = np.linalg.solve(shifted + self.tiny * np.eye(len(x)), x)
        for _ in range(2):
            x = x / np.linalg.norm(x)
            x = x - known.T @ (known @ x)
        return x / np.linalg.norm(x)

    def _refined(self, low: float, high: float, known: np.ndarray) -> tuple[float, np.ndarray] | None:
        """An eigenpair between ``low`` and ``high``, or None if the iteration leaves them."""
        x = np.random.default_rng(len(known)).standard_normal(len(self.t))
        value = (low + high) / 2
        for _ in range(2):
            x = self._step(value, x, known)
        for _ in range(20):
            value = float(x @ self.t @ x)
            if not low - self.tiny <= value <= high + self.tiny:
                return None
            if np.linalg.norm(self.t @ x - value * x) <= self.tiny * len(x) ** 0.5:
                return value, x
            x = self._step(value, x, known)
        return value, x

    def leading(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` greatest eigenvalues and their unit eigenvectors, as rows."""
        values, vectors = [], np.empty((0, len(self.t)))
        for number in range(1, min(count, len(self.t)) + 1):
            low, high = -self.bound - self.tiny, self.bound + self.tiny
            while True:
                alone = self.above(low) == number == self.above(high) + 1
                equal = high - low <= 4 * self.tiny
                found = self._refined(low, high, vectors) if alone or equal else None
                if found and (equal or self._numbered(found[0], number)):
                    break
                if equal:  # values that rounding cannot tell apart share their place
                    found = (low + high) / 2, self._step((low + high) / 2, vectors.sum(0) + 1, vectors)
                    break
                middle = (low + high) / 2
                low, high = (middle, high) if self.above(middle) >= number else (low, middle)
            values.append(found[0])
            vectors = np.vstack([vectors, found[1]])
        return np.array(values), vectors @ self.q.T

    def _numbered(self, value: float, number: int) -> bool:
        slack = 8 * self.tiny * len(self.t) ** 0.5
        return self.above(value - slack) >= number > self.above(value + slack)
