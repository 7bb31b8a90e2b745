import numpy as np
import pytest

from reelrank.llm.queries import whitened_components
from reelrank.llm.spectrum import Spectrum
from reelrank.llm.whitening import fit_whitening, whiten

CASES = {
    "distinct": np.diag([5.0, 4, 3, 2, 1]),
    "all equal": np.eye(6),
    "repeated": np.diag([3.0, 1, 3, 3, 2, 0, 0]),
    "zero": np.zeros((4, 4)),
    "one": np.array([[2.0]]),
    "close": np.diag([1.0, 1 + 1e-13, 1 + 1e-9, 0.5]),
}


def _turned(matrix):
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal(matrix.shape))
    return basis @ matrix @ basis.T


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("turn", [False, True])
def test_leading_eigenpairs(name, turn):
    matrix = _turned(CASES[name]) if turn else CASES[name]
    values, vectors = Spectrum(matrix).leading(4)
    size = max(np.abs(matrix).max(), 1e-300)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-13 * size)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * size)


def test_counts_of_shifted_factors():
    matrix = np.random.default_rng(2).standard_normal((40, 40))
    matrix += matrix.T
    spectrum = Spectrum(matrix)
    for shift in np.linspace(-20, 20, 81):
        assert spectrum.above(shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_components_match_plain_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((400, 20)) * np.arange(1, 21)).astype(int) + 1_000_000
    x[300:] = x[:100]  # copies carry no weight
    got = whitened_components(spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, vector array<long>"))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = got.orderBy("vec_id", "component").collect()
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expect = ((n * x - sums) / n @ vectors / np.sqrt(values))[:, ::-1][:, :16]
    white = np.array([r.whitened for r in rows]).reshape(400, 16)
    np.testing.assert_allclose(np.abs(white), np.abs(expect), atol=1e-9)
    np.testing.assert_array_equal([r.deviation for r in rows[::16]], ((n * x - sums) ** 2).sum(1))
    np.testing.assert_allclose([r.explained for r in rows[:16]], values[::-1][:16] / values.sum(), rtol=1e-9)
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9


def test_odd_vectors(spark):
    """Nulls drop out, sizes are fitted apart, and constant directions give no component."""
    rows = [(1, [1, 2, 5], "a"), (2, [3, 2, 5], "b"), (2, [3, 2, 5], "b"), (3, None, "c"), (4, [1, None, 5], "d"),
            (5, [], "e"), (6, [7, 8], "f"), (None, [9, 2, 5], None)]
    docs = spark.createDataFrame(rows, "vec_id long, vector array<long>, n string")
    models = fit_whitening(docs)
    got = {(r.vec_id, len(r.whitened or [])) for r in whiten(docs, models).collect()}
    assert got == {(1, 1), (2, 1), (5, 0), (6, 0), (None, 1)}
    assert {size: m.n for size, m in models.items()} == {3: 3, 2: 1}
    assert whitened_components(docs).where("vec_id = 1").first().whitened != 0
    empty = docs.limit(0)
    assert fit_whitening(empty) == {} and whitened_components(empty).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    docs = spark.createDataFrame([(i, [2 ** i, 0]) for i in (20, 30, 40)], "vec_id long, vector array<long>")
    got = {r.vec_id: r.deviation for r in whiten(docs, fit_whitening(docs)).collect()}
    assert got == {20: None, 30: None, 40: None}
    docs = docs.where("vec_id < 40")
    got = {r.vec_id: r.deviation for r in whiten(docs, fit_whitening(docs)).collect()}
    assert got == dict.fromkeys((20, 30), (2 ** 30 - 2 ** 20) ** 2)
