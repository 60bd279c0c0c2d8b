"""Whitening against direct linear algebra on small vectors made up for the tests."""

from fractions import Fraction

import numpy as np
import pytest

from rillet.llm import whitening


def determinant(matrix):
    """Exact determinant by elimination with fractions."""
    a, out = [[Fraction(int(v)) for v in row] for row in matrix], Fraction(1)
    for k in range(len(a)):
        pivot = next((i for i in range(k, len(a)) if a[i][k]), None)
        if pivot is None:
            return 0
        if pivot != k:
            a[k], a[pivot], out = a[pivot], a[k], -out
        out *= a[k][k]
        for i in range(k + 1, len(a)):
            f = a[i][k] / a[k][k]
            a[i] = [x - f * y for x, y in zip(a[i], a[k])]
    return out


@pytest.mark.parametrize("d", [1, 2, 3, 7])
def test_characteristic_polynomial(d):
    rng = np.random.default_rng(d)
    x = rng.integers(-9, 10, (d + 2, d)) * rng.integers(0, 2, (d + 2, d))
    matrix = (x.T @ x).tolist()
    found = whitening.remainders_to_integers(
        [(p, whitening.polynomial_modulo(matrix, p).tolist()) for p in whitening.primes_below(1 << 31, 4)])
    for t in range(-3, d):
        assert sum(c * t ** k for k, c in enumerate(found)) == determinant(t * np.eye(d, dtype=int) - matrix)


def test_equal_roots_are_all_found():
    coefficients = [1]
    for root in (7, 7, 7, 3, 0, 0):
        coefficients = [a - root * b for a, b in zip([0, *coefficients], [*coefficients, 0])]
    assert [r / 2 ** 20 for r in whitening.largest_roots(coefficients, 6, bits=20)] == pytest.approx(
        [7, 7, 7, 3, 0, 0], abs=2 ** -18)


EMBEDDINGS = "vec_id bigint, embedding array<float>, x string, n int"


def whitened(spark, vectors):
    rows = [(i, v, "clash", None) for i, v in enumerate(vectors)]
    return {r.vec_id: r for r in whitening.whiten_embeddings(spark.createDataFrame(rows, EMBEDDINGS)).collect()}


def test_whitened_embeddings(spark):
    rng = np.random.default_rng(3)
    plain = (rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [0.5, -0.25]]
    found = whitened(spark, plain + plain[:1] * 40 + odd)
    assert set(found) == {*range(100), 104}
    x = np.floor(np.array(plain + [[0.5, -0.25, 0, 0, 0, 0]]) * 256).astype(int)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    for i, j in [*enumerate(range(60)), (60, 104), (0, 99)]:
        assert np.abs(found[j].whitened) == pytest.approx(np.abs(expected[i]), abs=1e-9)
        assert found[j].deviation == ((61 * x[i] - x.sum(axis=0)) ** 2).sum()
        assert found[j].n == 61 and found[j].identity_error < 1e-9
        assert found[j].explained == pytest.approx(values[:-5:-1] / values.sum())


def test_equal_variances_and_missing_ones(spark):
    square = whitened(spark, [[1.0, 0.0, 5.0], [-1.0, 0.0, 5.0], [0.0, 1.0, 5.0], [0.0, -1.0, 5.0]])
    assert all(len(r.whitened) == 2 and r.identity_error < 1e-12 for r in square.values())
    huge = whitened(spark, [[1e14, 1.0], [-3e14, 2.0], [2e14, -1.0]])
    assert all(r.deviation is None and r.identity_error < 1e-6 for r in huge.values())
    for same in ([], [None], [[]], [[0.5, 0.5]] * 3):
        assert whitened(spark, same) == {}
