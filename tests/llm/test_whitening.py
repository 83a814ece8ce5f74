"""Exact eigenpairs and whitened vectors against plain numpy and Python integers."""

import math

import numpy as np
import pytest

from tidemark.llm import eigen, whitening


def test_characteristic_polynomial_has_the_known_roots(spark):
    turn = np.array([[1, 0, 0, 0], [1, 1, 0, 0], [0, 2, 1, 0], [5, 0, 3, 1]], object)
    back = np.array([[1, 0, 0, 0], [-1, 1, 0, 0], [2, -2, 1, 0], [-11, 6, -3, 1]], object)
    assert (turn @ back == np.eye(4)).all()
    found = eigen.characteristic_polynomial(spark, turn @ np.diag([7, 7, 2, 0]).astype(object) @ back)
    assert found == [0, -98, 77, -16, 1]  # x (x - 2) (x - 7)**2


def test_eigenvalues_that_doubles_cannot_tell_apart(spark):
    big = 10 ** 30
    matrix = np.array([[big + 1, 1, 0], [1, big + 1, 0], [0, 0, 5]], object)
    vectors, values = eigen.leading_eigenpairs(spark, matrix, 5)
    assert [round(v) for v in values] == [big + 2, big, 5]
    assert np.allclose(np.abs(vectors), [[0.5 ** 0.5, 0.5 ** 0.5, 0], [0.5 ** 0.5, 0.5 ** 0.5, 0], [0, 0, 1]], atol=1e-15)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(3)
    plain = [(rng.normal(size=6) * [1, 2, 3, 4, 5, 6]).tolist() for _ in range(300)]
    odd = [None, [], [1.0, 2.0], [None] * 6, [math.nan] + [0.0] * 5, [math.inf] * 6, [-0.0] * 6, [1e300] * 6]  # made up to be unusable or short
    vectors = plain + plain[:1] * 200 + odd
    table = spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, x string")
    rows = {r.vec_id: r.whitening for r in whitening.whiten(table.repartition(3)).collect()}
    whole = {k: [math.floor(256 * c) for c in v] + [0] * (6 - len(v)) for k, v in enumerate(vectors)
             if v is not None and all(c is not None and abs(c) < 1e200 for c in v)}
    assert rows.keys() == whole.keys() and len(whole) == len(vectors) - 5
    fit = np.array([*{(len(vectors[k]), *x): x for k, x in whole.items()}.values()])  # [] and zeros are two vectors
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for k, found in rows.items():
        assert found.n == n and found.deviation == sum((n * c - int(s)) ** 2 for c, s in zip(whole[k], sums))
        assert np.allclose(found.explained, values[:1:-1] / values.sum(), rtol=1e-9) and found.identity_error < 1e-12
        expected = (whole[k] - sums / n) @ axes[:, :1:-1] / values[:1:-1] ** 0.5
        assert np.allclose(np.abs(found.whitened), np.abs(expected), atol=1e-8)
    signs = np.sign([rows[k].whitened for k in whole]) * np.sign([(whole[k] - sums / n) @ axes[:, :1:-1] for k in whole])
    assert (signs == signs[0]).all()


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.5, 2.0]] * 3])
def test_vectors_without_variance_have_no_components(spark, vectors):
    table = spark.createDataFrame([(v,) for v in vectors], "embedding array<float>")
    rows = whitening.whiten(table).collect()
    assert len(rows) == len([v for v in vectors if v is not None])
    assert all(r.whitening.whitened == [] and r.whitening.deviation == 0 and r.whitening.identity_error == 0 for r in rows)


def test_products_of_large_entries_are_exact():
    rows = np.array([[2 ** 61 + 12345, -3], [-(2 ** 61) - 7, 2 ** 40 + 1], [5, 0]] * 400, np.int64)
    assert (whitening.exact_products(rows) == rows.astype(object).T @ rows.astype(object)).all()
