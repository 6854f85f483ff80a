"""Whitening against numpy and exact fractions."""

import numpy as np
import pytest

from shopwise.llm import jobs, whitening


def test_whitened_vectors_of_a_folder(spark, corpus):
    rows = spark.read.parquet(f"{corpus}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = sorted((i, v) for i, v in rows if v and None not in v and np.isfinite(v).all())
    steps = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    n, centred = len(rows), steps - steps.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    got = jobs.whitened_vectors(spark, corpus)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    got = sorted(got.collect(), key=lambda r: (r["component"], r["vec_id"]))
    assert [r["vec_id"] for r in got] == [i for i, _ in rows] * 3
    assert {r["n"] for r in got} == {n} and {r["component"] for r in got} == {1, 2, 3}
    assert [r["deviation"] for r in got[:n]] == ((n * steps - steps.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert all(r["identity_error"] < 1e-12 for r in got)
    for component in range(3):
        mine = np.array([r["whitened"] for r in got[component * n:][:n]])
        theirs = centred @ vectors[:, 2 - component] / np.sqrt(values[2 - component])
        assert np.allclose(mine, theirs) or np.allclose(mine, -theirs)
        assert np.isclose(got[component * n]["explained"], values[2 - component] / values.sum(), rtol=1e-12)


def test_equal_variances_have_orthogonal_components(spark):
    rows = [(i, [float(sign * (i == j)) for j in range(5)]) for i in range(5) for sign in (1, -1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    model = whitening.fit(vectors, most=3)
    assert np.allclose(model.components @ model.components.T, np.eye(3), atol=1e-15)
    assert np.allclose(model.explained, 0.2, rtol=1e-15)
    assert whitening.identity_error(whitening.whiten(vectors, model)) < 1e-14


def test_vectors_without_variance(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, []), (4, None)], "vec_id long, embedding array<double>")
    for some, n in ((vectors, 2), (vectors.limit(0), 0)):
        model = whitening.fit(some)
        assert model.n == n and len(model.components) == 0
        assert [r["whitened"] for r in whitening.whiten(some, model).collect()] == [[]] * n
    with pytest.raises(Exception, match="different lengths"):
        whitening.fit(vectors.union(spark.createDataFrame([(5, [1.0])], vectors.schema)))


def test_products_of_any_size_are_exact():
    rng = np.random.default_rng(2)
    rows = rng.integers(-2 ** 62, 2 ** 62, (50, 4))
    assert (whitening._products(rows) == rows.astype(object).T @ rows.astype(object)).all()


def test_polynomial_and_roots(spark):
    factor = np.random.default_rng(3).integers(-50, 50, (7, 6))
    matrix = (factor.T @ factor).tolist()
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert np.allclose(np.array(polynomial[::-1], float), np.poly(np.array(matrix, float)), rtol=1e-9)
    values = np.linalg.eigvalsh(matrix)[::-1]
    roots = whitening.largest_roots(polynomial, 6, 60)
    assert np.allclose([root / 2 ** 60 for root, _ in roots], values, rtol=1e-9)
    # (x - 3)^2 (x - 1) x
    assert whitening.largest_roots([0, -9, 15, -7, 1], 4, 2) == [(12, 2), (4, 1)]
