"""Whitened embeddings against numpy's full eigendecomposition."""

import numpy as np
import pytest

from shoplens.llm.embedding_whitening import count_above, leading_eigenpairs, whitened
from shoplens.llm.tables import read


def spectrum(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (turn * values) @ turn.T


SPECTRA = {
    "falling": 0.8 ** np.arange(40),
    "flat with a close pair": np.r_[5, 4, 3, 2.0000001, 2, np.linspace(1.9, 1, 35)],
    "tied beyond the fourth": np.r_[9, 8, 7, np.full(20, 2.0)],
    "all equal": np.ones(12),
    "rank two": np.r_[3, 1, np.zeros(10)],
    "two by two": np.r_[3, 1.0],
    "one": np.ones(1),
    "wide range": 10.0 ** -np.arange(12),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs(name):
    matrix = spectrum(SPECTRA[name])
    values, vectors = leading_eigenpairs(matrix)
    want = np.sort(SPECTRA[name][SPECTRA[name] > 0])[::-1][:4]
    assert np.allclose(values, want, rtol=1e-9, atol=1e-13 * want[0])
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * want[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)


def test_inertia_with_a_zero_diagonal():
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert count_above(np.zeros((3, 3)), 0.0) == 0
    assert count_above(spectrum(np.arange(9.0)), 4.5) == 4


def check(rows, got):
    """Rows are (vec_id, vector) of finite numbers; got has vec_id, component and the results."""
    x = {i: np.floor(256 * np.asarray(v, np.float64)).astype(np.int64) for i, v in rows}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 4 * len(x)
    signs = {}
    for r in got:
        k = r.component - 1
        want = (x[r.vec_id] - sums / n) @ vectors[:, k] / np.sqrt(values[k])
        if abs(want) > 1e-6:
            assert signs.setdefault(k, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-8)
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_odd_tables(spark, data_root):
    table = read(spark, f"{data_root}/odd", "embeddings").dropDuplicates(["vec_id"])
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    check(rows, whitened(table).collect())


def test_made_up_vectors(spark):
    """Invented vectors: repeated ones, missing and non-finite entries, and a clashing column name."""
    rng = np.random.default_rng(2)
    rows = [(i, [float(c) for c in rng.normal(0, [9, 5, 2, 1, 0.5])]) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(50)]
    odd = [(200, None), (201, [1.0, None, 1.0, 1.0, 1.0]), (202, [float("nan")] * 5), (203, [float("-inf")] * 5)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 as component", "'a' as vector")
    rows = [(i, np.float32(v)) for i, v in rows]
    check(rows, whitened(df).collect())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_no_direction(spark, rows):
    assert whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_few_directions_and_huge_entries(spark):
    rows = [(1, [1.0]), (2, [2.0, 0.0]), (3, [3e38, 1.0]), (None, [1.0, 0.0])]
    got = whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id for r in got} == {1, 2, 3, None}
    assert all(r.deviation is None for r in got)
    assert all(np.isfinite(r.whitened) for r in got)
