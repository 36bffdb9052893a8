"""Whitening and top-k search against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from pillbox.llm import top_products, whitening

SCHEMA = "vec_id long, embedding array<double>, rank string, n string"
ODD = [None, [], [float("nan")] * 8, [1.0, None] * 4, [float("inf")] * 8, [1.0]]


def table_of(spark, vectors, odd=ODD):
    rows = [(i, [float(c) for c in v], "r", "n") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + rows[:3] + [(10_000 + i, v, None, None) for i, v in enumerate(odd)], SCHEMA)


def on_grid(vectors):
    return np.floor(256 * np.asarray(vectors, float)).astype(np.int64)


@pytest.mark.parametrize("flat", [False, True])
def test_whitening_equals_an_eigenvalue_decomposition(spark, flat):
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=(700, 8)) * [5, 3, 2, 1, 0.5, 0.4, 0.3, 0.2] @ pick.normal(size=(8, 8)) + 3
    if flat:  # one constant dimension and one that copies another
        vectors[:, 2], vectors[:, 5] = 1.5, vectors[:, 4]
    vectors = np.concatenate([vectors, vectors[:50]])
    found = whitening.whiten_vectors(table_of(spark, vectors)).toPandas().drop_duplicates()
    x = on_grid(vectors)
    fitted = np.unique(x, axis=0)
    n, centred = len(fitted), fitted - fitted.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert (len(found), set(found["n"])) == (4 * len(vectors), {n})
    assert found["identity_error"].max() < 1e-9
    for k in range(4):
        rows = found[found["component"] == k + 1].sort_values("vec_id")
        expected = (x - fitted.mean(0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        sign = np.sign(expected @ rows["whitened"])
        np.testing.assert_allclose(rows["whitened"], sign * expected, atol=1e-9)
        np.testing.assert_allclose(rows["explained"], values[-1 - k] / values.sum())
        assert rows["deviation"].tolist() == ((n * x - fitted.sum(0))**2).sum(1).tolist()


def test_whitening_without_variance(spark):
    for vectors in ([], [[1.0] * 8] * 3):
        assert whitening.whiten_vectors(table_of(spark, vectors)).count() == 0
    line = whitening.whiten_vectors(table_of(spark, [[1.0] * 8, [2.0] * 8])).toPandas()
    assert set(line["component"]) == {1} and np.allclose(np.abs(line["whitened"]), 1)


def best(x, query, k=5):
    scores = x @ x[query]
    others = [i for i in np.lexsort([np.arange(len(x)), -scores]) if i != query]
    return [(rank + 1, int(i), int(scores[i])) for rank, i in enumerate(others[:k])]


def test_top_products_equal_brute_force(spark, monkeypatch):
    for name, value in {"BLOCK": 150, "GROUP": 20, "SEEDS": 16, "TILE": 32}.items():
        monkeypatch.setattr(top_products, name, value)
    pick = np.random.default_rng(9)
    centres = pick.normal(size=(20, 8))
    vectors = centres[pick.integers(0, 20, 900)] + pick.normal(size=(900, 8)) * 0.05
    vectors *= pick.choice([0.01, 1, 1.02, 7, 2e5], (900, 1))
    vectors = np.concatenate([vectors, vectors[:60], np.zeros((5, 8)), [[1e7] * 8]])
    x, table = on_grid(vectors), table_of(spark, vectors)
    x[(x.astype(float)**2).sum(1) >= 2.0**62] = 0
    found = {}
    for r in top_products.top_products(table, table.where("vec_id % 7 = 0").selectExpr("vec_id AS query_id")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    taking_part = x[:-1]
    assert {q: sorted(rows) for q, rows in found.items()} == {q: best(taking_part, q) for q in range(0, len(taking_part), 7)}


def test_top_products_of_few_rows(spark):
    table = table_of(spark, [[1.0] * 8, [-1.0] * 8, [0.0] * 8])
    queries = table.selectExpr("vec_id AS query_id")
    found = {(r.query_id, r.rank, r.vec_id) for r in top_products.top_products(table, queries).collect()}
    assert found == {(0, 1, 2), (0, 2, 1), (1, 1, 2), (1, 2, 0), (2, 1, 0), (2, 2, 1)}
    assert top_products.top_products(table.limit(0), queries).count() == 0
