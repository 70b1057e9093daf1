"""Whitening against a plain computation, with odd vectors."""

import numpy as np
import pytest

from petrofold.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


@pytest.mark.parametrize("values", [[5.0, 3, 2, 1], [1.0] * 6, [1, 1 + 1e-9, 1 - 1e-12, 0.5, 0.5, 0, 0], [1e12, 1, 1e-3], [0.0, 0]])
def test_eigenvectors_also_of_clustered_values(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = eigenvectors((matrix + matrix.T) / 2)
    size = max(max(values), 1)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14 * size)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * size


def test_whitened_vectors(spark):
    r = np.random.default_rng(2)
    rows = [(i, (r.normal(size=6) * [3, 2, 1, 0.5, 0.2, 0.1]).tolist(), "n", 1) for i in range(300)]
    rows += [(i + 300, rows[0][1], None, None) for i in range(500)] + [(None, rows[1][1], None, None)] * 2
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0, 2.0])]
    got = whiten(spark.createDataFrame(rows + [(i, v, None, None) for i, v in odd], SCHEMA).repartition(7)).collect()
    assert len(got) == 4 * len(rows) and sum(g.vec_id is None for g in got) == 8
    x = np.floor(256 * np.array([v for _, v, *_ in rows], np.float32).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - fit.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    by_key = {(g.vec_id, g.component): g for g in got}
    signs = {}
    for (i, *_), own, vector in zip(rows, white, x):
        for k in range(4):
            g = by_key[i, k + 1]
            assert g.n == len(fit) and g.deviation == ((len(fit) * vector - fit.sum(axis=0)) ** 2).sum()
            assert abs(g.whitened) == pytest.approx(abs(own[k]), abs=1e-9)
            signs.setdefault(k, set()).add(np.sign(g.whitened * own[k]))
            assert g.explained == pytest.approx(values[::-1][k] / values.sum()) and g.identity_error < 1e-10
    assert all(len(s) == 1 for s in signs.values())


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0], "", 0)] * 3):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_deviation_beyond_a_long_is_null(spark):
    rows = [(i, [float(i) * 1e12, 1.0], "", 0) for i in range(4)]
    assert {r.deviation for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}
