"""Whitened embeddings against numpy over all vectors at once."""

from __future__ import annotations

import math

import numpy as np
import pytest

from logsieve.llm.whitening import fit, whitened_embeddings, whole_vectors

COLUMNS = "vec_id bigint, embedding array<float>, label int"


def embeddings(spark, path, rows) -> str:
    spark.createDataFrame([(i, v, None) for i, v in rows], COLUMNS).repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def test_whitening_equals_an_eigendecomposition(spark, tmp_path):
    rng = np.random.default_rng(3)
    # Dimensions from very strong to very weak, two of them nearly alike, one constant.
    data = rng.normal(size=(300, 12)) * np.logspace(2, -2, 12) + rng.normal(size=12)
    data[:, 5] = data[:, 4] + rng.normal(size=300) * 0.002
    data[:, 7] = 0.25
    data = data.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(7, data[7].tolist())]
    odd = [(900, None), (901, []), (902, [None] + [0.0] * 11), (903, [math.nan] + [0.0] * 11), (904, [math.inf] * 12), (905, [1.0])]
    got = whitened_embeddings(spark, embeddings(spark, tmp_path, rows + odd)).collect()

    x = np.floor(1024 * np.array([v for _, v in rows]).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov((x - x.mean(0)).T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - x.mean(0)) @ directions[:, :8] / np.sqrt(values[:8])
    assert len(got) == 8 * len(rows)
    by_place = {(r.vec_id, r.component): r for r in got}
    mine = np.array([[by_place[i, k + 1].whitened for k in range(8)] for i, _ in rows])
    assert np.allclose(np.abs(mine), np.abs(want), atol=1e-6) and np.allclose(np.abs((mine * want).mean(0)), 1)
    for r in got:
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum()) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-6)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(i, [3.0, 4.0]) for i in range(5)]])
def test_vectors_that_do_not_vary_have_no_components(spark, tmp_path, rows):
    assert whitened_embeddings(spark, embeddings(spark, tmp_path, rows)).collect() == []


def test_fewer_vectors_than_dimensions(spark):
    rows = [(0, [1.0, 0.0, 5.0, 2.0], 0), (1, [2.0, 1.0, 5.0, 2.0], 0), (2, [0.0, 4.0, 5.0, 1.0], 0)]
    model = fit(whole_vectors(spark.createDataFrame(rows, COLUMNS)))
    assert len(model.variances) == 2
    x = 1024 * np.array([r[1] for r in rows])
    assert model.variances == pytest.approx(np.linalg.eigvalsh(np.cov(x.T, bias=True))[:1:-1])
