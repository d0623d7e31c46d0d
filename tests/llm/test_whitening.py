"""Whitening against NumPy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from vendra.llm import jobs, whitening
from vendra.llm.staging import staged


@pytest.mark.parametrize("rows, size", [(5, 1), (9, 2), (200, 7), (400, 64), (30, 65), (1, 3)])
def test_principal_axes(rows, size):
    rand = np.random.default_rng(rows)
    values = rand.normal(size=(rows, size)) @ rand.normal(size=(size, size)) * np.logspace(0, -4, size)
    centred = values - values.mean(0)
    matrix = centred.T @ centred / rows
    variances, axes = whitening.principal_axes(matrix)
    assert len(variances) == min(rows - 1, size)
    assert np.allclose(variances, np.linalg.eigvalsh(matrix)[::-1][:len(variances)], rtol=1e-9, atol=1e-14 * np.trace(matrix))
    assert np.allclose(axes.T @ axes, np.eye(len(variances)), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * variances, atol=1e-12 * np.trace(matrix))


def job_rows(spark, tmp_path, vectors):
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>, label int, vector string")
    table.repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    return jobs.whitened_vectors(spark, str(tmp_path)).collect()


def test_whitened_vectors(spark, tmp_path):
    rand = np.random.default_rng(1)
    good = (rand.normal(size=(60, 10)) @ rand.normal(size=(10, 10))).astype(np.float32)
    odd = [None, [], [None] * 10, [float("nan")] * 10, [float("inf")] + [0.0] * 9, [1.0] * 9, [1e30] * 10]
    rows = job_rows(spark, tmp_path, [*good.tolist(), good[0].tolist(), *odd])
    steps = np.floor(np.vstack([good, good[:1]]).astype(float) * 1024).astype(np.int64) + 100000
    n, total = len(steps), steps.sum(0)
    centred = steps - total / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    assert len(rows) == 8 * n
    signs = {r.component: np.sign(r.whitened * expected[0, r.component - 1]) for r in rows if r.vec_id == 0}
    for r in rows:
        assert (r.n, r.deviation) == (n, ((n * steps[r.vec_id] - total) ** 2).sum())
        assert r.whitened * signs[r.component] == pytest.approx(expected[r.vec_id, r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 4, [None, []]])
def test_vectors_that_do_not_vary_have_no_rows(spark, tmp_path, vectors):
    assert job_rows(spark, tmp_path, vectors) == []


def test_fewer_directions_than_components(spark):
    table = staged(spark.createDataFrame([([float(i), 2.0 * i, 1.0],) for i in range(9)], "vector array<double>"))
    fitted = whitening.fit(table)
    whitened = fitted.apply(table, 8)
    assert {len(r.whitened) for r in whitened.collect()} == {1}
    assert whitening.identity_error(whitened, 1) < 1e-12
