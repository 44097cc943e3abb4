import numpy as np
import pytest

from strata.llm import whitening
from strata.llm.jobs import whiten_embeddings


@pytest.mark.parametrize("spectrum", [[3.0], [2.0, 2, 2], [5, 5, 1, 1, 0], [1, 1e-7, 1e-14], [0.0, 0], np.geomspace(1, 1e-6, 48).tolist()])
def test_components_match_an_eigensolver(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum), len(spectrum))))[0]
    matrix = turn * spectrum @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, axes = whitening.principal_components(matrix)
    size = max(spectrum)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], rtol=0, atol=1e-14 * size)
    assert np.allclose(matrix @ axes, axes * values, rtol=0, atol=1e-13 * size)
    assert np.allclose(axes.T @ axes, np.eye(len(spectrum)), rtol=0, atol=1e-13)


def test_a_shift_that_meets_an_eigenvalue_moves_on():
    assert np.allclose(whitening.principal_components(np.diag([1.0, 2, 3]))[0], [3, 2, 1])


def test_whitened_vectors_match_a_direct_computation(spark, data_root):
    folder = str(data_root / "sf0.001")
    vectors = {r.vec_id: np.array(r.embedding, np.float64) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    whole = np.floor(64 * np.array(list(vectors.values()))).astype(np.int64) + 1_000_000
    n, sums = len(whole), whole.sum(axis=0)
    centred = whole - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes / np.sqrt(values)
    place, flips = {v: i for i, v in enumerate(vectors)}, {}
    out = whiten_embeddings(spark, folder).collect()
    assert len(out) == 32 * n and {r.component for r in out} == set(range(1, 33))
    for r in out:
        i, k = place[r.vec_id], r.component - 1
        flip = flips.setdefault(k, np.sign(expected[i, k] * r.whitened))
        assert r.whitened * flip == pytest.approx(expected[i, k], abs=1e-8)
        assert r.n == n and r.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(whole[i], sums, strict=True))
        assert r.explained == pytest.approx(values[k] / values.sum()) and r.identity_error < 1e-9


def test_odd_vectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    good = [[float(x) for x in rng.standard_normal(3)] + [1.0] for _ in range(20)]
    rows = [(i, v, "own") for i, v in enumerate([*good, good[0], None, [], [1.0, None, 0.0, 1.0], [float("nan")] * 4, [float("inf")] * 4, [1.0, 2.0]])]
    table = spark.createDataFrame([*rows, (None, good[1], None)], "vec_id long, embedding array<float>, whitened string").repartition(3)
    model = whitening.fit_whitening(table, "embedding")
    assert model.count == 22 and len(model.sums) == 4
    out = whitening.whiten(table, "embedding", model, 4, "parts").collect()
    assert len(out) == 22 and {r.whitened for r in out} == {"own", None}
    parts = np.array([r.parts[:3] for r in out])
    assert np.allclose(np.cov(parts.T, bias=True), np.eye(3), atol=1e-9)
    assert all(r.parts[3] is None for r in out)  # all vectors agree in one direction
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whiten_embeddings(spark, str(tmp_path)).count() == 22 * 4
    table.where("vec_id < 0").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whiten_embeddings(spark, f"{tmp_path}/none").count() == 0
