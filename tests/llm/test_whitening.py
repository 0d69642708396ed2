"""Whitening against the eigenvectors of the covariance matrix, on made-up vectors."""

import numpy as np
import pytest

from runaudit.llm import whitening as W


def spread_out(n, size, seed=1):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, size)) * np.geomspace(1, 0.05, size)) @ np.linalg.qr(rng.normal(size=(size, size)))[0]


def frame(spark, rows):
    return spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")


@pytest.mark.parametrize("offset", [0, 1e5])
def test_same_components_as_the_covariance(spark, offset):
    made = spread_out(3000, 24) + offset
    found = W.fit(W.usable(frame(spark, made.tolist()).repartition(5), "embedding"))
    values, vectors = np.linalg.eigh(np.cov(made.T, bias=True))
    assert np.allclose(found.variances, values[::-1][:8], rtol=1e-9)
    assert np.allclose(found.explained, values[::-1][:8] / values.sum(), rtol=1e-9)
    assert np.allclose(np.abs((found.directions * vectors[:, ::-1][:, :8]).sum(0)), 1, rtol=1e-9)
    white = found.apply(made)
    assert np.allclose(np.cov(white.T, bias=True), np.eye(8), atol=1e-9)


def test_tiny_spreads_keep_their_digits(spark):
    # a covariance has no digits left for a spread of 1e-9
    rng = np.random.default_rng(2)
    made = rng.normal(size=(2000, 3)) * [1, 1e-4, 1e-9]
    found = W.fit(W.usable(frame(spark, made.tolist()), "embedding"))
    want = np.linalg.svd(made - made.mean(0))[1] / np.sqrt(len(made))
    assert np.allclose(np.sqrt(found.variances), want, rtol=1e-5)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    same = [[1.0, 2.0, 3.0]] * 5
    for rows, live in (([[1.0, 0.0, 7.0], [2.0, 0.0, 7.0], [4.0, 0.0, 7.0]], 1), (same, 0), (same[:1], 0)):
        rows = rows + [None, [], [nan, 1.0, 1.0], [inf, 1.0, 1.0], [None, 1.0, 1.0]]
        found = W.fit(usable := W.usable(frame(spark, rows), "embedding"))
        assert found.n == len(rows) - 5 and (found.variances > 0).sum() == live
        assert W.identity_error(usable, found) < 1e-9
    assert W.fit(W.usable(frame(spark, []), "embedding")) is None
    assert W.usable(frame(spark, [[1.0], [2.0], [1.0, 2.0], [3.0, 4.0], [1.0]][:4]), "embedding").count() == 2


def test_whitened_embeddings(spark, tmp_path):
    made = [v.tolist() for v in spread_out(300, 12) * 3] + [None, [float("nan")] * 12]
    rows = [(i if i else None, v, 1) for i, v in enumerate(made)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, v int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = W.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(1024 * np.array(made[:300], np.float32).astype(float)).astype(int) + 100_000
    deviation = ((300 * x - x.sum(0)) ** 2).sum(1)
    assert len(got) == 300 * 8 and got["identity_error"].max() < 1e-9 and set(got["n"]) == {300}
    assert {(r.vec_id, r.deviation) for r in got.dropna().itertuples()} == {(i, deviation[i]) for i in range(1, 300)}
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    white = got.dropna().pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(white), np.abs(want[1:]), atol=1e-8)


def test_deviations_are_exact_or_missing():
    whitening = W.Whitening(3, np.array([6.0]), *[np.zeros(0)] * 3)
    assert W.deviations(np.array([[1.0], [4.0], [2.0**40]]), whitening) == [9, 36, None]
