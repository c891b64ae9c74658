"""Whitened vectors against a decomposition of the whole covariance."""

import numpy as np
import pytest

from teuflow.llm.whitening import bidiagonalise, on_grid, whiten_vectors

VECTORS = "vec_id bigint, embedding array<float>, n int, x string"


def test_whitening_equals_the_covariance_decomposition(spark):
    rng = np.random.default_rng(1)
    data = (rng.standard_normal((400, 12)) * np.linspace(0.2, 2, 12) + 3).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    rows += [(None, data[0].tolist()), (5, data[7].tolist()), (900, None), (901, []), (902, [1.0]), (903, [None] * 12),
             (904, [float("nan")] * 12), (905, [float("inf")] + [0.0] * 11)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS).repartition(5)
    found = whiten_vectors(on_grid(frame), components=6, width=5).toPandas()
    x = np.array([[int(np.floor(64 * np.float64(c))) + 1000000 for c in v] for _, v in rows[:402]])
    n, values, axes = len(x), *np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 402 * 6 and set(found.n) == {n} and found.identity_error.max() < 1e-10
    shares = found.groupby("component").explained.agg(["min", "max"])
    assert np.allclose(shares["min"], values[::-1][:6] / values.sum(), rtol=1e-10) and (shares["min"] == shares["max"]).all()
    alone = found[found.vec_id == 8].sort_values("component")
    centred = x[8] - x.mean(0)
    assert np.allclose(abs(alone.whitened), abs(centred @ axes[:, ::-1][:, :6]) / np.sqrt(values[::-1][:6]), atol=1e-9)
    assert set(alone.deviation) == {int(((n * x[8] - x.sum(0)) ** 2).sum())}
    assert len(found[found.vec_id.isna()]) == 6 and len(found[found.vec_id == 5]) == 12


def test_directions_without_variance_have_no_component(spark):
    rng = np.random.default_rng(2)
    flat = rng.standard_normal((50, 2)) @ rng.integers(-3, 4, (2, 8))
    whole = [(k, [int(c) for c in np.rint(v * 0) + np.rint(v[:1] * 50)]) for k, v in enumerate(flat)]
    found = whiten_vectors(spark.createDataFrame(whole, "vec_id bigint, x array<bigint>")).toPandas()
    assert set(found.component) == {1} and abs(found.explained - 1).max() < 1e-12
    same = spark.createDataFrame([(1, [4, 5]), (2, [4, 5])], "vec_id bigint, x array<bigint>")
    assert whiten_vectors(same).isEmpty() and whiten_vectors(same.limit(1)).isEmpty() and whiten_vectors(same.limit(0)).isEmpty()


@pytest.mark.parametrize("width", [1, 4, 40])
def test_bidiagonalisation_with_repeated_and_missing_directions(width):
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.standard_normal((20, 20)))[0]
    size = np.array([9, 9, 9, 5, 5, 3, 2, 1, 1, 0.5, 0.1, *[0] * 9])
    rows = (np.linalg.qr(rng.standard_normal((60, 20)))[0] * size) @ turn.T
    axes, squares = bidiagonalise(lambda v: rows.T @ (rows @ v), 20, width, 0)
    assert np.allclose(np.sort(squares)[::-1][:11], size[:11] ** 2, atol=1e-8)
    assert np.allclose(((rows @ axes[:, :11]) ** 2).sum(0), squares[:11], atol=1e-8)
