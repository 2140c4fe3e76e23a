import numpy as np
import pytest

from mallpulse.llm.whitening import bidiagonalise, whiten


def made_up(seed, n, spread):
    """Made-up vectors far from the origin, with the given deviation in each of some hidden directions."""
    rng = np.random.default_rng(seed)
    turn = np.linalg.qr(rng.standard_normal((len(spread), len(spread))))[0]
    return np.floor(rng.standard_normal((n, len(spread))) * spread @ turn).astype(np.int64) + 100_000


def exact(x):
    """Variances, falling, and components by a direct method."""
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return centred, values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("seed,spread,wanted", [
    (1, np.linspace(200, 150, 12), 8), (2, np.geomspace(1e5, 5, 20), 8), (3, np.full(10, 90.0), 4), (4, [500.0, 300, 20], 8)])
def test_equals_a_direct_eigendecomposition(spark, seed, spread, wanted):
    x = made_up(seed, 400, np.array(spread))
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, vector array<long>").repartition(3)
    got = sorted(whiten(table, wanted).collect())
    centred, values, vectors = exact(x)
    kept = min(wanted, len(spread))
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(400) for c in range(1, kept + 1)]
    want = centred @ vectors[:, :kept] / np.sqrt(values[:kept])
    result = np.array([r.whitened for r in got]).reshape(400, kept)
    result *= np.sign((result * want).sum(axis=0))
    np.testing.assert_allclose(result, want, atol=1e-9)
    np.testing.assert_allclose([r.explained for r in got[:kept]], values[:kept] / values.sum(), rtol=1e-12)
    assert [r.deviation for r in got[::kept]] == [int(((400 * row - x.sum(axis=0)) ** 2).sum()) for row in x]
    assert {r.n for r in got} == {400} and max(r.identity_error for r in got) < 1e-9


def test_repeated_values_and_missing_directions():
    x = np.vstack([np.diag(d) for d in ([3.0, 3, 3, 2, 0, 0], [3.0, 3, 3, 2, 0, 0])])
    values, vectors = bidiagonalise(lambda v, w: (x.T @ (x @ v), (x @ w).T @ (x @ v)), 6, np.square(x).sum(), 4)
    np.testing.assert_allclose(values, np.sqrt(2) * np.array([3, 3, 3, 2]), rtol=1e-12)
    np.testing.assert_allclose(np.linalg.norm(x @ vectors, axis=0), values, rtol=1e-12)


def test_unusable_vectors(spark):
    rows = [(1, [1.0, 5.0]), (1, [1.0, 5.0]), (None, [3.0, 5.0]), (4, None), (5, [1.0, None]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, []), (9, [1.0])]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id int, vector array<double>, x string, n int")
    got = whiten(table).collect()
    assert sorted((r.vec_id or 0, r.component, r.n, r.deviation, round(abs(r.whitened), 6)) for r in got) == [
        (0, 1, 3, 16, 1.414214), (1, 1, 3, 4, .707107), (1, 1, 3, 4, .707107)]
    assert whiten(table.limit(0)).collect() == []
    assert whiten(table.where("vec_id = 1")).collect() == []
