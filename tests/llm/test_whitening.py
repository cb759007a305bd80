"""Whitening against numpy's own eigenvectors and exact whole numbers."""

import math

import numpy as np
import pytest

from mercato.llm.whitening import polar_factor, principal_components, whitened_components


def matrix_with(values: list[float], seed: int = 3) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))[0]
    return turn * np.array(values, float) @ turn.T


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1e6, 1, 1e-3], [3.0], [7, 7, 7], [2, 2, 1, 1, 0], [0, 0], list(range(1, 90)), [1e9, *[1 + k / 100 for k in range(40)]]])
def test_components_are_eigenvectors(values):
    a = matrix_with(values)
    got, vectors = principal_components(a)
    assert np.allclose(got, sorted(values, reverse=True), rtol=1e-12, atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.linalg.norm(a @ vectors - vectors * got) <= 1e-13 * len(values) * max(1e-300, *values) + 1e-300


def test_polar_factor_of_a_symmetric_matrix_is_its_sign():
    assert np.allclose(polar_factor(matrix_with([4, 1e-6, -2, -1e-9])), matrix_with([1, 1, -1, -1]), atol=1e-6)


def test_rows_are_whitened_exactly(spark):
    rng = np.random.default_rng(1)
    data = (rng.standard_normal((400, 12)) * np.linspace(1, 3, 12)).astype(np.float32).astype(float)
    rows = [(n, r.tolist(), "x") for n, r in enumerate(data)]
    odd = [(900, None, "x"), (901, [*data[0][:-1].tolist(), None], "x"), (902, [math.nan] * 12, "x"), (903, [math.inf] * 12, "x"), (904, [], "x"), (0, rows[0][1], None), (None, rows[1][1], None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened string").repartition(5)
    got = whitened_components(vectors).collect()
    x = np.floor(1024 * np.concatenate([data, data[:2]])).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    assert got[0].identity_error < 1e-9
    own = {(r.vec_id, r.component): r for r in got}
    for k in range(1, 9):
        white = (x - sums / n) @ axes[:, -k] / math.sqrt(values[-k])
        sign = np.sign(white[5] * own[5, k].whitened)
        for v in range(400):
            r = own[v, k]
            assert r.whitened == pytest.approx(sign * white[v], abs=1e-9)
            assert r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[v], sums))
            assert r.explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)


def test_large_entries_and_tables_without_variance(spark):
    make = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = whitened_components(make([(1, [1e6, 0.0]), (2, [-1e6, 0.5]), (3, [5.0, 0.0])])).where("component = 1").collect()
    x = {1: (1_024_100_000, 100_000), 2: (-1_023_900_000, 100_512), 3: (105_120, 100_000)}
    sums = [sum(c) for c in zip(*x.values())]
    assert {r.vec_id: int(r.deviation) for r in got} == {k: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for k, v in x.items()}
    assert whitened_components(make([])).collect() == []
    assert whitened_components(make([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    assert whitened_components(make([(1, None)])).columns == whitened_components(make([(1, [1.0]), (2, [2.0])])).columns
