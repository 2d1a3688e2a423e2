"""Refined eigenvectors and whitening of small made-up vectors."""

from fractions import Fraction

import numpy as np
import pytest

from roofatlas.llm import whitening


def rotation(n, seed):
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(n, n)).astype(np.longdouble).astype("float64"))[0]


@pytest.mark.parametrize(
    "values",
    [
        [5, 4, 3, 2, 1],
        [1, 1, 1, 1],
        [9, 3, 3, 3, 1, 0],
        [2, 1 + 3e-9, 1 + 1e-9, 1, 1 - 2e-9, 0.5],  # too close for single precision
        [1e6, 1, 1e-3, 1e-6],
        [7],
        [0, 0],
        list(np.linspace(1, 2, 60)),
    ],
)
def test_eigenvectors_are_exact_also_in_clusters(values):
    values = np.array(values, "float64")
    q = rotation(len(values), 1).astype(np.longdouble)
    q = q @ (1.5 * np.eye(len(q)) - 0.5 * q.T @ q)  # orthogonal beyond double precision
    a = (q * values) @ q.T
    found, x = whitening.eigen(a)
    size = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-15 * len(q) * size
    assert np.abs(x.T @ x - np.eye(len(x))).max() < 1e-14
    assert np.abs(a @ x - x * found).max() <= 1e-15 * len(q) * size
    for k, v in enumerate(np.sort(values)[::-1]):
        gap = np.sort(np.abs(values - v))[1:2].min(initial=size) / size
        if gap > 0:  # a simple eigenvalue has one direction, as certain as its distance to the others
            true = q[:, np.argmin(np.abs(values - v))]
            assert min(np.abs(x[:, k] - true).max(), np.abs(x[:, k] + true).max()) < 1e-15 + 1e-17 / gap


def vectors_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, vector string")


def test_statistics_count_distinct_vectors_exactly(spark, tmp_path):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 6)) * [4, 3, 2, 1, 0.5, 0.1]
    rows = [(k, [float(c) for c in v], 0, "x") for k, v in enumerate(base)]
    rows += [(k, rows[0][1], 0, "x") for k in range(100, 160)]  # copies of one vector
    rows += [(900, None, 0, "x"), (901, [1.0, None], 0, "x"), (902, [1.0, float("nan")], 0, "x"), (903, [float("inf")] * 6, 0, "x")]
    vectors_of(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitening.whitened_vectors(spark, str(tmp_path)).collect()

    x = np.floor(256 * base.astype("float32").astype("float64")).astype(int)
    n, sums = 40, x.sum(0)
    values, q = np.linalg.eigh(np.cov(x.T, bias=True))
    values, q = values[::-1], q[:, ::-1]
    assert sorted((r.vec_id, r.component) for r in got) == sorted((k, c) for k in [*range(40), *range(100, 160)] for c in (1, 2, 3, 4))
    for c in range(4):
        rows_of = {r.vec_id: r for r in got if r.component == c + 1}
        expected = (x - sums / n) @ q[:, c] / np.sqrt(values[c])
        found = np.array([rows_of[k].whitened for k in range(40)])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-10
        assert rows_of[130].whitened == rows_of[0].whitened
        assert abs(rows_of[0].explained - values[c] / values.sum()) < 1e-12
    exact = lambda v: int(sum((n * Fraction(int(c)) - int(s)) ** 2 for c, s in zip(v, sums)))
    assert all(r.deviation == exact(x[r.vec_id]) and r.n == n for r in got if r.vec_id < 40)
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-10


def test_odd_tables(spark, tmp_path):
    def run(name, rows):
        vectors_of(spark, rows).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        return sorted(whitening.whitened_vectors(spark, str(tmp_path / name)).collect())

    assert run("none", []) == [] and run("null", [(1, None, 0, "x")]) == []
    assert [r[1:] for r in run("one", [(1, [2.0, 3.0], 0, "x"), (2, [2.0, 3.0], 0, "x")])] == [(c, 1, 0, None, None, None) for c in (1, 2, 1, 2)]
    line = run("short", [(1, [1.0, 0.0], 0, "x"), (2, [1.0], 0, "x"), (3, [3.0], 0, "x")])
    assert [(r.vec_id, r.component, r.n, r.deviation) for r in line] == [(v, c, 2, 512**2) for v in (1, 2, 3) for c in (1, 2)]
    assert [abs(r.whitened) for r in line[::2]] == [1, 1, 1] and {r.whitened for r in line[1::2]} == {None}
    huge = run("huge", [(1, [1e30, 0.0], 0, "x"), (2, [-1e30, 0.0], 0, "x"), (3, [0.0, 1.0], 0, "x")])
    assert len(huge) == 6 and huge[0].deviation is None
