"""Whitening against a plain eigendecomposition, on small made-up vectors."""

import math

import numpy as np
import pytest

from landml.llm.spectrum import Spectrum
from landml.llm.whitening import Centre, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string, x int"


def made_up_vectors():
    draw = np.random.default_rng(8)
    vectors = (draw.standard_normal((400, 12)) * np.linspace(3, 0.2, 12) @ draw.standard_normal((12, 12))).astype(np.float32)
    return np.concatenate([vectors, vectors[:50], vectors[:1].repeat(300, axis=0)])


@pytest.mark.parametrize("kind", ["random", "repeated", "flat"])
def test_rank_one_updates_follow_the_scatter(kind):
    draw = np.random.default_rng(2)
    rows = {
        "random": draw.standard_normal((300, 10)) * 50,
        "repeated": draw.integers(-2, 3, (4, 10)).repeat(20, axis=0).astype(float),
        "flat": draw.standard_normal((60, 2)) @ draw.standard_normal((2, 10)),
    }[kind]
    parts = [Spectrum(10) for _ in range(3)]
    for i, row in enumerate(rows):
        parts[i % 2].add(row)
    for other in parts[1:]:
        parts[0].merge(other)
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    got = parts[0]
    assert got.n == len(rows) and np.allclose(got.mean, rows.mean(axis=0))
    assert np.allclose(got.vectors.T @ got.vectors, np.eye(10), atol=1e-9)
    assert np.allclose(got.vectors * got.values @ got.vectors.T, scatter, atol=1e-7 * scatter.max())


def test_whitened_vectors_equal_a_plain_eigendecomposition(spark):
    vectors = made_up_vectors()
    rows = [(i, v.tolist(), "a", i) for i, v in enumerate(vectors)]
    odd = [None, [None] * 12, [1.0] * 11 + [float("nan")], [math.inf] * 12, [1.0], []]
    rows += [(None if i == 0 else 5_000 + i, v, "b", 0) for i, v in enumerate(odd)]
    got = {}
    for r in whiten(spark.createDataFrame(rows, SCHEMA).repartition(7), components=5).collect():
        got[r.vec_id, r.component] = r
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 5 * len(vectors)
    for k in range(1, 6):
        all_ = np.array([got[i, k].whitened for i in range(len(x))])
        exact = (n * x - sums) / n @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(all_, exact * np.sign(exact[0] * all_[0]), atol=1e-8)
        assert math.isclose(got[0, k].explained, values[-k] / values.sum(), rel_tol=1e-9)
    assert all(r.n == n and 0 <= r.identity_error < 1e-9 for r in got.values())
    assert [got[i, 1].deviation for i in range(len(x))] == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_tables_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "a", 0), (2, [1.0, 2.0], "a", 0)], SCHEMA)
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).count() == 0
    line = whiten(same.unionByName(spark.createDataFrame([(3, [2.0, 3.0], "a", 0), (3, [2.0, 3.0], "a", 0)], SCHEMA))).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in line) == [(1, 1, 1), (2, 1, 1), (3, 1, 1), (3, 1, 1)]


def test_deviations_beyond_64_bits_are_null():
    centre = Centre([1 << 40, 0], 1 << 20)
    assert centre.deviations(np.array([[1, 2], [1 << 45, 0]])).to_pylist() == [5 << 40, None]
