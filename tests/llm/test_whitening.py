"""Whitened vectors against numpy's own eigenvectors, and odd inputs."""

import os

import numpy as np
import pytest

from eventlens.llm import whitening
from eventlens.llm.bidiagonal import principal_axes

rng = np.random.default_rng(3)
TURN = np.linalg.qr(rng.normal(size=(30, 30)))[0]
MATRICES = {
    "random": rng.normal(size=(40, 40)),
    "equal values": (TURN * np.repeat([3.0, 2.0, 1.0], 10)) @ TURN.T,
    "diagonal": np.diag(np.arange(1.0, 31)),
    "identity": np.eye(20),
    "few directions": np.vstack([rng.normal(size=(5, 20)), np.zeros((15, 20))]),
    "wide range": rng.normal(size=(30, 30)) * 10.0 ** -np.arange(30),
    "one cell": np.array([[2.0]]),
    "zero": np.zeros((6, 6)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_principal_axes(name):
    a = MATRICES[name]
    squares, axes = principal_axes(a, 12)
    expected = np.linalg.svd(a)[1][:12] ** 2
    assert len(squares) == min((expected > expected.max() * 1e-26).sum(), 12)
    np.testing.assert_allclose(squares, expected[:len(squares)], rtol=1e-12)
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(squares)), atol=1e-10)
    np.testing.assert_allclose(a.T @ (a @ axes), axes * squares, atol=1e-12 * expected.max(initial=0))


def write(spark, folder, rows):
    schema = "label int, vec_id bigint, embedding array<float>, vector string, weights int, place int, deviation int"
    spark.createDataFrame([(0, i, v, "v", 1, 1, 1) for i, v in rows], schema).write.parquet(f"{folder}/embeddings.parquet")


def test_whitened_embeddings_match_numpy(spark, scratch):
    vectors = (rng.normal(size=(300, 24)) * np.linspace(1, 4, 24)).astype(np.float32).tolist()
    rows = [*enumerate(vectors), *((1000 + i, vectors[0]) for i in range(200)), (7, vectors[1]),  # copies, a repeated id
            (2000, None), (2001, [None, *vectors[2][1:]]), (2002, [float("nan"), *vectors[2][1:]]),
            (2003, [float("-inf"), *vectors[2][1:]])]
    write(spark, scratch, rows)
    found = whitening.whitened_embeddings(spark, scratch).toPandas()
    whole = np.floor(64 * np.array(vectors, dtype=np.float64)).astype(np.int64) + 1_000_000
    fitted = np.unique(whole, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(found) == 501 * 16 and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    for i in (0, 5, 299):
        mine = found[found["vec_id"] == i].sort_values("component")
        expected = (whole[i] - sums / n) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
        np.testing.assert_allclose(np.abs(mine["whitened"]), np.abs(expected), rtol=1e-6, atol=1e-6)
        np.testing.assert_allclose(mine["explained"], values[::-1][:16] / values.sum(), rtol=1e-9)
        assert set(mine["deviation"]) == {sum((n * int(x) - int(s)) ** 2 for x, s in zip(whole[i], sums))}


def test_few_or_no_vectors(spark, scratch):
    for name, rows, expected in [
        ("none", [], 0), ("null", [(1, None)], 0), ("one", [(1, [1.0, 2.0]), (2, [1.0, 2.0])], 0),
        ("two", [(1, [1.0, 2.0]), (2, [3.0, 2.0])], 2), ("lengths", [(1, [1.0]), (2, [3.0, 2.0]), (3, [])], 6),
    ]:
        write(spark, os.path.join(scratch, name), rows)
        assert whitening.whitened_embeddings(spark, os.path.join(scratch, name)).count() == expected, name


def test_deviation_beyond_64_bits_is_null(spark):
    vectors = spark.createDataFrame([(1, [10 ** 12]), (2, [0]), (3, [1])], "vec_id bigint, vector array<bigint>")
    found = whitening.whiten(vectors, whitening.fit(vectors.select("vector"))).collect()
    assert {r.vec_id: r.deviation is None for r in found} == {1: True, 2: True, 3: True}
    assert all(len(r.whitened) == 1 for r in found)
