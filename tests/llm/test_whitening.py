"""Whitening against numpy's eigenvectors, on vectors made up for the tests."""

import numpy as np
import pytest

from parcel_audit.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n long"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 7) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_whitened_values_and_deviations(spark):
    pick = np.random.default_rng(2)
    vectors = (pick.normal(size=(400, 6)) @ pick.normal(size=(6, 6)) / 8).astype(np.float32).tolist()
    odd = [None, [], [1.0, 2.0], [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]]]
    vectors += vectors[:5]
    data = frame(spark, vectors + odd)
    model = whitening.fit(data, components=4)
    x = np.floor(np.array(vectors) * 1024).astype(np.int64) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert model.n == len(vectors)
    assert model.sums.tolist() == x.sum(axis=0).tolist()
    assert model.eigenvalues == pytest.approx(values[::-1][:4], rel=1e-12)
    assert model.trace == pytest.approx(values.sum(), rel=1e-12)
    expected = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = whitening.whiten(data, model).collect()
    assert len(got) == 4 * len(vectors)
    white = np.zeros_like(expected)
    for r in got:
        white[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == int(((len(vectors) * x[r["vec_id"]] - x.sum(axis=0)) ** 2).sum())
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)
    assert np.allclose(np.abs((white * expected).mean(axis=0)), 1)  # one sign for a whole component
    assert whitening.identity_error(data, model) < 1e-12


def test_dependent_dimensions_give_fewer_components(spark):
    data = frame(spark, [[float(i), 2.0 * i, 0.5] for i in range(20)])
    model = whitening.fit(data)
    assert len(model.eigenvalues) == 1
    assert {r["component"] for r in whitening.whiten(data, model).collect()} == {1}
    assert whitening.identity_error(data, model) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[None, None]]])
def test_nothing_to_whiten(spark, vectors):
    data = frame(spark, vectors)
    assert whitening.whiten(data, whitening.fit(data)).collect() == []


def test_small_eigenvalues_keep_their_accuracy():
    pick = np.random.default_rng(4)
    turned, _ = np.linalg.qr(pick.normal(size=(8, 8)))
    values = 10.0 ** -np.arange(8)
    found, directions = whitening.jacobi(whitening.cholesky((turned * values) @ turned.T))
    assert found == pytest.approx(values, rel=1e-7)
    assert np.allclose(directions.T @ directions, np.eye(8), atol=1e-12)


def test_all_embeddings(spark, documents_dir):
    rows = spark.read.parquet(f"{documents_dir}/embeddings.parquet").count()
    found = whitening.whitened_embeddings(spark, documents_dir).toPandas()
    assert len(found) == rows * 8
    assert found["identity_error"].max() < 1e-9
    assert found.groupby("component")["whitened"].var(ddof=0).to_numpy() == pytest.approx(np.ones(8))
    assert found.drop_duplicates("component")["explained"].is_monotonic_decreasing
