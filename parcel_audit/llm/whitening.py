"""Whitening of embeddings by a pivoted Cholesky factor and one-sided Jacobi rotations.

Entries become whole numbers first, so the sums that the covariance is made of are
the same whatever the partitions and retries. They are gathered in Spark; the
driver sees only one number for each pair of dimensions.

The covariance V is factored as L L' with pivoting, which also tells its rank.
Rotations applied to the columns of L make them orthogonal. Then L = U S up to a
rotation, so the squared column norms are the eigenvalues of V and the normalised
columns its eigenvectors. Small eigenvalues keep their relative accuracy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm.tables import table

COMPONENTS = 8
STEPS = 1024  # of an entry to one unit
OFFSET = 100_000
SWEEPS = 60  # over all pairs of columns; ten are usual
LARGEST = float(2**63)


def whole_vectors(vectors: pd.Series, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those as whole numbers: floor(STEPS * entry) + OFFSET."""
    fits = np.array([v is not None and len(v) == size for v in vectors], bool)
    kept = vectors[fits]
    entries = np.array([np.asarray(v, np.float64) for v in kept], np.float64).reshape(len(kept), size)
    finite = np.isfinite(entries).all(axis=1)
    fits[fits] = finite
    return fits, np.floor(entries[finite] * STEPS).astype(np.int64) + OFFSET


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with as many columns as the rank, L L' = matrix; rows are in the matrix's own order."""
    left = matrix.copy()
    columns = []
    smallest = len(matrix) * np.finfo(float).eps * left.diagonal().max(initial=0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(left.diagonal()))
        if left[pivot, pivot] <= smallest:
            break
        columns.append(left[:, pivot] / np.sqrt(left[pivot, pivot]))
        left -= np.outer(columns[-1], columns[-1])
        left[pivot, :] = left[:, pivot] = 0
    return np.array(columns).reshape(-1, len(matrix)).T


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of factor factor', falling, and their unit eigenvectors as columns."""
    columns = factor.T.copy()  # one row for each column, next to each other in memory
    orthogonal = factor.shape[0] * np.finfo(float).eps  # what rounding leaves of a product of orthogonal unit vectors
    for _ in range(SWEEPS):
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= orthogonal * np.sqrt(aa * bb):
                    continue
                turned = True
                zeta = (bb - aa) / (2 * ab)
                tangent = np.copysign(1, zeta) / (abs(zeta) + np.hypot(1, zeta))
                cosine = 1 / np.hypot(1, tangent)
                columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
        if not turned:
            break
    norms = np.sqrt((columns**2).sum(axis=1))
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, (columns[order] / norms[order, None]).T


@dataclass
class Whitening:
    """Turns vectors into uncorrelated components of variance 1."""

    n: int
    sums: np.ndarray  # by dimension
    trace: float
    eigenvalues: np.ndarray
    directions: np.ndarray  # a column for each component

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n times each vector's distance from the mean, by dimension, in whole numbers."""
        return self.n * x - self.sums

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n @ self.directions / np.sqrt(self.eigenvalues)


def _total(vectors: DataFrame, size: int, numbers: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all usable vectors of the `numbers` that a batch of them gives."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            own = numbers(whole_vectors(batch["vector"], size)[1])
            total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    sums = vectors.mapInPandas(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("at")["value"].to_numpy()


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from all usable vectors; None if there are none or they have no entries.

    Usable are vectors without null or non-finite entries, of the length that most have.
    """
    vectors = vectors.select(F.col(f"`{vector}`").alias("vector")).where("vector is not null")
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    if not size:
        return None
    *sums, n = _total(vectors, size, lambda x: np.append(x.sum(axis=0), len(x)), "long").tolist()
    if not n:
        return None
    near = np.array([round(s / n) for s in sums])
    upper = np.triu_indices(size)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - near).astype(np.float64)  # whole numbers, so that these products are exact
        return (centred.T @ centred)[upper]

    covariance = np.zeros((size, size))
    covariance[upper] = _total(vectors, size, products, "double") / n
    covariance = covariance + np.triu(covariance, 1).T
    rest = np.array([s - n * int(m) for s, m in zip(sums, near, strict=True)]) / n  # what `near` is off the mean
    covariance -= np.outer(rest, rest)
    eigenvalues, directions = jacobi(cholesky(covariance))
    return Whitening(n, np.array(sums), float(covariance.trace()), eigenvalues[:components], directions[:, :components])


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of all whitened vectors is from the identity, at its worst entry."""

    def moments(x: np.ndarray) -> np.ndarray:
        white = model(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    k = len(model.eigenvalues)
    rows = vectors.select(F.col(f"`{vector}`").alias("vector")).where("vector is not null")
    found = _total(rows, len(model.sums), moments, "double") / model.n
    return float(abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, model: Whitening | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`key`, component (from 1), deviation and whitened: a row for each usable vector and component.

    Vectors that are null, hold a null or non-finite entry or have another length
    than the model are left out. Components without variance are not given, so
    equal vectors alone give no rows. `deviation` is the sum of (n * x - sum of x)
    squared over the dimensions; null if it exceeds a long. Rows with equal or
    null keys are treated like any others.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits, x = whole_vectors(batch["vector"], len(model.sums))
            white, apart = model(x), model.deviations(x)
            far = (apart.astype(np.float64) ** 2).sum(axis=1) >= LARGEST * (1 - 1e-9)
            squares = pd.Series((apart**2).sum(axis=1), dtype="Int64").mask(far)
            k = white.shape[1]
            yield pd.DataFrame(
                {
                    "key": batch["key"][fits].repeat(k).to_numpy(),
                    "component": np.tile(np.arange(1, k + 1), len(x)),
                    "deviation": squares.repeat(k).to_numpy(),
                    "whitened": white.ravel(),
                }
            )

    schema = f"key {rows.schema['key'].dataType.simpleString()}, component int, deviation long, whitened double"
    found = rows.where("vector is not null").mapInPandas(run, schema) if model else rows.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first components of every embedding, whitened, with the share of variance that each explains."""
    embeddings = table(spark, source_dir, "embeddings")
    model = fit(embeddings)
    explained = (model.eigenvalues / model.trace).tolist() if model else []
    error = identity_error(embeddings, model) if explained else 0.0
    return whiten(embeddings, model).select(
        "vec_id",
        "component",
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*[F.lit(e) for e in explained]).cast("array<double>"), F.col("component") - 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
