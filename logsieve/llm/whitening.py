"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors, one a row, are factored into orthonormal rows times a small triangular
matrix R without being gathered: every pass over them adds up their products (a Gram matrix),
whose Cholesky factor makes the rows more nearly orthonormal. The first factor is shifted,
so it exists however alike the dimensions are. The product of the factors is R, and its singular values
and vectors are those of all the rows. Squaring never happens to more than what a pass has already evened out,
which keeps small components exact where a covariance matrix would lose them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.common import read

#: Passes that orthogonalise. Three are enough for any condition that doubles can hold.
PASSES = 3


@dataclass(frozen=True)
class Whitening:
    """The fit: how many vectors, their sums, and each component's direction (a column) and variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The whitened coordinates of integer vectors."""
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def whole_vectors(table: DataFrame) -> DataFrame:
    """vec_id and x, the vectors as integers: 1024 steps to a unit, counted from -100000.

    Left out are null and empty vectors, those with a null or non-finite entry, and those of any length but the most frequent.
    """
    entries = F.col("embedding")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    valid = table.where(finite & (F.size(entries) > 0))
    lengths = valid.groupBy(F.size(entries).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return valid.where(F.size(entries) == (lengths.length if lengths else 0)).select("vec_id", F.transform(
        entries, lambda c: F.floor(1024 * c.cast("double")) + 100_000).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long arrays as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def added_up(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what ``values`` makes of a batch of them, added up in Spark entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + values(matrix(batch.column("x")))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    rows = vectors.select("x").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return rows.toPandas().sort_values("place")["value"].to_numpy()


def solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each triangular factor in turn, column by column."""
    for r in factors:
        out = np.empty_like(rows)
        for j in range(len(r)):
            out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
        rows = out
    return rows


def cholesky(gram: np.ndarray, n: int, shift: bool) -> np.ndarray:
    """The upper factor of a Gram matrix, shifted by what rounding may have taken from it if asked to or needed."""
    d = len(gram)
    least = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps * np.trace(gram)
    if not shift:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + least * np.eye(d)).T


def fit(vectors: DataFrame, most: int = 8) -> Whitening | None:
    """The ``most`` strongest components of the integer vectors ``x``; None if they don't vary.

    A component in which the vectors don't vary can't be whitened and is left out. Each direction's
    largest entry is positive, so reruns agree.
    """
    counted = added_up(vectors, lambda x: np.append(x.sum(0), len(x)), "bigint")
    if not len(counted):
        return None
    n, sums = int(counted[-1]), counted[:-1]
    d, factors = len(sums), []
    for _ in range(PASSES):

        def gram(x: np.ndarray, factors: tuple = tuple(factors)) -> np.ndarray:
            q = solved((n * x - sums) / n, factors)
            return q.T @ q

        found = added_up(vectors, gram, "double").reshape(d, d)
        if not found.any():
            return None
        factors.append(cholesky(found, n, shift=not factors))
    r = np.eye(d)
    for factor in factors:
        r = factor @ r
    _, values, directions = np.linalg.svd(r)
    variances = values ** 2 / n
    kept = np.flatnonzero(variances > variances[0] * 1e-20)[:most]
    directions = directions[kept].T
    directions = directions * np.sign(directions[np.abs(directions).argmax(0), np.arange(len(kept))])
    return Whitening(n, sums, directions, variances[kept], float(variances.sum()))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    k = len(model.variances)

    def products(x: np.ndarray) -> np.ndarray:
        # A column of ones adds the means to the products.
        w = np.column_stack([model.apply(x), np.ones(len(x))])
        return w.T @ w

    total = added_up(vectors, products, "double").reshape(k + 1, k + 1) / model.n
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, whitened (an array with a value for each component) and deviation.

    deviation is the squared distance from the mean times the squared number of vectors, exact; null if it exceeds a long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x")) if batch.num_rows else np.empty((0, len(model.sums)), np.int64)
            away = model.n * x - model.sums
            fits = (away.astype(float) ** 2).sum(1) < 2.0 ** 63
            values = model.apply(x)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"),
                pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel()),
                pa.array((away * away).sum(1), mask=~fits)], ["vec_id", "whitened", "deviation"])

    return vectors.mapInArrow(run, "vec_id bigint, whitened array<double>, deviation bigint")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's first 8 whitened coordinates, a row each, with what describes the fit."""
    vectors = whole_vectors(read(spark, data_dir, "embeddings"))
    model = fit(vectors)
    if not model:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(identity_error(vectors, model)).alias("identity_error")))
