"""Whitening of embeddings along their strongest principal components.

Spark sums the covariance of all distinct vectors in one pass over them; what
reaches the driver has the square of their width, however many there are. There,
single-precision eigenvectors are refined in extended precision by Ogita and
Aishima's iteration, which takes only matrix products: the products show how far
the vectors are from orthogonal and from diagonalising the covariance, and that
gives their correction. The iteration cannot separate eigenvalues that lie closer
together than its own error. Such a cluster's eigenvectors span the right space,
so a small eigenproblem inside that space, shifted by the cluster's mean, turns
them the right way before the iteration goes on.

Vectors are integers. Defined results: shorter vectors count as filled up with
zeros; repeated vectors count once in all statistics, and every row gets its
result; a component without variance has null coordinates; a deviation beyond
64 bits is null; without vectors there are no components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.llm import tables
from roofatlas.llm.topk import integer_vectors
from roofatlas.session import scratch_path

COMPONENTS = 4
#: Corrections after which the eigenvectors have converged, each at least squaring the error.
MOST_STEPS = 30
#: Up to this size of components, sums of a block's squares fit 64 bits.
SMALL = 1 << 20


@dataclass
class Whitening:
    """Mean, variances and directions of a set of vectors."""

    n: int
    sums: list[int]
    components: np.ndarray  # unit columns
    variances: np.ndarray  # along the components, falling
    total_variance: float
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array(self.sums, "float64") / self.n

    def coordinates(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``, NaN along components without variance."""
        with np.errstate(invalid="ignore", divide="ignore"):
            found = self.centred(x) @ self.components / np.sqrt(self.variances)
        return np.where(self.variances > 0, found, np.nan)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum over the dimensions of (n * x - sums) squared, for each row."""
        x = exact(x)
        squares, products = (x * x).sum(1).tolist(), (x.astype(object) @ np.array(self.sums, object)).tolist()
        own = sum(s * s for s in self.sums)
        found = [self.n * self.n * a - 2 * self.n * b + own for a, b in zip(squares, products)]
        return [d if d < 1 << 63 else None for d in found]


def exact(x: np.ndarray) -> np.ndarray:
    """``x`` in a type that holds sums of its squares without overflow."""
    return x if not x.size or (x.max() < SMALL and x.min() > -SMALL) else x.astype(object)


def norm(m: np.ndarray) -> float:
    return np.sqrt((m * m).sum())


def clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Positions of eigenvalues that follow each other within ``gap``, two or more together."""
    order = np.argsort(-values)
    cuts = np.flatnonzero(-np.diff(values[order]) > gap) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def eigen(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix."""
    a = covariance.astype(np.longdouble)
    size = norm(a)
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    least = np.finfo(np.longdouble).eps * len(a)
    x = np.linalg.eigh(a.astype("float32"))[1].astype(np.longdouble)
    turned: set[tuple[int, ...]] = set()
    for _ in range(MOST_STEPS):
        r = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        error = 2 * (norm(s - np.diag(values)) + norm(r))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > error
        fix = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ fix
        if np.abs(fix).max() > np.sqrt(least):
            continue
        close = [c for c in clusters(values, error) if tuple(sorted(c)) not in turned]
        if not close:
            break  # the last correction left no more than its square
        for c in close:  # their space has converged, but not the vectors inside it
            turned.add(tuple(sorted(c)))
            space = x[:, c]
            inside = space.T @ (a @ space - values[c].mean() * space)
            if norm(inside):
                x[:, c] = space @ np.linalg.eigh((inside / norm(inside)).astype("float64"))[1]
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(0))
    return (values[order] * size).astype("float64"), x.astype("float64")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors of a table's only column as matrices."""
    for batch in batches:
        if len(batch):
            yield matrix(batch.column(0))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of what ``of`` makes of every block of vectors, entry by entry.

    Each task adds up its own blocks, so the shuffle carries one result a task.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(block).ravel() for block in blocks(batches))
        if isinstance(total, np.ndarray):
            entries = [Decimal(int(t)) for t in total] if kind != "double" else total
            values = pa.array(entries, pa.float64() if kind == "double" else pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], ["entry", "value"])

    rows = vectors.select("vector").mapInArrow(add, f"entry bigint, value {kind}").groupBy("entry").agg(F.sum("value").alias("value"))
    return [r.value for r in sorted(rows.collect())]


def filled(vectors: DataFrame) -> DataFrame:
    """The vectors, all as long as the longest."""
    sizes = vectors.agg(F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most")).first()
    if sizes.least == sizes.most:
        return vectors
    zeros = F.array_repeat(F.lit(0).cast("bigint"), F.lit(sizes.most) - F.size("vector"))
    return vectors.withColumn("vector", F.concat("vector", zeros))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Statistics of the distinct vectors in the column ``vector``, None without any.

    All must have the same length. The distinct ones are stored once and read
    three times: for their mean, their covariance and the check of the result.
    """
    path = scratch_path(vectors.sparkSession, "distinct_vectors")
    vectors.select("vector").distinct().write.parquet(path)
    each = vectors.sparkSession.read.parquet(path)
    counted = summed(each, lambda x: np.concatenate([[len(x)], exact(x).sum(0)]), "decimal(38,0)")
    if not counted:
        return None
    n, *sums = map(int, counted)
    model = Whitening(n, sums, np.empty((len(sums), 0)), np.empty(0), 0.0)
    if not sums:
        return model

    def spread(x: np.ndarray) -> np.ndarray:
        centred = model.centred(x)
        return centred.T @ centred

    covariance = np.array(summed(each, spread, "double")).reshape(len(sums), -1) / n
    values, directions = eigen(covariance)
    values[values <= len(sums) * np.finfo("float64").eps * values[0]] = 0
    fitted = Whitening(n, sums, directions[:, :components], values[:components], float(np.trace(covariance)))
    full = int((fitted.variances > 0).sum())

    def whitened_spread(x: np.ndarray) -> np.ndarray:
        found = fitted.coordinates(x)[:, :full]
        return found.T @ found

    if full:
        spread_after = np.array(summed(each, whitened_spread, "double")).reshape(full, full) / n
        fitted.identity_error = float(np.abs(spread_after - np.eye(full)).max())
    return fitted


def whiten(vector: Column, model: Whitening) -> Column:
    """Struct of a vector's exact ``deviation`` and its ``whitened`` coordinates."""

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def both(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors)
        found = model.coordinates(x)
        coordinates = pa.array(found.ravel(), mask=np.isnan(found.ravel()))
        ends = pa.array(np.arange(len(x) + 1, dtype="int32") * found.shape[1])
        return pa.StructArray.from_arrays(
            [pa.array(model.deviations(x), pa.int64()), pa.ListArray.from_arrays(ends, coordinates)], ["deviation", "whitened"]
        )

    return both(vector)


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every vector's whitened coordinates, one row per component."""
    vectors = filled(integer_vectors(tables.read(spark, base, "embeddings")))
    model = fit(vectors)
    if model is None:
        model = Whitening(0, [], np.empty((0, 0)), np.empty(0), 0.0)
    share = [float(v / model.total_variance) if model.total_variance else None for v in model.variances]
    rows = vectors.select("vec_id", whiten(F.col("vector"), model).alias("found"))
    return rows.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, share)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"),
    )
