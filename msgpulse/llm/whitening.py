"""Whitening of embeddings along their leading principal components.

Spark sums up the covariance, one matrix for each task.  Its leading eigenvectors
are found on the driver, where only matrices of the vectors' dimension live:
Householder reflections bring the covariance to tridiagonal form, bisection by
Sturm counts finds the eigenvalues wanted, and inverse iteration their vectors,
kept at right angles within clusters of close eigenvalues.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Eigenvalues closer than this part of the largest count as a cluster.
CLUSTER = 1e-3
#: Eigenvalues up to this part of the largest are rounding errors of zero.
ZERO = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, second diagonal, and the turn q with matrix = q T q'."""
    a, n = matrix.astype(float).copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def below(diagonal: np.ndarray, second: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues are less than each number, by the signs of a Sturm sequence."""
    least = np.finfo(float).tiny ** 0.5
    number, pivot = np.zeros(len(at), int), np.ones(len(at))
    for d, e in zip(diagonal, np.r_[0.0, second], strict=True):
        pivot = d - at - e * e / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        number += pivot < 0
    return number


def leading(diagonal: np.ndarray, second: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues, falling, each bisected until its bounds are neighbouring numbers."""
    n = len(diagonal)
    around = np.abs(np.r_[0.0, second]) + np.abs(np.r_[second, 0.0])
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    margin = 1e-12 * max(abs(low[0]), abs(high[0])) + np.finfo(float).tiny
    low, high, wanted = low - margin, high + margin, n - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= 1e-16 * np.abs(high).max())).all():
            return middle
        many = below(diagonal, second, middle) >= wanted
        low, high = np.where(many, low, middle), np.where(many, middle, high)


def solve(diagonal: np.ndarray, second: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves a symmetric tridiagonal system of entries about 1 by elimination with row exchanges; zero pivots count as tiny."""
    n, tiny = len(diagonal), np.finfo(float).eps
    rows, x = np.zeros((n, 3)), right.astype(float).copy()
    now = np.array([diagonal[0], second[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        following = np.array([second[i], diagonal[i + 1], second[i + 1] if i + 2 < n else 0.0])
        if abs(following[0]) > abs(now[0]):
            now, following = following, now
            x[i], x[i + 1] = x[i + 1], x[i]
        now[0] = now[0] or tiny
        part = following[0] / now[0]
        rows[i] = now
        x[i + 1] -= part * x[i]
        now = np.r_[following[1:] - part * now[1:], 0.0]
    rows[-1] = now[0] if abs(now[0]) > tiny else tiny, 0.0, 0.0
    for i in reversed(range(n)):
        x[i] = (x[i] - rows[i, 1] * (x[i + 1] if i + 1 < n else 0.0) - rows[i, 2] * (x[i + 2] if i + 2 < n else 0.0)) / rows[i, 0]
    return x


def eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(k), np.eye(len(matrix))[:, :k]
    diagonal, second, q = tridiagonal(matrix / scale)
    values = leading(diagonal, second, k)
    rng, found = np.random.default_rng(1), np.zeros((len(matrix), 0))
    for j, value in enumerate(values):
        close = found[:, np.abs(values[:j] - value) <= CLUSTER * np.abs(values).max()]
        x = rng.normal(size=len(matrix))
        for _ in range(5):
            x = solve(diagonal - value, second, x / np.linalg.norm(x))
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= close @ (close.T @ x)
        found = np.column_stack([found, x / np.linalg.norm(x)])
    return values * scale, q @ found


def summed(parts: DataFrame) -> np.ndarray:
    """Adds up rows of equal number over all tasks; ``parts`` has ``i`` and an array of doubles."""
    cells = parts.select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    total = np.zeros((int(cells.i.max()) + 1, int(cells.j.max()) + 1))
    total[cells.i, cells.j] = cells.x
    return total


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def totals(vectors: DataFrame, col: str) -> tuple[int, list[int]]:
    """Number of vectors and exact sums of their integer components."""
    sums = (vectors.select(F.posexplode(F.col(col)).alias("i", "x")).groupBy("i").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("s")))
    rows = sorted(map(tuple, sums.collect()))
    return (rows[0][1], [int(r[2]) for r in rows]) if rows else (0, [])


def covariance(vectors: DataFrame, col: str, mean: np.ndarray) -> np.ndarray:
    """Covariance with divisor n; the mean is taken off before components are multiplied."""
    size = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((size, size)), 0
        for batch in batches:
            rest = matrix(batch.column(0), size) - mean
            total, n = total + rest.T @ rest, n + len(rest)
        if n:
            rows = [*total, np.array([float(n)])]
            yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int32()), pa.array(rows, pa.list_(pa.float64()))], ["i", "row"])

    found = summed(vectors.select(col).mapInArrow(multiply, "i int, row array<double>"))
    return found[:size] / found[size, 0]


@dataclass
class Whitening:
    """``n`` vectors with the component sums ``sums``; eigenvalues and vectors (columns) of their covariance, and its trace."""

    n: int
    sums: list[int]
    values: np.ndarray
    turn: np.ndarray
    trace: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def fit_whitening(vectors: DataFrame, col: str = "x", components: int = 8) -> Whitening | None:
    """Fits to all vectors, arrays of integers of one length without nulls.

    Components without any spread are left out, so there can be fewer than wanted.  None without vectors."""
    n, sums = totals(vectors, col)
    if not n:
        return None
    spread = covariance(vectors, col, np.array([s / n for s in sums]))
    values, turn = eigenvectors((spread + spread.T) / 2, min(components, len(sums)))
    # The mean's rounding leaves a spread of its own in constant components.
    kept = values > max(ZERO * values.max(initial=0), (1e-15 * max(map(abs, sums)) / n) ** 2)
    return Whitening(n, sums, values[kept], turn[:, kept], float(np.trace(spread)))


def whitened(vectors: DataFrame, model: Whitening, col: str = "x") -> DataFrame:
    """Adds ``whitened``, each vector's place along the components, with mean 0 and variance 1, and ``deviation``.

    ``deviation`` is the squared distance from the mean times n squared, worked out in
    whole numbers; it is null where it exceeds 64 bits.  The model is sent to all
    tasks; its size depends on the vectors' length alone."""
    n, sums, mean, turn = model.n, model.sums, model.mean, model.turn / np.sqrt(model.values)

    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(list((matrix(batch, len(sums)) - mean) @ turn), pa.list_(pa.float64()))

    def deviate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = matrix(batch, len(sums))
            if max(map(abs, [*sums, n * int(np.abs(rows).max(initial=0))])) < 1 << 61 and float(((rows * float(n) - np.array(sums, float)) ** 2).sum(axis=1).max(initial=0)) < 1 << 62:
                yield pa.array(((rows * n - np.array(sums)) ** 2).sum(axis=1))
            else:
                exact = (sum((n * x - s) ** 2 for x, s in zip(row, sums, strict=True)) for row in rows.tolist())
                yield pa.array([d if d < 1 << 63 else None for d in exact], pa.int64())

    place.__annotations__ = deviate.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return vectors.withColumns({"whitened": F.arrow_udf(place, "array<double>")(col), "deviation": F.arrow_udf(deviate, "long")(col)})


def identity_error(vectors: DataFrame, col: str = "whitened") -> float:
    """Largest absolute entry of the vectors' covariance minus the identity, summed up anew over all of them."""
    means = [r[0] for r in vectors.select(F.posexplode(F.col(col)).alias("i", "x")).groupBy("i").agg(F.avg("x").alias("mean")).orderBy("i").select("mean").collect()]
    return float(np.abs(covariance(vectors, col, np.array(means)) - np.eye(len(means))).max()) if means else 0.0
