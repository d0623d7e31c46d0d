"""Whitening of vectors: centred, uncorrelated and with unit variance.

The covariance matrix is summed in Spark; only it reaches the driver, so the
driver's work depends on the number of dimensions alone.  There a pivoted Cholesky
factor is taken of it, which also shows its rank, and one-sided Jacobi rotations
make the factor's columns orthogonal.  Their squared lengths are the eigenvalues,
accurate also where these are small, and their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

PRECISION = np.finfo(np.float64).eps
MOST_SWEEPS = 60


def cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``lower`` and ``order`` with ``lower @ lower.T == matrix[order][:, order]``.

    The largest remaining diagonal entry comes first at each step.  ``lower`` has as
    many columns as the matrix has rank, up to rounding."""
    rest, size = np.array(matrix, np.float64), len(matrix)
    order, lower = np.arange(size), np.zeros((size, size))
    least = size * PRECISION * max(rest.diagonal(), default=0.0)
    for k in range(size):
        pivot = k + int(np.argmax(rest.diagonal()[k:]))
        if not rest[pivot, pivot] > least:
            return lower[:, :k], order
        for rows in (rest, rest.T, lower, order):
            rows[[k, pivot]] = rows[[pivot, k]]
        lower[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k:, k:] -= np.outer(lower[k:, k], lower[k:, k])
    return lower, order


def rounds(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of ``size`` columns once, in rounds of disjoint pairs."""
    ring = list(range(size)) + [-1] * (size % 2)
    half = len(ring) // 2
    for _ in range(len(ring) - 1):
        pairs = [p for p in zip(ring[:half], ring[:half - 1:-1]) if -1 not in p]
        yield np.array([p for p, _ in pairs]), np.array([q for _, q in pairs])
        ring.insert(1, ring.pop())


def orthogonalised(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal."""
    columns = np.array(factor)
    pairs = list(rounds(columns.shape[1])) if columns.shape[1] > 1 else []
    for _ in range(MOST_SWEEPS):
        worst = 0.0
        for p, q in pairs:
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            cosine = np.abs(ab) / np.sqrt(aa * bb)
            worst = max(worst, cosine.max())
            turn = cosine > PRECISION
            slope = (bb - aa) / (2 * np.where(turn, ab, 1.0))
            tangent = np.where(turn, np.copysign(1.0, slope) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cos = 1 / np.hypot(1.0, tangent)
            columns[:, p], columns[:, q] = cos * (a - tangent * b), cos * (b + tangent * a)
        if worst <= len(columns) * PRECISION:
            break
    return columns


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, largest first, and their unit eigenvectors as columns."""
    lower, order = cholesky(covariance)
    columns = np.empty_like(lower)
    columns[order] = orthogonalised(lower)
    values = (columns * columns).sum(0)
    largest = np.argsort(-values, kind="stable")
    return values[largest], (columns / np.sqrt(values))[:, largest]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, all of one length, as rows."""
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def sums(vectors: DataFrame) -> tuple[int, list]:
    """Number of rows of ``vector``, and the sum of each dimension: exact for integers."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + _matrix(batch).sum(0)
        if n:
            yield pa.RecordBatch.from_pydict({
                "dimension": pa.array(range(len(total)), pa.int32()), "n": pa.array([n] * len(total), pa.int64()),
                "total": pa.array(total)})

    number = vectors.schema["vector"].dataType.elementType.simpleString()
    parts = vectors.select("vector").mapInArrow(add, f"dimension int, n long, total {number}")
    rows = parts.groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    return (rows[0].n if rows else 0), [r.total for r in sorted(rows, key=lambda r: r.dimension)]


def covariance(vectors: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance matrix of the ``n`` rows of ``vector``, centred before multiplying.

    Every task sends one matrix, row by row, and rows with equal numbers are added
    up in one task each."""
    size = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch) - mean if batch.num_rows else np.zeros((0, size))
            total += centred.T @ centred
        yield rows(dict(enumerate(total)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for i, values in zip(batch["dimension"].to_pylist(), batch["products"]):
                total[i] = total.get(i, 0.0) + values.values.to_numpy()
        yield rows(total)

    def rows(matrix: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "dimension": pa.array(matrix.keys(), pa.int32()),
            "products": pa.array(list(matrix.values()), pa.list_(pa.float64()))})

    schema = "dimension int, products array<double>"
    added = vectors.select("vector").mapInArrow(multiply, schema).repartition("dimension").mapInArrow(add, schema)
    return np.array([r.products for r in sorted(added.collect(), key=lambda r: r.dimension)]).reshape(size, size) / n


@dataclass(frozen=True)
class Whitening:
    """What a set of vectors was fitted to: number of rows, sum of each dimension,
    eigenvalues largest first, unit eigenvectors as columns, and total variance."""

    n: int
    sums: list
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums], np.float64)

    def apply(self, vectors: DataFrame, components: int) -> DataFrame:
        """``vectors`` with ``whitened``: the first ``components`` coordinates, fewer
        where the fitted vectors vary in fewer directions."""
        mean, scaled = self.mean, self.axes[:, :components] / np.sqrt(self.variances[:components])

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    values = (_matrix(batch) - mean) @ scaled
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(list(values), pa.list_(pa.float64()))], [*batch.schema.names, "whitened"])

        return vectors.mapInArrow(project, StructType([*vectors.schema, StructField("whitened", ArrayType(DoubleType()))]))


def of_common_length(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` has the most common length, the longer one of a tie."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size("vector") == (common.length if common else 0))


def fit(vectors: DataFrame) -> Whitening | None:
    """Fit to all rows of ``vector``, arrays of finite numbers of one length.

    Null for an empty table.  Equal vectors, or a single one, have no axes.  The
    table is read twice."""
    n, totals = sums(vectors)
    if not n:
        return None
    mean = np.array([s / n for s in totals], np.float64)
    matrix = covariance(vectors, n, mean)
    return Whitening(n, totals, *principal_axes(matrix), float(np.trace(matrix)))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of ``whitened`` and the identity."""
    values = whitened.select(F.col("whitened").alias("vector"))
    n, totals = sums(values)
    return float(np.abs(covariance(values, n, np.array(totals) / n) - np.eye(components)).max())
