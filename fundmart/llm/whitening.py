"""Whitening of embeddings along their leading principal components.

The covariance of the different vectors is summed in parallel; only a square matrix of the
vectors' dimension reaches the driver. Its leading eigenvalues are found by spectrum
slicing. The signs of the pivots of an LDLᵀ factorisation of the shifted matrix tell how
many eigenvalues lie above the shift, so shifts close in on the first, second and further
eigenvalue. Once one is isolated, Rayleigh quotient iteration finds it and its vector in a
few steps, and two more counts certify its number.

Components are measured in steps of 1/256: each becomes the integer ``floor(256 * x)``.
Vectors that are null or empty or hold null, NaN or infinite components are left out.
Repeated vectors count once in the statistics and each gives its rows. Vectors of different
length are whitened apart. Components along which the vectors do not vary are left out, so a
table with one vector gives no row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fundmart import storage
from fundmart.llm.vector_search import quantised

EPS = np.finfo(np.float64).eps
LONG_MAX = (1 << 63) - 1
SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    beside = np.zeros(max(0, len(a) - 1))
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        beside[k] = -np.copysign(np.linalg.norm(x), x[0])
        x[0] -= beside[k]
        if size := np.linalg.norm(x):
            x /= size
            p = a[k + 1:, k + 1:] @ x
            w = p - (x @ p) * x
            a[k + 1:, k + 1:] -= 2 * (np.outer(x, w) + np.outer(w, x))
    if len(a) > 1:
        beside[-1] = a[-1, -2]
    return a.diagonal().copy(), beside


class Slices:
    """Counts the eigenvalues of a symmetric matrix above given shifts."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.diagonal, beside = tridiagonal(matrix)
        self.squares = np.r_[0.0, beside ** 2]
        reach = np.abs(np.r_[0.0, beside]) + np.abs(np.r_[beside, 0.0])
        self.low, self.high = (self.diagonal - reach).min(), (self.diagonal + reach).max()
        self.tiny = EPS * max(abs(self.low), abs(self.high), np.finfo(np.float64).tiny)

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """The number of positive pivots of LDLᵀ for each shifted matrix."""
        pivot, count = np.ones_like(shifts), np.zeros(len(shifts), int)
        for d, square in zip(self.diagonal, self.squares):
            pivot = d - shifts - square / pivot
            pivot = np.where(np.abs(pivot) < self.tiny, -self.tiny, pivot)
            count += pivot > 0
        return count

    def isolate(self, number: int, width: float) -> tuple[float, float]:
        """An interval around the eigenvalue of this number, no wider than ``width`` and, unless
        others equal it, with no other in it."""
        low, high = self.low - self.tiny, self.high + self.tiny
        while high - low > 8 * self.tiny:
            shifts = np.linspace(low, high, 34)
            counts = self.above(shifts[1:-1])
            at = int((counts >= number).sum())
            low, high = shifts[at], shifts[at + 1]
            if high - low <= width and np.diff(self.above(np.array([high, low])))[0] == 1:
                break
        return low, high


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues that are not zero, falling, and their unit vectors as rows."""
    size = len(matrix)
    if not matrix.any():
        return np.empty(0), np.empty((0, size))
    slices = Slices(matrix)
    zero = size * EPS * max(float(np.trace(matrix)), 0.0)
    values, vectors = [], np.empty((0, size))
    rng = np.random.default_rng(0)

    def beside_found(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - vectors.T @ (vectors @ v)
        return v / np.linalg.norm(v)

    def solve(shift: float, v: np.ndarray) -> np.ndarray:
        try:
            return np.linalg.solve(matrix - shift * np.eye(size), v)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            return np.linalg.solve(matrix - (shift + slices.tiny) * np.eye(size), v)

    for number in range(1, min(count, size) + 1):
        width = slices.high - slices.low
        while True:
            low, high = slices.isolate(number, width)
            v = beside_found(rng.normal(size=size))
            for _ in range(2):
                v = beside_found(solve((low + high) / 2, v))
            for _ in range(20):
                value = float(v @ matrix @ v)
                if np.linalg.norm(matrix @ v - value * v) <= 4 * size * slices.tiny:
                    break
                v = beside_found(solve(value, v))
            margin = 8 * size * slices.tiny
            below, above = slices.above(np.array([value - margin, value + margin]))
            # The counts tell whether the iteration went to a neighbour; then the interval was too wide.
            if above < number <= below or width <= slices.tiny:
                break
            width = (high - low) / 8
        if value <= zero:
            break
        values.append(value)
        vectors = np.vstack([vectors, v])
    return np.array(values), vectors


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(fit: DataFrame, size: int) -> list[int]:
    """Exact sums of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for batch in batches:
            x = _matrix(batch.column(0))
            fits = len(x) * max(abs(int(x.min())), abs(int(x.max()))) <= LONG_MAX
            total += x.sum(0) if fits else x.astype(object).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([str(t) for t in total])],
                                         names=["at", "total"])

    found = (fit.mapInArrow(add, "at int, total string").groupBy("at")
             .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    return [int(total) for _, total in sorted(found)]


def _covariance(fit: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    size = len(mean)
    rows, columns = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0)) - mean
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), pa.array(columns, pa.int32()), pa.array(products[rows, columns])],
            names=["i", "j", "product"])

    found = (fit.mapInArrow(multiply, "i int, j int, product double").groupBy("i", "j")
             .agg(F.sum("product").alias("product")).toPandas())
    out = np.zeros((size, size))
    out[found["i"], found["j"]] = out[found["j"], found["i"]] = found["product"] / n
    return out


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """For each vector the sum of ``(n * x - sum) ** 2``; null beyond 64 bits."""
    furthest = n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, sums))
    kind = np.int64 if len(sums) * furthest ** 2 <= LONG_MAX else object
    found = ((n * x.astype(kind) - np.array(sums, kind)) ** 2).sum(1).tolist()
    return [d if d <= LONG_MAX else None for d in found]


def _whiten(rows: DataFrame, fit: DataFrame, size: int, count: int) -> DataFrame:
    """Whiten vectors of one length; ``fit`` holds each different one once."""
    n, sums = fit.count(), _sums(fit, size)
    mean = np.array([total / n for total in sums])
    covariance = _covariance(fit, mean, n)
    values, vectors = leading_components(covariance, count)
    scaled = vectors / np.sqrt(values)[:, None]
    explained = values / np.trace(covariance) if len(values) else values
    # Whitening is linear, so this is the covariance of the whitened vectors.
    error = float(np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0.0))
    k = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if k else ():
            if batch.num_rows:
                x = _matrix(batch.column(1))
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)), pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(each)),
                    pa.array(((x - mean) @ scaled.T).ravel()), pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, SCHEMA)


def whiten(vectors: DataFrame, *, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    ``n`` different vectors were measured, ``deviation`` is ``n`` squared times the squared
    distance from their mean, ``explained`` the component's share of the total variance and
    ``identity_error`` how far the covariance of the whitened vectors is from the identity."""
    spark = vectors.sparkSession
    folder = storage.job_folder(spark, "whitening")
    (vectors.select(F.col(id_col).cast("long").alias("vec_id"), quantised(F.col(vector_col)).alias("x"))
     .where("x is not null").withColumn("size", F.size("x")).write.partitionBy("size").parquet(f"{folder}/rows"))
    rows = spark.read.schema("vec_id long, x array<long>, size int").parquet(f"{folder}/rows")
    sizes = [r[0] for r in rows.select("size").distinct().collect()]
    if not sizes:
        return spark.createDataFrame([], SCHEMA)
    rows.select("x", "size").distinct().write.partitionBy("size").parquet(f"{folder}/fit")
    fit = spark.read.schema("x array<long>, size int").parquet(f"{folder}/fit")
    whitened = [_whiten(rows.where(F.col("size") == size).select("vec_id", "x"),
                        fit.where(F.col("size") == size).select("x"), size, components) for size in sorted(sizes)]
    out = whitened[0]
    for part in whitened[1:]:
        out = out.unionByName(part)
    return out
