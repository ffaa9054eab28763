"""Whitening of embeddings along their directions of greatest variance.

The covariance matrix is never formed. It only meets the search as a product with a few vectors at a time, one pass
of all tasks over the centred embeddings, so an embedding may have thousands of entries. The Jacobi-Davidson method
finds the leading eigenvectors from such products:

1. Rayleigh-Ritz: the matrix restricted to a small subspace gives the current guesses.
2. Every guess whose residual is not yet down to rounding error gets a correction: the solution of the shifted
   system, projected away from all guesses, by a few steps of MINRES. All corrections are solved side by side, so
   a step costs one pass however many there are. Guesses that have converged are locked and get none.
3. The corrections widen the subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 4 << 20
PARTITION_BYTES = 64 << 20

#: A residual this small beside the greatest eigenvalue is rounding error.
ROUNDING = 64 * np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What ``new`` adds to an orthonormal basis, as orthonormal columns; none for what the basis spans already."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-12]
    return new


def _minres(product: Product, right: np.ndarray, steps: int, drop: float) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column, until all residuals fall to ``drop`` of their start."""
    norm = np.linalg.norm(right, axis=0)
    tiny = np.finfo(float).tiny
    v, v_before, beta = right / np.maximum(norm, tiny), np.zeros_like(right), np.zeros_like(norm)
    w, w_before, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, cos_before, sin, sin_before, left = np.ones_like(norm), np.ones_like(norm), np.zeros_like(norm), np.zeros_like(norm), norm.copy()
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_before
        after = np.linalg.norm(p, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations and then by a new one.
        top, middle, bottom = sin_before * beta, sin * alpha + cos_before * cos * beta, cos * alpha - cos_before * sin * beta
        size = np.maximum(np.hypot(bottom, after), tiny)
        cos_before, cos, sin_before, sin = cos, bottom / size, sin, after / size
        w, w_before = (v - top * w_before - middle * w) / size, w
        x += cos * left * w
        left = -sin * left
        v_before, v, beta = v, p / np.maximum(after, tiny), after
        if (np.abs(left) <= drop * norm).all():
            break
    return x


def leading_eigenvectors(product: Product, size: int, wanted: int, max_basis: int = 96, steps: int = 4, drop: float = 0.02, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix without negative eigenvalues.

    ``product`` multiplies the matrix by the columns it is given. The search ends when every residual is rounding
    error, or when the subspace spans everything.
    """
    wanted = min(wanted, size)
    max_basis = max(max_basis, 4 * wanted)
    basis = _orthonormal(np.random.default_rng(seed).standard_normal((size, wanted)), np.empty((size, 0)))
    image = product(basis)
    best, stalled = np.inf, 0
    while True:
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        found, at = basis @ turn[:, :wanted], values[:wanted]
        residual = image @ turn[:, :wanted] - found * at
        off = np.linalg.norm(residual, axis=0)
        open_ = off > ROUNDING * max(values[0], 0)
        # Where sums of very many rows round more coarsely, residuals stop falling a little earlier.
        stalled = stalled + 1 if off.max() > best / 2 and best < 1e-12 * values[0] else 0
        best = min(best, off.max())
        if not open_.any() or basis.shape[1] == size or stalled == 3:
            return at, found
        shift = at[open_]

        def away(x: np.ndarray, found: np.ndarray = found) -> np.ndarray:
            return x - found @ (found.T @ x)

        def shifted(x: np.ndarray, shift: np.ndarray = shift) -> np.ndarray:
            x = away(x)
            return away(product(x) - x * shift)

        correction = _minres(shifted, -away(residual[:, open_]), steps, drop)
        if basis.shape[1] + correction.shape[1] > max_basis:
            keep = turn[:, : 2 * wanted]
            basis, image = basis @ keep, image @ keep
        added = _orthonormal(correction, basis)
        if not added.shape[1]:
            return at, found
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])


@dataclass
class Whitening:
    """What it takes to whiten a vector: entry sums over ``count`` vectors, and the components with their variances."""

    count: int
    sums: np.ndarray
    components: np.ndarray  # one row each, by falling variance
    variances: np.ndarray
    total_variance: float


def complete(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def _centred(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean; of whole numbers they are exact before the division."""
    return (x * count - sums) / count if x.dtype.kind == "i" else x - sums / count


def _entries(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64 if flat.dtype.kind in "iu" else np.float64).reshape(len(vectors), -1)


def _add_up(parts: DataFrame) -> dict[int, float]:
    """Sums of ``value`` for each ``place``; the tasks' parts are added on the executors."""
    return {r["place"]: r["value"] for r in parts.groupBy("place").agg(F.sum("value").alias("value")).collect()}


def fit(table: DataFrame, vector_col: str, components: int = 8) -> Whitening:
    """Learn the ``components`` directions of greatest variance from all complete vectors.

    Vectors that are null, or hold null, infinite or undefined entries, take no part, nor do those shorter than the
    longest. Repeated rows each count. Directions without variance are left out, so equal vectors, a single one and
    an empty table have no components.
    """
    vectors = table.select(F.col(vector_col).alias("vector")).where(complete(F.col("vector")))
    size, count = _shape(vectors)
    if not size:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    vectors = vectors.where(F.size("vector") == size)
    whole = isinstance(vectors.schema["vector"].dataType.elementType, T.IntegralType)
    number = "bigint" if whole else "double"

    def sum_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_entries(b.column(0)).sum(axis=0) for b in batches if len(b)), np.zeros(size, np.int64 if whole else float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

    found = _add_up(vectors.mapInArrow(sum_entries, f"place bigint, value {number}"))
    sums = np.array([found[i] for i in range(size)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, BLOCK_BYTES // (8 * size))
        for batch in batches:
            for i in range(0, len(batch), rows):
                yield pa.RecordBatch.from_arrays([pa.array([_centred(_entries(batch.column(0).slice(i, rows)), count, sums).tobytes()])], ["block"])

    # Small tables in many files would cost each pass more tasks than work.
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-count * size * 8 // PARTITION_BYTES))
    blocks = vectors.coalesce(parts).mapInArrow(pack, "block binary").persist(StorageLevel.MEMORY_AND_DISK)

    def product(columns: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(columns.shape)
            for batch in batches:
                for block in batch.column(0):
                    x = np.frombuffer(block.as_buffer()).reshape(-1, size)
                    total += x.T @ (x @ columns)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

        found = _add_up(blocks.mapInArrow(multiply, "place bigint, value double"))
        return np.array([found[i] for i in range(columns.size)]).reshape(columns.shape) / count

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(float(np.square(np.frombuffer(block.as_buffer())).sum()) for batch in batches for block in batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([total], pa.float64())], ["place", "value"])

    try:
        total_variance = _add_up(blocks.mapInArrow(squares, "place bigint, value double"))[0] / count
        values, directions = leading_eigenvectors(product, size, components) if total_variance else (np.zeros(0), np.zeros((size, 0)))
    finally:
        blocks.unpersist()
    real = values > ROUNDING * total_variance
    directions = directions[:, real]
    # Of the two signs, the one that makes the largest entry positive.
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])])
    return Whitening(count, sums, directions.T, values[real], total_variance)


def _shape(vectors: DataFrame) -> tuple[int, int]:
    """Length of the longest vectors, and how many there are."""
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    row = sizes.agg(F.max(F.struct("size", "n")).alias("m")).first()["m"]
    return (row["size"], row["n"]) if row else (0, 0)


def whiten(table: DataFrame, model: Whitening, vector_col: str, output_col: str = "whitened") -> DataFrame:
    """The rows with a complete vector of the model's length, and its coordinates along the components, each of unit variance."""
    count, sums = model.count, model.sums
    scaled = model.components.T / np.sqrt(model.variances)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def project(vectors: pa.Array) -> pa.Array:
        out = _centred(_entries(vectors), count, sums) @ scaled if len(vectors) else np.zeros((0, scaled.shape[1]))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32()), pa.array(out.ravel()))

    usable = table.where(complete(F.col(vector_col)) & (F.size(vector_col) == len(sums)) & F.lit(len(sums) > 0))
    return usable.withColumn(output_col, project(F.col(vector_col)))


def identity_error(whitened: DataFrame, output_col: str = "whitened") -> float:
    """The largest absolute entry of the whitened vectors' covariance less the identity: how well whitening worked."""
    first = whitened.select(F.size(output_col).alias("n")).first()
    n = first["n"] if first else 0
    if not n:
        return 0.0
    entry = [F.get(output_col, F.lit(i)) for i in range(n)]
    means = whitened.agg(*[F.avg(x) for x in entry]).first()
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    products = whitened.agg(*[F.avg((entry[i] - means[i]) * (entry[j] - means[j])) for i, j in pairs]).first()
    return max(abs(x - (i == j)) for x, (i, j) in zip(products, pairs, strict=True))
