"""Whitening of embeddings: uncorrelated components of equal variance, from an exact covariance.

Vectors become whole numbers in fixed steps, so that their sums and products over
all rows are exact in any order. The covariance has one entry per pair of
dimensions, whatever the number of rows, and is solved in one place: eigenvectors
found in single precision are corrected by matrix multiplications in extended
precision, each of which about doubles the correct digits (Ogita and Aishima).
Eigenvalues too close to tell apart at a step are solved within their own subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.vectors import common_length, vector_blocks

#: A number c is kept as floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 1024, 100_000
#: Corrections after which the eigenvectors are taken as they are; four are enough
#: unless eigenvalues lie as close as rounding lets them.
CORRECTIONS = 12
#: Components with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-15


def whole_numbers(matrix: np.ndarray) -> np.ndarray:
    return np.floor(STEPS * matrix).astype(np.int64) + OFFSET


def summed(rows: DataFrame, column: str, length: int, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """``measure`` of each block of whole-number vectors, a list of integers, summed exactly over all rows."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in vector_blocks(batches, column, length):
            found = measure(whole_numbers(matrix))
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "amount"])

    parts = rows.select(column).mapInArrow(partial, "place long, amount long")
    sums = parts.groupBy("place").agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount"))
    return [int(r["amount"]) for r in sums.orderBy("place").collect()]


def corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Approximate eigenvectors after one correction, their eigenvalues, the gap that could be told apart, and the largest change."""
    residual = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    products = vectors.T @ matrix @ vectors
    # Rounding must not make it unsymmetric: small gaps would blow that up.
    products = (products + products.T) / 2
    values = np.diag(products) / (1 - np.diag(residual))
    size = lambda x: np.sqrt((x * x).sum())
    near = 2 * (size(products - np.diag(values)) + size(matrix) * size(residual))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > near
    change = np.where(apart, (products + values[None, :] * residual) / np.where(apart, gaps, 1), residual / 2)
    return vectors + vectors @ change, values, near, np.abs(change).max()


def separated(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, near: float) -> np.ndarray:
    """The eigenvectors with each cluster of eigenvalues, closer than ``near`` to the next, solved within its subspace."""
    order = np.argsort(values)
    vectors = vectors[:, order]
    for cluster in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values[order]) > near) + 1):
        if len(cluster) > 1:
            part = vectors[:, cluster]
            inner = part.T @ matrix @ part
            inner -= np.eye(len(cluster), dtype=matrix.dtype) * np.trace(inner) / len(cluster)
            scale = np.abs(inner).max() or 1
            turn = np.linalg.eigh((inner / scale).astype(np.float64))[1]
            vectors[:, cluster] = part @ turn.astype(matrix.dtype)
    return vectors


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns, right to double precision.

    Each vector's largest entry is positive. Equal eigenvalues get any basis of their subspace.
    """
    scale = np.abs(matrix).max() or 1
    matrix = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(CORRECTIONS):
        vectors, values, near, change = corrected(matrix, vectors)
        if change < 2.0**-53:
            break
        vectors = separated(matrix, vectors, values, near)
    order = np.argsort(-values)
    values, vectors = values[order] * scale, vectors[:, order]
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    return values.astype(np.float64), (vectors * np.sign(largest)).astype(np.float64)


@dataclass
class Whitening:
    """What whitening needs: the vectors' number and sums, the covariance's trace, and its first eigenvalues and eigenvectors."""

    column: str
    count: int
    sums: list[int]
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> list[float]:
        """The share of the whole variance in each component."""
        return [float(v / self.trace) for v in self.values]


def fit_whitening(rows: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """Fit on all vectors without null, infinite or undefined numbers.

    Vectors of another length than most are left out as well. Numbers should lie
    within a million of zero. There are fewer components than asked for where the
    vectors vary in fewer directions, and none for fewer than two different vectors.
    """
    length = common_length(rows, column)
    sums = summed(rows, column, length, lambda x: np.append(x.sum(axis=0), len(x))) or [0]
    *sums, count = sums
    if not count or not length:
        return Whitening(column, 0, [], 0.0, np.zeros(0), np.zeros((length, 0)))
    centre = np.array([s // count for s in sums])
    upper = np.triu_indices(length)

    def products(x: np.ndarray) -> np.ndarray:
        # Doubles hold these products and sums exactly, and multiply much faster than integers.
        centred = (x - centre).astype(np.float64)
        return (centred.T @ centred)[upper].astype(np.int64)

    rest = [s - count * int(c) for s, c in zip(sums, centre)]
    matrix = np.zeros((length, length), np.longdouble)
    square = np.longdouble(count) * np.longdouble(count)
    for i, j, total in zip(*upper, summed(rows, column, length, products)):
        matrix[i, j] = matrix[j, i] = np.longdouble(count * total - rest[i] * rest[j]) / square
    values, vectors = eigenvectors(matrix)
    trace = float(np.trace(matrix))
    used = min(components, int((values > LEAST_SHARE * trace).sum()))
    return Whitening(column, count, sums, trace, values[:used], vectors[:, :used])


def whiten(rows: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """(key, deviation, whitened) of each row that has a vector like those of the model.

    ``whitened`` holds the components, each of mean 0 and variance 1 over the fitted
    rows. ``deviation`` is the exact squared distance of count times the whole-number
    vector from the sums. Rows with repeated or null keys are kept as they are; no
    other column is read.
    """
    length = len(model.sums)
    centre = np.array([s // max(model.count, 1) for s in model.sums], np.int64)
    rest = np.array([s - model.count * int(c) for s, c in zip(model.sums, centre)], np.int64)
    turn = model.vectors / np.sqrt(model.values)
    n, constant = model.count, sum(int(r) ** 2 for r in rest)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, matrix in vector_blocks(batches, model.column, length):
            centred = whole_numbers(matrix) - centre
            squares, mixed = (centred * centred).sum(axis=1), centred @ rest
            deviations = [n * n * a - 2 * n * b + constant for a, b in zip(squares.tolist(), mixed.tolist())]
            parts = (centred - rest / n) @ turn
            bounds = np.arange(len(block) + 1, dtype=np.int32) * turn.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(parts.ravel()))
            yield pa.RecordBatch.from_arrays([block[key], pa.array(deviations, pa.decimal128(38)), lists], [key, "deviation", "whitened"])

    kept = rows.select(key, model.column) if model.count else rows.select(key, model.column).limit(0)
    return kept.mapInArrow(project, f"{key} {rows.schema[key].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of whitened vectors and the identity matrix."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    part = lambda i: F.col("whitened")[i]
    means = whitened.agg(*[F.avg(part(i)).alias(f"m{i}") for i in range(components)]).first() if pairs else []
    centred = lambda i: part(i) - F.lit(means[i])
    found = whitened.agg(*[F.avg(centred(i) * centred(j)).alias(f"c{i}_{j}") for i, j in pairs]).first() if pairs else []
    return max((abs(value - (i == j)) for (i, j), value in zip(pairs, found)), default=0.0)
