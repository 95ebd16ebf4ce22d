"""Whitening of embeddings: decorrelated coordinates of unit variance, strongest direction first.

Vectors are put on an integer grid, so that counts, sums and products add up exactly over all
partitions, in any order. The covariance is small, and its eigenvectors are found on the driver in
mixed precision: single-precision ones are corrected by the matrix products of Ogita and Aishima in
extended precision. Eigenvalues too close for that form a cluster, whose vectors are found by
solving the small problem inside it anew, at its own scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An entry ``c`` becomes ``floor(GRID * c) + OFFSET``.
GRID, OFFSET = 64, 1_000_000
# Grid steps beyond this are taken as this, so that sums of their squares stay exact.
_FARTHEST = 1 << 50

COMPONENTS = 32

_EXACT = 1 << 53  # whole numbers up to here are exact as doubles
_EPSILON = float(np.finfo(np.longdouble).eps)
_SUMS = "size int, place int, total decimal(38,0)"


def refined_eigen(matrix: np.ndarray, most_steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, in extended precision."""
    size, scale = len(matrix), np.abs(matrix).max(initial=0)
    unit = np.eye(size, dtype=np.longdouble)
    if scale == 0 or size == 1:
        return np.diag(matrix).astype(np.longdouble), unit
    scaled = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(most_steps):
        off = unit - vectors.T @ vectors
        products = vectors.T @ scaled @ vectors
        values = np.diag(products) / (1 - np.diag(off))
        resolved = 2 * (np.linalg.norm(products - np.diag(values)) + np.linalg.norm(scaled) * np.linalg.norm(off))
        gaps = values - values[:, None]
        apart = np.abs(gaps) > resolved
        step = np.where(apart, (products + values * off) / np.where(apart, gaps, 1), off / 2)
        vectors = vectors + vectors @ step
        if np.abs(step).max() < 10 * _EPSILON * size:
            break
    order = np.argsort(-values)
    values, vectors = values[order], vectors[:, order]
    near = values[:-1] - values[1:] <= max(resolved, size * _EPSILON)
    for cluster in np.split(np.arange(size), np.flatnonzero(~near) + 1):
        if 1 < len(cluster) < size or (len(cluster) == size and resolved > size * _EPSILON):
            basis, middle = vectors[:, cluster], values[cluster].mean()
            inner = basis.T @ (scaled - middle * unit) @ basis
            if np.abs(inner).max() > size * _EPSILON:
                inside, turn = refined_eigen((inner + inner.T) / 2, most_steps)
                values[cluster], vectors[:, cluster] = middle + inside, basis @ turn
    for _ in range(2):
        vectors = vectors + vectors @ (unit - vectors.T @ vectors) / 2
    return values * scale, vectors


def _grid(batch: pa.RecordBatch, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``batch`` with usable vectors, and these as grid steps; one pair for each length, or for ``size`` alone."""
    vectors = batch["embedding"]
    lengths = np.asarray(vectors.value_lengths().fill_null(0))
    starts = np.asarray(vectors.offsets)[:-1]
    entries = vectors.values.to_numpy(zero_copy_only=False)
    for length in np.unique(lengths) if size is None else [size]:
        rows = np.flatnonzero(lengths == length) if length else []
        if len(rows):
            found = entries[starts[rows][:, None] + np.arange(length)]
            whole = np.isfinite(found).all(axis=1)
            yield rows[whole], np.clip(np.floor(GRID * found[whole]), -_FARTHEST, _FARTHEST).astype(np.int64)


def _totals(size: int, first: int, totals: np.ndarray) -> pa.RecordBatch:
    """Exact totals as rows of ``_SUMS``, numbered from ``first``."""
    return pa.RecordBatch.from_arrays(
        [pa.array([size] * len(totals), pa.int32()), pa.array(range(first, first + len(totals)), pa.int32()),
         pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))], ["size", "place", "total"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each length of vector their number (place 0) and the sum of each entry."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for rows, steps in _grid(batch):
            length = steps.shape[1]
            found[length] = found.get(length, 0) + np.array([len(rows), *steps.sum(axis=0).tolist()], object)
    for length, totals in found.items():
        yield _totals(length, 0, totals)


def exact_products(steps: np.ndarray) -> np.ndarray:
    """``steps.T @ steps`` without rounding, as Python integers."""
    total = np.zeros((steps.shape[1],) * 2, object)
    highest = int(np.abs(steps).max(initial=1)) ** 2 or 1
    if highest > _EXACT:
        return total + steps.astype(object).T @ steps.astype(object)
    rows = max(1, min(len(steps), _EXACT // highest))
    for at in range(0, len(steps), rows):
        part = steps[at:at + rows].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _multiply(middle: np.ndarray):
    """Sums of the products of all pairs of entries, after taking off ``middle``."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(middle)
        total = np.zeros((size, size), object)
        for batch in batches:
            for _, steps in _grid(batch, size):
                total += exact_products(steps - middle)
        yield _totals(size, 0, total[np.triu_indices(size)])

    return multiply


def _collected(sums: DataFrame) -> list[int]:
    """Totals over all partitions, by place."""
    return [int(r["total"]) for r in sums.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]


class Whitening:
    """Means, directions and scales learned from a table of vectors."""

    def __init__(self, n: int, sums: list[int], middle: np.ndarray, products: list[int], components: int) -> None:
        size = len(sums)
        self.n, self.middle = n, middle
        # What is left of the sums once ``middle``, the nearest grid step to each mean, is taken off.
        self.left = np.array([s - n * int(m) for s, m in zip(sums, middle, strict=True)], np.int64)
        square = np.zeros((size, size), object)
        square[np.triu_indices(size)] = products
        square = np.triu(square) + np.triu(square, 1).T
        left = self.left.astype(object)
        covariance = (n * square - np.outer(left, left)).astype(np.longdouble) / np.longdouble(n) ** 2
        values, vectors = refined_eigen(covariance)
        trace = np.trace(covariance)
        used = min(components, int((values > size * 2.0 ** -50 * trace).sum()))
        self.explained = (values[:used] / trace if used else values[:0]).astype(np.float64)
        self.directions = (vectors[:, :used] / np.sqrt(values[:used])).astype(np.float64)

    def apply(self, steps: np.ndarray) -> np.ndarray:
        """Whitened coordinates of vectors given as grid steps."""
        return (steps - self.middle - self.left / self.n) @ self.directions

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Exact squared distances from the mean, times ``n`` squared; none where 64 bits cannot hold one."""
        near = steps - self.middle
        if self.n * (int(np.abs(near).max(initial=0)) + 1) >= 1 << 31 or steps.shape[1] >= 1 << 10:
            off = self.n * near.astype(object) - self.left.astype(object)
            return [d if d < 1 << 63 else None for d in (off * off).sum(axis=1)]
        off = self.n * near - self.left
        return (off * off).sum(axis=1)


def _spread(model):
    """Sums of the products of whitened coordinates, and of the coordinates themselves."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        white = model.value
        size = white.directions.shape[1]
        total = np.zeros((size + 1, size))
        for batch in batches:
            for _, steps in _grid(batch, len(white.middle)):
                found = white.apply(steps)
                total += np.vstack([found.T @ found, found.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    return spread


def _whiten(model):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        white = model.value
        for batch in batches:
            for rows, steps in _grid(batch, len(white.middle)):
                found = white.apply(steps)
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(rows)), pa.array(white.deviations(steps), pa.int64()),
                     pa.ListArray.from_arrays(offsets, found.ravel())], ["vec_id", "deviation", "_white"])

    return whiten


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """A whitening learned from all usable ``embedding`` vectors; none if there are none.

    Where vectors differ in length, those of the commonest length count, ties to the longest.
    """
    sums = vectors.mapInArrow(_add_up, _SUMS).groupBy("size", "place").agg(F.sum("total").alias("total"))
    common = sums.filter("place = 0 AND total > 0").orderBy(F.desc("total"), F.desc("size")).first()
    if not common:
        return None
    n, *totals = _collected(sums.filter(F.col("size") == common["size"]))
    middle = np.array([(2 * t + n) // (2 * n) for t in totals], np.int64)
    return Whitening(n, totals, middle, _collected(vectors.mapInArrow(_multiply(middle), _SUMS)), components)


def whitened_embeddings(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten the ``embedding`` of every row of ``table``.

    Entries are put on a grid of 1/64. Returns a row for each vector and component (numbered from 1 by falling
    variance): ``vec_id``, ``component``, ``n`` (vectors learned from), ``deviation`` (exact squared distance from the
    mean in grid steps, times ``n`` squared; null beyond 64 bits), ``whitened``, ``explained`` (the component's share
    of the whole variance) and ``identity_error`` (how far the covariance of all ``whitened`` is from the identity).

    Rows are left out whose vector is null or empty, holds a null, an infinity or a NaN, or has another length than most
    vectors. Repeated rows each count and are each returned. Directions whose variance is none, or lost to rounding beside the whole, are no components, so
    equal vectors or an empty table give no rows. Other columns are not read.
    """
    id_type = table.schema["vec_id"].dataType.simpleString()
    vectors = table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    white = fit_whitening(vectors, components)
    context = table.sparkSession.sparkContext
    if white is None or not len(white.explained):
        return table.sparkSession.createDataFrame(
            [], f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    model, size = context.broadcast(white), len(white.explained)
    totals = vectors.mapInArrow(_spread(model), "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.array([r["total"] for r in totals.orderBy("place").collect()]).reshape(size + 1, size) / white.n
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(size)).max())

    rows = vectors.mapInArrow(_whiten(model), f"vec_id {id_type}, deviation bigint, _white array<double>")
    shares = F.array(*[F.lit(float(e)) for e in white.explained])
    return rows.select("vec_id", "deviation", F.posexplode("_white").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(white.n).cast("bigint").alias("n"), "deviation", "whitened",
        shares[F.col("_at")].alias("explained"), F.lit(error).alias("identity_error"))
