"""Whitening: uncorrelated coordinates of unit variance for embedding vectors.

Entries are first rounded down to a grid (``scale`` steps per unit), so sums over
any number of rows are exact whole numbers.  The covariance is that of the
distinct vectors, so copies don't pull it.  It is factored by a Cholesky
decomposition with pivots, and one-sided Jacobi rotations then make the columns
of that triangular factor orthogonal: their squared lengths are the eigenvalues,
their directions the components.

A vector takes part if it has no NULL, NaN or infinite entry and has the most
frequent length (the longer one on a tie).  Rows that repeat are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Whitening(NamedTuple):
    """``components`` has one unit vector a row, by falling eigenvalue (all above zero)."""

    rows: int
    sums: np.ndarray
    covariance: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray

    def explained(self) -> np.ndarray:
        """Share of the whole variance that each component has."""
        return self.eigenvalues / max(np.trace(self.covariance), np.finfo(float).tiny)

    def identity_error(self, count: int) -> float:
        """How far the covariance of the first ``count`` whitened coordinates over
        the distinct vectors is from the identity: the largest absolute entry."""
        turn = self.components[:count] / np.sqrt(self.eigenvalues[:count, None])
        return float(np.abs(turn @ self.covariance @ turn.T - np.eye(len(turn))).max(initial=0))


def on_grid(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """The rows of ``vectors`` that take part, with the grid point as ``_grid``."""
    finite = F.forall(column, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    usable = vectors.where(F.col(column).isNotNull() & finite)
    length = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size(column) == (length["length"] if length else 0))
    return usable.withColumn("_grid", F.transform(column, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of all pairs of columns, with a first column of ones."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column(0))
            x = np.column_stack([np.ones(len(x), np.int64), x])
            exact = float(np.abs(x).max()) ** 2 * len(x) < 2**53
            products = (x.T.astype(float) @ x).astype(np.int64) if exact else x.T.astype(object) @ x.astype(object)
            total = total + products.astype(object)
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        values = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "value"])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Columns whose products sum up to ``matrix``, taking the largest diagonal
    entry that is left as each next pivot; as many columns as its rank."""
    left = matrix.copy()
    least = left.diagonal().max(initial=0) * len(left) * np.finfo(float).eps
    columns = []
    while len(columns) < len(left) and left[pivot := int(left.diagonal().argmax()), pivot] > least:
        column = left[pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot] = left[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def orthogonalised(factor: np.ndarray, sweeps: int = 50) -> np.ndarray:
    """Rotate pairs of columns until all are at right angles.  A sweep meets each
    pair once; pairs without a common column turn together."""
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    half = columns.shape[1] // 2
    ring = np.arange(2 * half)
    for _ in range(sweeps if half else 0):
        widest = 0.0
        for _ in range(2 * half - 1):
            a, b = columns[:, ring[:half]], columns[:, ring[half:][::-1]]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            skew = np.abs(ab) / np.sqrt(np.maximum(aa * bb, np.finfo(float).tiny))
            widest = max(widest, skew.max())
            ratio = (bb - aa) / (2 * np.where(ab == 0, 1, ab))
            tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.sqrt(1 + ratio * ratio)) * (ab != 0)
            cosine = 1 / np.sqrt(1 + tangent * tangent)
            columns[:, ring[:half]] = cosine * (a - tangent * b)
            columns[:, ring[half:][::-1]] = cosine * (b + tangent * a)
            ring[1:] = np.roll(ring[1:], 1)
        if widest < len(factor) * np.finfo(float).eps:
            break
    return columns


def fit(vectors: DataFrame, column: str = "embedding", scale: int = 256) -> Whitening:
    """Learn the components from the distinct grid points of ``vectors``.

    Only sums of products reach the driver: one row per pair of dimensions.
    Without vectors there are no components."""
    distinct = on_grid(vectors, column, scale).select("_grid").distinct()
    sums = (distinct.mapInArrow(_moments, "i int, j int, value decimal(38,0)").groupBy("i", "j")
            .agg(F.sum("value").alias("value")).collect())
    size = max((row["j"] for row in sums), default=0) + 1
    moments = np.zeros((size, size), object)
    for i, j, value in sums:
        moments[i, j] = moments[j, i] = int(value)
    rows, total = moments[0, 0], moments[0, 1:]
    # whole numbers, so nothing is lost by centring products instead of entries
    covariance = ((rows * moments[1:, 1:] - np.outer(total, total)) / max(rows, 1) ** 2).astype(float)
    turned = orthogonalised(pivoted_cholesky(covariance))
    eigenvalues = (turned * turned).sum(0)
    order = np.argsort(-eigenvalues, kind="stable")[:np.count_nonzero(eigenvalues)]
    eigenvalues = eigenvalues[order]
    return Whitening(rows, total.astype(np.int64), covariance, eigenvalues, (turned[:, order] / np.sqrt(eigenvalues)).T)


def whiten(vectors: DataFrame, model: Whitening, components: int, column: str = "embedding", scale: int = 256) -> DataFrame:
    """The rows that take part, with two more columns (which replace any of the same names):

    ``whitened``: coordinates along the first ``components`` components, fewer if
    the vectors span fewer dimensions; ``deviation``: squared distance of the grid
    point from the mean, times the squared number of distinct vectors, or NULL if
    it doesn't fit in 64 bits.
    """
    turn = (model.components[:components] / np.sqrt(model.eigenvalues[:components, None])).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("_grid"))
            fits = ((x - model.sums / model.rows) ** 2).sum(1) * float(model.rows) ** 2 < 2**63 - 2**40
            deviation = ((model.rows * x - model.sums) ** 2).sum(1)
            coordinates = (x - model.sums / model.rows) @ turn
            offsets = np.arange(len(x) + 1, dtype=np.int32) * turn.shape[1]
            rest = batch.drop_columns(["_grid"])
            yield pa.record_batch([*rest.columns, pa.array(deviation, mask=~fits), pa.ListArray.from_arrays(offsets, coordinates.ravel())],
                                  [*rest.schema.names, "deviation", "whitened"])

    rows = on_grid(vectors.drop("deviation", "whitened"), column, scale)
    schema = rows.drop("_grid").schema.add("deviation", "long").add("whitened", T.ArrayType(T.DoubleType()))
    return rows.mapInArrow(project, schema)
