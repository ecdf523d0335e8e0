"""Whiten vectors: uncorrelated components of unit variance, the strongest first.

Two passes over the vectors add up their mean and their scatter about it, so that
a large common offset costs no precision.  The scatter matrix, as wide as one
vector, is factored on the Spark driver: a pivoted Cholesky factor, whose columns
one-sided Jacobi rotations then make orthogonal.  The squared lengths of the
rotated columns are the eigenvalues and their directions the components, small
ones as precise as large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.llm.storage import staged
from cuenca.sources.tables import read_table

Model = dict[int, tuple[int, np.ndarray, np.ndarray, np.ndarray]]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with factor @ factor.T = matrix, and a column for each independent dimension.

    Taking the largest remaining variance next makes the factor triangular in
    that order, until what remains is within the rounding of the largest one.
    """
    left, factor = matrix.copy(), []
    noise = len(matrix) * np.finfo(float).eps * np.diag(matrix).max()
    while True:
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= noise:
            return np.array(factor).reshape(-1, len(matrix)).T
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left = left - np.outer(column, column)
        left[pivot], left[:, pivot] = 0, 0
        factor.append(column)


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, which leaves factor @ factor.T as it is.

    Each step turns disjoint pairs at once; a full sweep meets every pair.
    """
    columns = factor.copy()
    ring = np.arange(columns.shape[1] + columns.shape[1] % 2)
    if columns.shape[1] % 2:
        columns = np.hstack([columns, np.zeros((len(columns), 1))])
    turned = True
    while turned:
        turned = False
        for _ in range(len(ring) - 1):
            a, b = ring[:len(ring) // 2], ring[len(ring) // 2:][::-1]
            u, v = columns[:, a], columns[:, b]
            uu, vv, uv = (u * u).sum(0), (v * v).sum(0), (u * v).sum(0)
            apart = np.abs(uv) > 1e-15 * np.sqrt(uu * vv) * len(columns)
            if apart.any():
                turned = True
                ratio = np.where(apart, (vv - uu) / np.where(apart, 2 * uv, 1), 0)
                tangent = np.where(apart, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                columns[:, a], columns[:, b] = cosine * u - sine * v, sine * u + cosine * v
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
    return columns[:, :factor.shape[1]]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above 0, falling, and the unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    lengths = np.linalg.norm(columns, axis=0)
    order = np.argsort(-lengths, kind="stable")
    return lengths[order] ** 2, columns[:, order] / lengths[order]


def _whole(batches: Iterator[pa.RecordBatch], steps: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Vectors of one length at a time, as whole numbers of steps."""
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            yield rows, np.floor(rows.column("vector").flatten().to_numpy() * steps).astype(np.int64).reshape(-1, size)


def _added(vectors: DataFrame, kind: str, steps: int, part: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """What ``part`` makes of the vectors of each length, added up over all tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for _, whole in _whole(batches, steps):
            totals[whole.shape[1]] = totals.get(whole.shape[1], 0) + part(whole)
        yield pa.record_batch({"size": pa.array(list(totals), pa.int32()),
                               "total": pa.array(list(totals.values()), pa.list_(pa.int64() if kind == "long" else pa.float64()))})

    rows = (vectors.select("vector").mapInArrow(add, f"size int, total array<{kind}>")
            .select("size", F.posexplode("total")).groupBy("size", "pos").agg(F.sum("col").alias("total"))
            .groupBy("size").agg(F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("total")))
    return {row["size"]: np.array(row["total"]) for row in rows.collect()}


def _squares(whole: np.ndarray) -> np.ndarray:
    """The exact sum of squares of each row, in Python integers where 64 bits are too few."""
    if whole.size and float(np.abs(whole).max()) ** 2 * whole.shape[1] >= 2**62:
        whole = whole.astype(object)
    return (whole * whole).sum(axis=1)


def fit_whitening(usable: DataFrame, components: int, steps: int) -> Model:
    """For each length of vector: their number, sums, components scaled to unit variance, and shares of variance."""
    sums = _added(usable, "long", steps, lambda x: np.append(x.sum(axis=0), len(x)))
    count = {size: int(total[-1]) for size, total in sums.items()}

    def scatter(x: np.ndarray) -> np.ndarray:
        size = x.shape[1]
        centred = (count[size] * x - sums[size][:-1]) / count[size]
        return (centred.T @ centred).ravel()

    model = {}
    for size, total in _added(usable, "double", steps, scatter).items():
        covariance = total.reshape(size, size) / count[size]
        values, directions = principal_components(covariance)
        model[size] = (count[size], sums[size][:-1], (directions / np.sqrt(values))[:, :components],
                       (values / np.trace(covariance))[:components] if len(values) else values)
    return model


def whiten_vectors(vectors: DataFrame, components: int = 8, steps: int = 1024, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: id, n, deviation, whitened and explained.

    Entries are first rounded down to whole multiples of 1 / ``steps``, which
    makes sums exact in any order.  n is the number of vectors fitted and
    deviation the exact sum over all dimensions of (n * x - sum of x) squared, x
    counting steps.  whitened holds the first ``components`` components, fewer if
    the vectors vary in fewer directions and none if all are equal; explained
    holds each one's share of the total variance.

    A vector that is null or empty, or holds a null or non-finite entry, gets no
    row.  Vectors of different lengths are whitened apart.  Repeated rows count
    each time; an empty table gives an empty one; other columns are ignored.
    Entries must stay below 2**40 in size, and lengths in the thousands.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    model = fit_whitening(usable, components, steps)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, whole in _whole(batches, steps):
            n, total, directions, explained = model[whole.shape[1]]
            away = n * whole - total
            yield pa.record_batch({
                "id": rows.column("id"), "n": pa.array(np.full(len(away), n), pa.int64()),
                "deviation": pa.array([int(d) for d in _squares(away)], pa.decimal128(38, 0)),
                "whitened": pa.array(list(away / n @ directions), pa.list_(pa.float64())),
                "explained": pa.array([explained] * len(away), pa.list_(pa.float64()))})

    kind = vectors.schema[id_col].dataType.simpleString()
    return usable.mapInArrow(
        project, f"id {kind}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>"
    ).withColumnRenamed("id", id_col)


def identity_error(whitened: DataFrame, components: int = 8) -> Column:
    """The largest entry, by size, of the covariance of ``whitened`` minus the identity; null without rows."""
    part = lambda i: F.try_element_at("whitened", F.lit(i + 1))
    errors = [F.abs(F.covar_pop(part(i), part(j)) - int(i == j)) for i in range(components) for j in range(i + 1)]
    return F.lit(whitened.agg(F.array_max(F.array(*errors))).first()[0]).cast("double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first eight whitened components, one per row, and how white they are together."""
    whitened = staged(whiten_vectors(read_table(spark, folder, "embeddings")))
    error = identity_error(whitened)
    return whitened.select("vec_id", "n", "deviation", "explained", F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("col").alias("whitened"), F.col("explained")[F.col("pos")].alias("explained"), error.alias("identity_error"))
