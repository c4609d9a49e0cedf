"""Whitening of embeddings: projection on their leading components, scaled to unit variance.

Tasks add up sums and centred products of their rows; only one matrix as wide
as the vectors reaches the driver.  There its leading eigenvectors are found and
sent back to project every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hydrospark.session import ship_package

EPSILON = np.finfo(np.float64).eps
#: Eigenvalues this close to each other, as a share of the largest, get their vectors made orthogonal.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a similar tridiagonal matrix, and the Householder vectors that lead to it."""
    rest = matrix.copy()
    size = len(rest)
    side, mirrors = np.zeros(max(0, size - 1)), []
    for at in range(size - 1):
        mirror = rest[at + 1 :, at].copy()
        length = np.linalg.norm(mirror)
        side[at] = -np.copysign(length, mirror[0])
        mirror[0] += np.copysign(length, mirror[0])
        norm = np.linalg.norm(mirror)
        mirror = mirror / norm if norm else mirror
        block = rest[at + 1 :, at + 1 :]
        image = block @ mirror
        image -= (mirror @ image) * mirror
        block -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        mirrors.append(mirror)
    return rest.diagonal().copy(), side, mirrors


def count_below(diagonal: np.ndarray, side: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each bound, by its Sturm sequence."""
    tiny = np.finfo(np.float64).tiny / EPSILON
    ratio = np.ones(len(bounds))
    below = np.zeros(len(bounds), int)
    for value, before in zip(diagonal, [0.0, *side], strict=True):
        ratio = value - bounds - before * (before / ratio)
        ratio[np.abs(ratio) < tiny] = -tiny
        below += ratio < 0
    return below


def leading_values(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.abs(np.concatenate([side, [0.0]])) + np.abs(np.concatenate([[0.0], side]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(1, count + 1)  # so many eigenvalues are smaller
    for _ in range(110):
        middle = (low + high) / 2
        above = count_below(diagonal, side, middle) > wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return (low + high) / 2


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    scale = np.abs(matrix).max() or 1.0
    diagonal, side, mirrors = tridiagonal(matrix / scale)
    values = leading_values(diagonal, side, count)
    narrow = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    spread = np.abs(narrow).sum(1).max()
    draws = np.random.default_rng(1)
    vectors = np.zeros((size, count))
    for at, value in enumerate(values):
        close = vectors[:, :at][:, np.abs(values[:at] - value) <= CLUSTER * spread]
        # Just off the eigenvalue the system can be solved; equal eigenvalues get different offsets.
        shifted = narrow - (value + (at + 1) * 4 * EPSILON * (spread or 1.0)) * np.eye(size)
        vector = draws.normal(size=size)
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= close @ (close.T @ vector)
                vector /= np.linalg.norm(vector)
        vectors[:, at] = vector
    for at in reversed(range(len(mirrors))):
        vectors[at + 1 :] -= 2 * np.outer(mirrors[at], mirrors[at] @ vectors[at + 1 :])
    vectors *= np.where(vectors[np.abs(vectors).argmax(0), np.arange(count)] < 0, -1.0, 1.0)
    return np.einsum("ij,ik,kj->j", vectors, matrix, vectors), vectors


def on_grid(vector: Column, steps: int = 1024, shift: int = 100_000) -> Column:
    """Each entry as a whole number of ``1 / steps``, moved up by ``shift``; null for a vector with null or non-finite entries."""
    entry = lambda value: F.try_add(F.floor(value.cast("double") * steps), F.lit(shift))
    finite = F.forall(vector, lambda value: F.coalesce(~F.isnan(value) & (F.abs(value.cast("double")) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, entry))


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _add_up(rows: DataFrame, each: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``each(batch)``, a matrix of fixed shape, over all batches; None without rows.

    Every task sends its sum line by line; lines are then added up by number.
    """
    arrow = pa.list_(pa.int64() if kind == "long" else pa.float64())
    schema = f"line int, part array<{kind}>"

    def send(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([*sums], pa.int32()), pa.array([*sums.values()], arrow)], ["line", "part"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                total = each(batch) if total is None else total + each(batch)
        if total is not None:
            yield send(dict(enumerate(total)))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[line] = sums.get(line, 0) + part.values.to_numpy()
        yield send(sums)

    lines = rows.mapInArrow(within, schema).repartition("line").mapInArrow(across, schema).collect()
    return np.array([line.part for line in sorted(lines)]) if lines else None


def whiten(points: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each row's place on the leading components of all rows.

    ``vector`` holds whole numbers (see :func:`on_grid`), so that sums are exact
    in any order.  Rows whose vector is null, holds a null, or differs in length
    from most others are left out; among equally common lengths the longest
    counts.  Keys may be null or repeat; every row is a point of its own.

    Returns, per row and component (1, 2 ... by falling variance): the key column, ``component``, ``n``
    (rows used), ``deviation`` (squared distance of n times the row from the
    sum of all; null if beyond a long), ``whitened`` (null on a component without variance),
    ``explained`` (its share of all variance, null if there is none) and ``identity_error`` (largest entry by
    which the covariance of the whitened rows departs from the identity).
    """
    spark = points.sparkSession
    ship_package(spark)
    rows = points.select(F.col(key).alias("key"), F.col(vector).cast("array<bigint>").alias("vector")).filter(
        F.size("vector") > 0).filter(~F.exists("vector", F.isnull))
    lengths = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    kind = rows.schema["key"].dataType.simpleString()
    if lengths is None:
        return spark.createDataFrame([], f"`{key}` {kind}, {columns}")
    width, n = lengths.width, lengths.n
    rows = rows.filter(F.size("vector") == width)
    sums = _add_up(rows, lambda batch: _rows(batch, width).sum(0)[None], "long")[0]

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (n * _rows(batch, width) - sums) / n

    def products(batch: pa.RecordBatch) -> np.ndarray:
        part = centred(batch)
        return part.T @ part

    covariance = _add_up(rows, products, "double") / n
    count = min(components, width)
    values, vectors = leading_components((covariance + covariance.T) / 2, count)
    trace = float(covariance.trace())
    real = values > width * EPSILON * trace
    projection = spark.sparkContext.broadcast(vectors[:, real] / np.sqrt(values[real]))  # vector width x components

    def whitened_products(batch: pa.RecordBatch) -> np.ndarray:
        part = centred(batch) @ projection.value
        part = np.column_stack([part, np.ones(len(part))])
        return part.T @ part

    error = 0.0
    if real.any():
        moments = _add_up(rows, whitened_products, "double") / n
        means = moments[-1, :-1]
        error = float(np.abs(moments[:-1, :-1] - np.outer(means, means) - np.eye(len(means))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * _rows(batch, width) - sums
            beyond = np.square(apart.astype(np.float64)).sum(1) >= 2.0**63 * (1 - 1e-9)
            places = np.full((len(batch), count), np.nan)
            places[:, real] = apart / n @ projection.value
            each = lambda column: column.take(pa.array(np.repeat(np.arange(len(batch)), count)))
            whole = len(batch) * count
            yield pa.RecordBatch.from_arrays([
                each(batch.column("key")), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))), pa.array(np.full(whole, n)),
                each(pa.array(np.square(apart).sum(1), mask=beyond)), pa.array(places.ravel(), from_pandas=True),
                pa.array(np.tile(values / trace if trace else np.full(count, np.nan), len(batch)), from_pandas=True), pa.array(np.full(whole, error)),
            ], ["key", *(column.split()[0] for column in columns.split(", "))])

    return rows.mapInArrow(project, f"key {kind}, {columns}").withColumnRenamed("key", key)
