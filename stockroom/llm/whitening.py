"""Whiten embeddings: project them on their leading principal components, each scaled to variance one.

Tasks add up sums and centred products of the vectors; only a matrix as large
as the vectors' dimension reaches the driver.  There, Householder reflections
make it tridiagonal, bisection by Sturm counts finds its leading eigenvalues,
and inverse iteration their components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.vectors import FINITE, matrix
from stockroom.session import materialize

EPS = float(np.finfo(float).eps)


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix T, and Q with a = Q T Q'."""
    a, q = a.copy(), np.eye(len(a))
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if size := np.linalg.norm(mirror):
            mirror /= size
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def eigenvalues_below(x: np.ndarray, diagonal: np.ndarray, off: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are less than each ``x``: its Sturm sequence's sign changes."""
    count, pivot = np.zeros(len(x), int), np.ones(len(x))
    for d, e in zip(diagonal, np.concatenate(([0.0], off))):
        pivot = d - x - e * e / pivot
        pivot[pivot == 0] = np.finfo(float).tiny ** 0.5
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    around = np.abs(np.concatenate((off, [0.0]))) + np.abs(np.concatenate(([0.0], off)))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    place = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = eigenvalues_below(middle, diagonal, off) > place
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) by inverse iteration; those of close eigenvalues are kept at right angles."""
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size = np.abs(t).max()
    start, found = np.random.default_rng(1), []
    for value in values:
        close = [v for v, other in zip(found, values) if abs(other - value) <= 1e-3 * size]
        x = start.standard_normal(len(t))
        for _ in range(5):
            # Slightly beside the eigenvalue, where the equations have one solution.
            x = np.linalg.solve(t - (value + 4 * EPS * size) * np.eye(len(t)), x)
            x /= np.linalg.norm(x)
            for _ in range(2):
                for v in close:
                    x -= (v @ x) * v
            x /= np.linalg.norm(x)
        found.append(x)
    return np.array(found).T.reshape(len(t), len(values))


def components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their unit vectors (columns), leaving out those without variance."""
    if not len(covariance):
        return np.empty(0), np.empty((0, 0))
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(k, len(covariance)))
    values = values[values > len(covariance) * EPS * np.trace(covariance)]
    vectors = q @ eigenvectors(diagonal, off, values)
    largest = vectors[np.abs(vectors).argmax(0), np.arange(len(values))]
    return values, vectors * np.sign(largest)


def totals(vectors: DataFrame, width: int) -> list[int]:
    """The exact sum of each dimension of whole-number vectors x."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, object)
        for batch in batches:
            x = matrix(batch.column(0), width)
            # Halves can't leave 64 bits within a batch.
            total += (x >> 32).sum(0).astype(object) * 2**32 + (x & (2**32 - 1)).sum(0).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array([str(t) for t in total], pa.string())], ["i", "total"])

    found = vectors.select("x").mapInArrow(add, "i long, total string").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    known = {r.i: int(r.total) for r in found.collect()}
    return [known.get(i, 0) for i in range(width)]


def covariance(vectors: DataFrame, width: int, n: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Mean products of the ``size`` columns that ``centred`` makes of ``n`` vectors x."""
    upper = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = centred(matrix(batch.column(0), width))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*upper, total[upper])], ["i", "j", "total"])

    out = np.zeros((size, size))
    for i, j, total in vectors.select("x").mapInArrow(add, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        out[i, j] = out[j, i] = total / n
    return out


def whitened(vectors: DataFrame, k: int = 4, scale: float = 256) -> DataFrame:
    """Each vector (vec_id, embedding) projected on the ``k`` leading principal components.

    A component c of a vector becomes the whole number x = floor(``scale`` *
    c).  Means, covariance and components are those of the n different
    vectors, each counted once.  Returns a row for each vector and component:
    vec_id, component (from 1, by falling variance), n, deviation (the sum of
    (n * x - S) ** 2 over dimensions with sums S; null beyond 64 bits),
    whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the result is from the
    identity, measured, the same in each row).

    Vectors that are null or hold null or non-finite components give no rows,
    nor do those whose whole numbers don't fit 64 bits.  A shorter vector
    counts as ending in zeros.  There are fewer components where the vectors
    vary in fewer dimensions, so none, and no rows, if all are equal.
    """
    fits = F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < 2.0**63)
    rows = vectors.where(FINITE).where(fits).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("x"))
    short, width = rows.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    width = width or 0
    if short != width:
        rows = rows.withColumn("x", F.expr(f"concat(x, array_repeat(0L, {width} - size(x)))"))
    different = materialize(rows.select("x").distinct(), "vectors")
    n, sums = different.count(), totals(different, width)
    mean = np.array([s / n for s in sums] if n else [0.0] * width)
    spread = covariance(different, width, max(n, 1), lambda x: x - mean, width)
    values, axes = components(spread, k)
    axes = axes / np.sqrt(values)
    error = np.abs(covariance(different, width, max(n, 1), lambda x: (x - mean) @ axes, len(values)) - np.eye(len(values))).max(initial=0)
    explained = values / np.trace(spread) if len(values) else values
    wrapped = np.array([s % 2**64 for s in sums], np.uint64).view(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), width)
            white = (x - mean) @ axes
            # Whole numbers may leave 64 bits on the way to a result that fits.
            away = ((n * x - wrapped) ** 2).sum(1)
            beyond = ((n * (x - mean)) ** 2).sum(1) >= 2.0**63
            many = len(values)
            columns = [batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), many))), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x)))]
            columns += [pa.array(np.repeat(away, many), mask=np.repeat(beyond, many)), pa.array(white.ravel()), pa.array(np.tile(explained, len(x)))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = dict(rows.dtypes)["vec_id"]
    found = rows.mapInArrow(project, f"vec_id {kind}, component int, deviation long, whitened double, explained double")
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(float(error)).alias("identity_error"))
