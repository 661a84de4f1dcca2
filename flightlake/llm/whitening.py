"""Embedding whitening: uncorrelated components of unit variance.

Entries are put on a grid of whole numbers, so that counts, sums and the
distance of a vector from the mean are exact.  The model is fitted on the
distinct grid vectors.  Tasks add up the scatter of the centred vectors; only
that square matrix, whose size does not depend on the number of vectors,
reaches the driver.  There a pivoted Cholesky factorisation gives a triangular
factor, whose columns one-sided Jacobi rotations make orthogonal: their squared
norms are the eigenvalues, their directions the components.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.once import written
from flightlake.llm.words import gathered
from flightlake.sources.tables import table_path

#: Grid steps per unit, and the number that stands for zero.
GRID_STEPS = 64
GRID_ZERO = 1_000_000
#: Grid values beyond this size count as this size.
_FURTHEST = float(1 << 40)


class Whitening(NamedTuple):
    """``count`` distinct vectors, their ``sums`` and mean (``whole + rest``) in
    grid steps from zero; components as columns, with eigenvalues and shares."""

    count: int
    sums: list[int]
    whole: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.whole) - self.rest

    def deviations(self, steps: np.ndarray) -> pa.Array:
        """Exact sums of ``(count * x - sum)**2``; NULL beyond the range of a long."""
        if not len(self.sums):
            return pa.array(np.zeros(len(steps), np.int64))
        apart = self.count * self.centred(steps)
        fits = (apart * apart).sum(1) < 9.2e18
        exact = np.zeros(len(steps), np.int64)
        whole = self.count * (steps[fits] - self.whole) - np.array(
            [s - self.count * int(m) for s, m in zip(self.sums, self.whole)], np.int64)
        exact[fits] = (whole * whole).sum(1)
        return pa.array(exact, mask=~fits)


def grid_steps(vector: Column) -> Column:
    """Entries as whole grid steps from zero, rounded down."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(
        c.cast("double") * GRID_STEPS, F.lit(_FURTHEST)), F.lit(-_FURTHEST))))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(fit: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of each dimension."""
    def rows(batches):
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(width + 1)), pa.array(np.append(x.sum(0), len(x)))], ["place", "total"])

    found = fit.mapInArrow(rows, "place long, total long").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = {r.place: int(r.total) for r in found.collect()}
    return totals.get(width, 0), [totals.get(i, 0) for i in range(width)]


def _scatter(fit: DataFrame, width: int, made) -> np.ndarray:
    """Sum over all vectors of the outer products of ``made(x)`` with itself."""
    size = made(np.zeros((1, width), np.int64)).shape[1]
    upper = np.triu_indices(size)

    def rows(batches):
        total = np.zeros((size, size))
        for batch in batches:
            y = made(_matrix(batch.column("x"), width))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["place", "total"])

    found = gathered(fit.mapInArrow(rows, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")))
    out = np.zeros((size, size))
    at = found["place"]
    out[upper[0][at], upper[1][at]] = out[upper[1][at], upper[0][at]] = found["total"]
    return out


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``f`` with ``f @ f.T`` equal to the positive semidefinite ``scatter``.

    Rows come in the order of ``scatter``; taken in order of the pivots they are
    lower triangular.  There is one column for each direction in which the data
    vary by more than rounding errors.
    """
    left = np.diag(scatter).copy()
    least = len(left) * np.finfo(float).eps * left.max(initial=0.0)
    columns = []
    for _ in range(len(left)):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            break
        done = np.array(columns).reshape(len(columns), len(left))
        column = (scatter[:, pivot] - done.T @ done[:, pivot]) / np.sqrt(left[pivot])
        column[left < 0] = 0.0
        left -= column * column
        left[pivot] = -np.inf
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(left)).T


def rotate_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Make the columns orthogonal by one-sided Jacobi rotations, largest norm first.

    Each sweep meets every pair of columns once; pairs without a column in
    common turn together.
    """
    a = factor.copy()
    size = a.shape[1]
    order = list(range(size + size % 2))
    for _ in range(sweeps):
        slant = 0.0
        for _ in range(len(order) - 1):
            half = len(order) // 2
            pairs = [(min(p), max(p)) for p in zip(order[:half], reversed(order[half:])) if max(p) < size]
            i, j = np.array(pairs, int).reshape(-1, 2).T
            x, y = a[:, i], a[:, j]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            slant = max(slant, np.max(np.abs(xy) / np.sqrt(np.maximum(xx * yy, 1e-300)), initial=0.0))
            ratio = (yy - xx) / np.where(xy == 0, 1.0, 2 * xy)
            turn = np.where(xy == 0, 0.0, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.sqrt(1 + ratio * ratio)))
            cos = 1 / np.sqrt(1 + turn * turn)
            a[:, i], a[:, j] = cos * (x - turn * y), cos * (turn * x + y)
            order = [order[0], order[-1], *order[1:-1]]
        if slant < 1e-14:
            break
    return a[:, np.argsort(-(a * a).sum(0), kind="stable")]


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Fit on the distinct vectors ``x`` (whole grid steps), each counted once.

    Only vectors of the length that most distinct vectors have are used (of
    equally frequent lengths the longest).
    """
    distinct = written(vectors.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    fit = distinct.where(F.size("x") == width)
    count, sums = _sums(fit, width) if width else (0, [])
    whole = np.array([s // count for s in sums], np.int64)
    rest = np.array([s % count / count for s in sums])
    blank = Whitening(count, sums, whole, rest, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    if not width:
        return blank
    scatter = _scatter(fit, width, blank.centred)
    rotated = rotate_columns(pivoted_cholesky(scatter))[:, :components]
    norms = np.sqrt((rotated * rotated).sum(0))
    found = blank._replace(components=rotated / norms, eigenvalues=norms ** 2 / count,
                           explained=norms ** 2 / max(np.trace(scatter), 1e-300))
    if not len(norms):
        return found

    def with_one(x):
        return np.column_stack((whitened(found, x), np.ones(len(x))))

    # The last column holds the means, which the covariance is taken about.
    products = _scatter(fit, width, with_one) / count
    means = products[:-1, -1]
    covariance = products[:-1, :-1] - np.outer(means, means)
    return found._replace(identity_error=float(np.abs(covariance - np.eye(len(norms))).max()))


def whitened(model: Whitening, steps: np.ndarray) -> np.ndarray:
    """Projections on the components, in standard deviations."""
    return model.centred(steps) @ (model.components / np.sqrt(model.eigenvalues))


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = 16) -> tuple[DataFrame, Whitening]:
    """Whiten every usable vector; returns the rows and the fitted model.

    Vectors that are null, hold null or non-finite entries, or differ in length
    from most others are left out.  Repeated rows and ids stay as they are.

    Rows: the id, ``deviation`` (exact squared distance from the mean, in grid
    steps times the number of fitted vectors; NULL beyond the range of a long)
    and ``whitened``, one number per component.  There are fewer components than
    asked for where the vectors vary in fewer directions, none where all are equal.
    """
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(vector.isNotNull() & usable).select(F.col(id_column).alias("_id"), grid_steps(vector).alias("x"))
    model = fit_whitening(rows, components)
    width = len(model.sums)

    def project(batches):
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            y = whitened(model, x)
            places = pa.array(np.arange(len(x) + 1, dtype=np.int32) * np.int32(y.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), model.deviations(x), pa.ListArray.from_arrays(places, pa.array(y.ravel()))],
                ["_id", "deviation", "whitened"])

    kind = rows.schema["_id"].dataType.simpleString()
    found = rows.where((F.size("x") == width) & (F.size("x") > 0)).mapInArrow(
        project, f"_id {kind}, deviation long, whitened array<double>")
    return found.withColumnRenamed("_id", id_column), model


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row each."""
    rows, model = whiten(spark.read.parquet(table_path(root, "embeddings")))
    shares = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
