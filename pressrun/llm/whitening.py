"""Whiten embeddings: uncorrelated components of unit variance.

Entries are put on a grid, so that counts and sums are exact whole numbers.  Each
distinct vector counts once, and copies don't tilt the result.  Tasks add up the
centred scatter matrix of their vectors, and these partial matrices are added up
in steps across the cluster; only one matrix, as large as the dimension squared,
reaches the driver.

There a pivoted Cholesky factorisation turns the scatter into a triangular
factor, and one-sided Jacobi rotations make the columns of that factor
orthogonal.  The squared column norms are then the eigenvalues and the
normalised columns the components.  The scatter is never diagonalised itself,
which keeps small eigenvalues accurate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressrun.llm.blocks import record_batch
from pressrun.session import run_folder, shared_folder

COMPONENTS = 16
GRID, SHIFT = 64, 1_000_000
# Entries this large leave the range in which grid values are exact.
MAX_ENTRY = 1 << 24
# Bytes of one slice of a partial matrix, and partial slices added up at a time.
SLICE_BYTES, ADDED_TOGETHER = 1 << 20, 64


class Whitening(NamedTuple):
    """``count`` distinct vectors with their exact ``sums``; one column of ``components`` per eigenvalue."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def grid_values(vector: Column) -> Column:
    """The vector in whole steps of the grid; null if it is null or has a null, non-finite or huge entry."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < MAX_ENTRY))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("int") + SHIFT)
    return F.when(usable & (F.size(vector) > 0), steps)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, all of one length, as rows of whole numbers."""
    values = batch.column("steps").flatten().to_numpy().astype(np.int64)
    return values.reshape(len(batch), -1) if len(batch) else values.reshape(0, 0)


def _added_up(vectors: DataFrame, part_of, kind: str) -> np.ndarray:
    """The sum of ``part_of(matrix)`` over all batches, added up across tasks in steps."""

    def slices(total: np.ndarray, part: int) -> pa.RecordBatch:
        rows = max(1, SLICE_BYTES // (8 * total.shape[1]))
        cut = [total[k:k + rows].tobytes() for k in range(0, len(total), rows)]
        return pa.RecordBatch.from_pydict({"part": [part] * len(cut), "slice": range(len(cut)), "total": cut}, pa.schema(
            {"part": pa.int32(), "slice": pa.int32(), "total": pa.binary()}))

    def add(batches):
        total = None
        for batch in batches:
            if len(batch):
                part = part_of(_matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield slices(total, TaskContext.get().partitionId())

    def together(table: pa.Table) -> pa.Table:
        # In a fixed order, as the sum of fractions depends on it.
        table = table.sort_by("part")
        total = np.sum([np.frombuffer(x.as_buffer(), kind) for x in table.column("total")], axis=0, dtype=kind)
        return pa.table({"part": table.column("part")[:1], "slice": table.column("slice")[:1], "total": [total.tobytes()]})

    schema = "part int, slice int, total binary"
    partial = vectors.mapInArrow(add, schema)
    while True:
        partial = (partial.withColumn("part", F.expr(f"part div {ADDED_TOGETHER}").cast("int"))
                   .groupBy("part", "slice").applyInArrow(together, schema).checkpoint())
        if not partial.agg(F.max("part")).first()[0]:
            break
    found = partial.orderBy("slice").collect()
    return np.frombuffer(b"".join(row.total for row in found), kind)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``f`` with ``f @ f.T`` equal to the matrix; triangular once its rows are put in pivot order.

    It has as many columns as the matrix has independent directions.
    """
    size = len(matrix)
    rest, order, factor = np.diag(matrix).copy(), np.arange(size), np.zeros((size, size))
    least = size * np.finfo(float).eps * max(rest.max(initial=0), 0)
    for k in range(size):
        best = k + int(np.argmax(rest[order[k:]]))
        order[[k, best]] = order[[best, k]]
        pivot = order[k]
        if rest[pivot] <= least:
            return factor[:, :k]
        below = order[k:]
        factor[below, k] = (matrix[below, pivot] - factor[below, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        rest[below] -= factor[below, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor with its columns rotated in pairs until all are orthogonal."""
    columns = factor.T.copy()
    count = len(columns)
    turn = np.arange(count + count % 2)
    for _ in range(sweeps):
        rotated = False
        # As in a tournament, every column meets every other one once per sweep.
        for _ in range(len(turn) - 1):
            a, b = turn[:len(turn) // 2], turn[::-1][:len(turn) // 2]
            a, b = a[(both := np.maximum(a, b) < count)], b[both]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            skew = np.abs(xy) > 1e-15 * np.sqrt(xx * yy)
            if skew.any():
                rotated = True
                a, b, x, y, xx, yy, xy = a[skew], b[skew], x[skew], y[skew], xx[skew], yy[skew], xy[skew]
                ratio = (yy - xx) / (2 * xy)
                tangent = np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                columns[a] = cosine[:, None] * x - sine[:, None] * y
                columns[b] = sine[:, None] * x + cosine[:, None] * y
            turn[1:] = np.roll(turn[1:], 1)
        if not rotated:
            break
    return columns.T


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn components from distinct ``steps`` of one length."""
    shared_folder(vectors.sparkSession)
    totals = _added_up(vectors, lambda x: np.append(x.sum(0), len(x))[None, :], "i8")
    count, sums = int(totals[-1]), totals[:-1]

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = (count * x - sums) / count
        return centred.T @ centred

    covariance = _added_up(vectors, scatter, "f8").reshape(len(sums), -1) / count
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns ** 2).sum(0)
    first = np.argsort(-values, kind="stable")[:components]
    units = columns[:, first] / np.sqrt(values[first])
    units *= np.sign(units[np.abs(units).argmax(0), np.arange(len(first))]) if len(first) else 1
    return Whitening(count, sums, units, values[first], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity at most, measured on all of them."""
    size = len(model.eigenvalues)
    if not size:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = _whitened(model, x)[1]
        return white.T @ white

    return float(np.abs(_added_up(vectors, products, "f8").reshape(size, size) / model.count - np.eye(size)).max())


def _whitened(model: Whitening, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact distances from the mean, times the count, and the whitened vectors."""
    apart = model.count * x - model.sums
    return apart, (apart / model.count) @ (model.components / np.sqrt(model.eigenvalues))


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> tuple[DataFrame, Whitening, float]:
    """Whitened vectors, what they were whitened with, and the identity error of the result.

    The table has the id, ``deviation`` (squared distance from the mean in grid
    steps, times the squared number of distinct vectors; null beyond 64 bits)
    and ``whitened``, one value per component, the largest variance first.

    Rows are left out whose vector is null or empty, holds a null or non-finite
    entry or one of 2^24 or more, or is not as long as most distinct vectors
    are.  Repeated rows are kept, with equal results, and count once in the fit.
    There are fewer than ``components`` values where the vectors span fewer
    dimensions, and no rows where no vector is left.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = (embeddings.select(F.col(id_col).alias("id"), grid_values(F.col(vector_col)).alias("steps"))
            .where("steps is not null"))
    folder = run_folder(spark, "distinct_vectors")
    rows.select("steps").distinct().write.parquet(folder)
    vectors = spark.read.parquet(folder)
    lengths = vectors.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    vectors = vectors.where(F.size("steps") == length)
    model = (fit_whitening(vectors, components) if lengths
             else Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0))

    def apply(batches):
        for batch in batches:
            if not len(batch):
                continue
            apart, white = _whitened(model, _matrix(batch))
            large = (apart.astype(float) ** 2).sum(1) >= 2.0 ** 63
            bounds = np.arange(0, white.size + 1, white.shape[1]) if white.shape[1] else np.zeros(len(batch) + 1)
            yield record_batch(batch, ["id"], deviation=pa.array((apart ** 2).sum(1), mask=large), whitened=pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.array(white.ravel())))

    schema = StructType().add("id", embeddings.schema[id_col].dataType).add("deviation", "long")
    schema = schema.add(StructType.fromDDL("whitened array<double>")["whitened"])
    found = rows.where(F.size("steps") == length).mapInArrow(apply, schema).withColumnRenamed("id", id_col)
    return found, model, identity_error(vectors, model) if lengths else 0.0
