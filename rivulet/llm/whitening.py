"""Whitening of vectors: uncorrelated components of variance one.

Equal vectors are grouped first.  The covariance is fitted on the distinct
vectors, each weighted by its number of copies or by one, and each distinct
vector is whitened once before the result is joined back to all rows.

Vectors are arrays of whole numbers, so that equality and sums are exact;
``grid_vector`` makes them from floating point ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.spread import join_spread
from rivulet.session import new_run_dir

# Tasks that add up the partial sums of all others.
MERGING_TASKS = 8


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: of ``rows`` vectors with these ``sums`` per dimension.

    ``directions`` holds one column per component, scaled to variance one, and
    ``explained`` each component's share of the total variance.
    """

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less their mean, whose whole part is taken off exactly."""
        whole = self.sums // self.rows
        return (vectors - whole) - (self.sums - whole * self.rows) / self.rows

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Exact squared distance of each vector from the mean, times ``rows`` squared."""
        whole = self.sums // self.rows
        rest, near = self.sums - whole * self.rows, vectors - whole
        largest = int(np.abs(near).max(initial=0))
        if largest * max(largest, self.rows) * max(len(whole), 1) >= 2**63:
            rest, near = rest.astype(object), near.astype(object)
        squares, crossed, n = (near * near).sum(axis=1), near @ rest, self.rows
        tail = sum(int(r) ** 2 for r in rest)
        return [n * n * int(a) - 2 * n * int(b) + tail for a, b in zip(squares, crossed)]


def grid_vector(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * entry) + offset`` of every entry, as whole numbers.
    Null for a null vector and for one with null or non-finite entries."""
    wide = vector.cast("array<double>")
    odd = F.exists(wide, lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    return F.when(~odd, F.transform(wide, lambda e: F.floor(e * scale) + F.lit(offset).cast("long")))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _summed(rows: DataFrame, shape: tuple[int, ...], kind: type, of_batch: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``of_batch`` over all Arrow batches of ``rows``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            if batch.num_rows:
                total += of_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_buffer(), kind).reshape(shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    parts = rows.mapInArrow(add, "total binary").repartition(MERGING_TASKS).mapInArrow(merge, "total binary").collect()
    return sum((np.frombuffer(p["total"], kind).reshape(shape) for p in parts), np.zeros(shape, kind))


def fit_whitening(groups: DataFrame, components: int) -> Whitening:
    """Fit on distinct vectors ``x`` with their ``weight``.  Components without
    variance are left out, so there may be fewer than asked for."""
    stats = groups.agg(F.sum("weight").alias("rows"), F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most")).first()
    if stats["least"] != stats["most"]:
        raise ValueError(f"vectors have between {stats['least']} and {stats['most']} entries; all need the same number")
    size, rows = stats["most"] or 0, stats["rows"] or 0
    if not size or not rows:
        return Whitening(max(rows, 1), np.zeros(size, np.int64), np.zeros((size, 0)), np.zeros(0))
    weights = lambda batch: batch.column(1).to_numpy()[:, None]
    inputs = groups.select("x", "weight")
    sums = _summed(inputs, (size,), np.int64, lambda b: (_matrix(b.column(0), np.int64) * weights(b)).sum(axis=0))
    centre = Whitening(rows, sums, np.zeros((size, 0)), np.zeros(0))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        near = centre.centred(_matrix(batch.column(0), np.int64))
        return near.T @ (near * weights(batch))

    variances, directions = np.linalg.eigh(_summed(inputs, (size, size), np.float64, products) / rows)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > max(variances.max(), 0) * size * np.finfo(float).eps]
    # An eigenvector may point either way: its largest entry is made positive.
    chosen = directions[:, order]
    chosen = chosen * np.sign(chosen[np.abs(chosen).argmax(axis=0), np.arange(len(order))])
    return Whitening(rows, sums, chosen / np.sqrt(variances[order]), variances[order] / variances.sum())


def identity_error(whitened: DataFrame, rows: int, components: int) -> float:
    """How far the covariance of ``whitened`` vectors, each counting ``weight``
    times, is from the identity: the largest absolute difference."""
    if not components:
        return 0.0
    inputs = whitened.select("whitened", "weight")
    weights = lambda batch: batch.column(1).to_numpy()[:, None]
    mean = _summed(inputs, (components,), np.float64, lambda b: (_matrix(b.column(0), np.float64) * weights(b)).sum(axis=0)) / rows

    def products(batch: pa.RecordBatch) -> np.ndarray:
        near = _matrix(batch.column(0), np.float64) - mean
        return near.T @ (near * weights(batch))

    covariance = _summed(inputs, (components, components), np.float64, products) / rows
    return float(np.abs(covariance - np.eye(components)).max())


def whiten(vectors: DataFrame, components: int = 32, count_copies: bool = True) -> tuple[DataFrame, Whitening, float]:
    """Whitened rows of ``id`` and ``x``, the fit, and its ``identity_error``.

    The rows hold ``id``, ``whitened`` (an array, one entry per component by
    falling variance) and ``deviation``, the exact squared distance from the
    mean times the squared number of fitted rows (decimal).  With
    ``count_copies`` off each distinct vector weighs one in the fit.  Rows with
    a null vector are left out, repeated ids are each returned, other columns
    are ignored, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "whitening")
    vectors = vectors.select("id", "x").where("x is not null")
    vectors.groupBy("x").agg(F.count("*").alias("copies")).withColumn(
        "weight", F.col("copies") if count_copies else F.lit(1).cast("long")).write.parquet(f"{folder}/distinct")
    groups = spark.read.parquet(f"{folder}/distinct")
    fit = fit_whitening(groups, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            entries = _matrix(batch.column(0), np.int64)
            found = fit.centred(entries) @ fit.directions
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel())),
                 pa.array(list(map(str, fit.deviations(entries))))],
                names=[*batch.schema.names, "whitened", "deviation"])

    groups.mapInArrow(project, "x array<long>, copies long, weight long, whitened array<double>, deviation string").withColumn(
        "deviation", F.col("deviation").cast("decimal(38,0)")).write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    total = whitened.agg(F.sum("copies")).first()[0] or 0
    rows = join_spread(vectors, whitened.drop("weight"), "x", "copies", total)
    return rows.drop("x"), fit, identity_error(whitened, fit.rows, len(fit.explained))
