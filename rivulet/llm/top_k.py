"""Exact search for the largest inner products with a ball tree per shard.

A ball tree bounds the inner product of a query with everything inside a
node, so nodes are visited from the highest bound down and left out once the
bound falls below the query's current k-th score.  Each task searches one
shard after another and carries those scores along; all tasks start from the
scores that the queries reach among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import new_run_dir

LEAF_ROWS = 128
QUERY_BLOCK = 2048
SCALE = 1024
LEAST = np.iinfo(np.int64).min


def scaled_vector(vector: Column, scale: int = SCALE) -> Column:
    """The vector's components as floor(scale * x); null if the vector, or any
    component, is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    if most < 2**53:  # doubles hold every partial sum exactly
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return (queries.astype(object) @ rows.T.astype(object)).astype(np.int64)


class Search:
    """The best ``k`` rows found so far for each of some queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.scores = np.full((len(ids), k), LEAST)
        self.rows = np.zeros((len(ids), k), np.int64)
        self.least = np.full(len(ids), LEAST) if least is None else least  # k-th scores known from elsewhere

    def add_shard(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._visit(np.arange(len(self.ids)), ids, vectors)

    def _bounds(self, active: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        centre = vectors.mean(axis=0)
        radius = np.sqrt(((vectors - centre) ** 2).sum(axis=1).max())
        bound = self.vectors[active] @ centre + self.lengths[active] * radius
        return bound + 1e-9 * (np.abs(bound) + self.lengths[active] * radius) + 1

    def _visit(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        if len(ids) <= LEAF_ROWS or not vectors.shape[1]:
            return self._compare(active, ids, vectors)
        spread = vectors.max(axis=0) - vectors.min(axis=0)
        order = np.argpartition(vectors[:, spread.argmax()], len(ids) // 2)
        halves = [np.sort(order[:len(ids) // 2]), np.sort(order[len(ids) // 2:])]
        bounds = [self._bounds(active, vectors[half]) for half in halves]
        for i in sorted((0, 1), key=lambda i: -bounds[i].max(initial=0)):
            near = bounds[i] >= np.maximum(self.scores[active, -1], self.least[active])
            if near.any():
                self._visit(active[near], ids[halves[i]], vectors[halves[i]])

    def _compare(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = products(self.vectors[active], vectors)
        own = self.ids[active][:, None] == ids[None, :]
        scores[own] = LEAST
        better = scores.max(axis=1) >= np.maximum(self.scores[active, -1], self.least[active])
        active, scores = active[better], scores[better]
        scores = np.concatenate([self.scores[active], scores], axis=1)
        rows = np.concatenate([self.rows[active], np.broadcast_to(ids, (len(active), len(ids)))], axis=1)
        best = np.lexsort((rows, ~scores), axis=1)[:, :self.k]  # ~ turns the order round
        self.scores[active] = np.take_along_axis(scores, best, axis=1)
        self.rows[active] = np.take_along_axis(rows, best, axis=1)


def _by_length(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and vectors as arrays, for each length of vector."""
    ends = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(ends):
        same = pa.array(ends == length)
        values = vectors.filter(same).flatten().to_numpy(zero_copy_only=False)
        yield int(length), ids.filter(same).to_numpy(zero_copy_only=False), values.reshape(int(np.sum(ends == length)), length)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best rows.

    Both tables hold ``id`` (long) and ``vector`` (array<long>).  The score is
    the inner product, which must fit a long; ties go to the smaller id.  A
    query meets all rows of its length but those with its own id, so it may
    have fewer than ``k`` results.  Null vectors take no part.  Of rows that
    repeat a query's id the smallest vector asks; repeated candidates each
    count.  Queries need not be among the ``vectors``.  Queries are answered in blocks of bounded size.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "top_k")
    asked = queries.where("vector is not null and id is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    asked.write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    rows = vectors.where("vector is not null and id is not null").select("id", "vector")
    blocks = -(-asked.count() // QUERY_BLOCK)
    schema = "query_id long, rank int, vec_id long, score long"
    if not blocks:
        return spark.createDataFrame([], schema)
    # The best scores among a few candidates are a floor that better ones must pass.
    few = rows.limit(QUERY_BLOCK).toArrow().combine_chunks()
    known = {length: rest for length, *rest in _by_length(few["id"].combine_chunks(), few["vector"].combine_chunks())} if len(few) else {}
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        asking = {}
        for length, ids, values in _by_length(part["id"].combine_chunks(), part["vector"].combine_chunks()):
            among = Search(ids, values, k)
            if length in known:
                among.add_shard(*known[length])
            asking[length] = ids, values, k, among.scores[:, -1].copy()
        shared = spark.sparkContext.broadcast(asking)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # A worker keeps the broadcast value for its next task, so each task starts searches of its own.
            searches = {length: Search(*asked) for length, asked in shared.value.items()}
            for batch in batches:
                for length, ids, values in _by_length(batch.column(0), batch.column(1)):
                    if length in searches:
                        searches[length].add_shard(ids, values)
            for s in searches.values():
                found = s.scores > LEAST
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(s.ids, found.sum(axis=1))), pa.array(s.rows[found]), pa.array(s.scores[found])],
                    names=["query_id", "vec_id", "score"])

        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rows.mapInArrow(search, "query_id long, vec_id long, score long").withColumn(
            "rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/found/block={block}")
    return spark.read.parquet(f"{folder}/found").select("query_id", "rank", "vec_id", "score")
