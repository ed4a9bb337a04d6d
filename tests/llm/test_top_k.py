"""Exact search against comparing every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import top_k
from rivulet.llm.top_k import exact_top_k, scaled_vector


def brute(rows, queries, k):
    found = set()
    for q, a in queries:
        best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q and len(b) == len(a))[:k]
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("block", [2048, 7])
def test_matches_comparing_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", block)
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 300, (1500, 8)).astype(int).tolist()
    vectors[100:400] = [vectors[100]] * 300  # many equal vectors tie
    vectors += [[3, 4], [5, 6], [2**31, 2**30]]
    rows = list(enumerate(vectors))
    # More partitions than cores, so that workers search one after another.
    parts = 2 * spark.sparkContext.defaultParallelism + 1
    table = spark.createDataFrame(rows, "id long, vector array<long>").repartition(parts)
    queries = [r for r in rows if r[0] % 50 == 0 or len(r[1]) == 2]
    found = exact_top_k(table, table.where(F.col("id").isin([q for q, _ in queries])), 10)
    assert {tuple(r) for r in found.collect()} == brute(rows, queries, 10)


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0, None]), (4, [1.0, math.inf]), (5, [math.nan, 1.0]), (6, [0.25, 1.0]), (7, [])]
    table = spark.createDataFrame(rows, "id long, v array<float>").select("id", scaled_vector(F.col("v")).alias("vector"))
    assert {r.id: r.vector for r in table.collect()} == {1: [512, -1], 2: None, 3: None, 4: None, 5: None, 6: [256, 1024], 7: []}
    assert {tuple(r) for r in exact_top_k(table, table, 10).collect()} == {(1, 1, 6, 512 * 256 - 1024), (6, 1, 1, 512 * 256 - 1024)}
    assert exact_top_k(table.where("false"), table.where("false")).count() == 0


def test_queries_from_another_table(spark):
    """Made-up queries that score far higher among themselves than any candidate."""
    rng = np.random.default_rng(5)
    rows = list(enumerate(rng.integers(-9, 9, (300, 4)).tolist()))
    queries = [(i, v) for i, v in enumerate(rng.integers(500, 900, (40, 4)).tolist(), 290)]
    table = lambda r: spark.createDataFrame(r, "id long, vector array<long>").repartition(5)
    found = exact_top_k(table(rows), table(queries), 6)
    assert {tuple(r) for r in found.collect()} == brute(rows, queries, 6)
    assert exact_top_k(table([(1, [1, 2])]).where("false"), table(queries)).count() == 0
