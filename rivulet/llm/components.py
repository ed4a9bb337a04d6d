"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forest(pairs: np.ndarray) -> np.ndarray:
    """Links (node, root) that connect what ``pairs`` connect, one per node."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    ends = ends.reshape(-1, 2)
    root = np.arange(len(nodes))
    while True:
        a, b = root[ends[:, 0]], root[ends[:, 1]]
        if np.array_equal(a, b):
            break
        low, high = np.minimum(a, b), np.maximum(a, b)
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[moved], nodes[root[moved]]], axis=1)


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` for every node of the links ``a``, ``b``.

    Each round every node joins its smallest neighbour, and the links are
    redrawn between the joined nodes until none is left.  Values should be
    spread like hashes, so that each round joins a fixed share of the nodes.
    The tables of each round are written under ``folder``.
    """
    spark = links.sparkSession
    links.where("a != b").distinct().write.parquet(f"{folder}/links_0")
    links = spark.read.parquet(f"{folder}/links_0")
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    step = 0
    while not links.isEmpty():
        step += 1
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                            .alias("link")).select("link.*")
        both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).write.parquet(f"{folder}/joined_{step}")
        joined = spark.read.parquet(f"{folder}/joined_{step}")
        roots.join(joined, roots.root == joined.a, "left").select(
            "node", F.coalesce("to", "root").alias("root")).write.parquet(f"{folder}/roots_{step}")
        roots = spark.read.parquet(f"{folder}/roots_{step}")
        to_a, to_b = joined.select("a", F.col("to").alias("x")), joined.select(F.col("a").alias("b"), F.col("to").alias("y"))
        links.join(to_a, "a").join(to_b, "b").where("x != y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().write.parquet(f"{folder}/links_{step}")
        links = spark.read.parquet(f"{folder}/links_{step}")
    return roots
