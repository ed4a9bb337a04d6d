"""Commit lists: which of the folders below an output belong to its result.

A micro-batch may write several folders.  Readers go by the newest entry of the
list, which is put there in one step once all of them are complete, so they never
see a part of a batch.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sinks.writers import read_output

LIST = "_commits"


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{LIST}")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def latest_commit(spark: SparkSession, folder: str) -> tuple[int, dict] | None:
    """Number and content of the newest entry, or None before the first."""
    files, path = _file_system(spark, folder)
    if not files.exists(path):
        return None
    names = [s.getPath().getName() for s in files.listStatus(path)]
    numbers = [int(n) for n in names if n.isdigit()]
    if not numbers:
        return None
    stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(path, str(max(numbers))))
    try:
        return max(numbers), json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def commit(spark: SparkSession, folder: str, number: int, content: dict) -> None:
    """Add an entry: written under another name, then renamed."""
    files, path = _file_system(spark, folder)
    draft = spark._jvm.org.apache.hadoop.fs.Path(path, f".{number}-{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    if not files.rename(draft, spark._jvm.org.apache.hadoop.fs.Path(path, str(number))):
        raise OSError(f"could not commit batch {number} under {folder}")


def is_committed(spark: SparkSession, folder: str, number: int) -> bool:
    """Whether this batch, or a later one, is part of the result already."""
    latest = latest_commit(spark, folder)
    return latest is not None and latest[0] >= number


def read_committed(spark: SparkSession, folder: str, output: str, schema) -> DataFrame:
    """The rows that committed micro-batches wrote to ``folder/output``.

    Batches are committed in order, so all up to the newest one count.
    """
    latest = latest_commit(spark, folder)
    if latest is None:
        return spark.createDataFrame([], schema)
    rows = read_output(spark, f"{folder}/{output}", schema)
    return rows.where(F.col("batch_id") <= latest[0]).drop("batch_id") if "batch_id" in rows.columns else rows
