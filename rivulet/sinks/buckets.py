"""Result tables in hash buckets, of which an update rewrites only a few.

A table's rows lie in buckets by the hash of their key.  An update reads and
writes just the buckets that hold changed keys and leaves all others as they
are.  A commit list names the current folder of each bucket, so readers see an
update as a whole or not at all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.sinks.commits import commit, is_committed, latest_commit
from rivulet.sinks.writers import for_each_batch, remove_folder

BUCKETS = 16


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def replace_rows(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which changed rows take the place of those with their keys."""

    def merge(current: DataFrame, changes: DataFrame) -> DataFrame:
        names = changes.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        return current.join(names, same, "left_anti").unionByName(changes)

    return merge


def _folders(commit_content: dict, root: str, buckets: Sequence[int] | None = None) -> list[str]:
    versions = commit_content["versions"]
    return [f"{root}/version={v}/bucket={b}" for b, v in versions.items() if buckets is None or int(b) in buckets]


def read_buckets(spark: SparkSession, root: str, schema) -> DataFrame:
    """The table at ``root`` as of its newest complete update."""
    latest = latest_commit(spark, root)
    folders = _folders(latest[1], root) if latest else []
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def update_buckets(changes: DataFrame, root: str, keys: Sequence[str], version: int | None = None,
                   merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None, buckets: int = BUCKETS,
                   written: list[str] | None = None) -> list[int]:
    """Merge ``changes`` into the table at ``root`` and return the buckets rewritten.

    ``merge(current, changes)`` gives the new rows of the buckets concerned; by
    default changed rows replace those with the same ``keys``.  An update whose
    ``version`` is committed already is not repeated.  A table keeps the number
    of buckets it began with.  A run that makes many updates passes the same
    list ``written`` each time: of the folders it has written, those that
    neither this update nor the one before it refers to are removed.
    """
    spark = changes.sparkSession
    latest = latest_commit(spark, root)
    if version is None:
        version = latest[0] + 1 if latest else 0
    elif is_committed(spark, root, version):
        return []
    before = latest[1] if latest else {"buckets": buckets, "versions": {}}
    placed = changes.withColumn("bucket", bucket_of(keys, before["buckets"])).persist()
    try:
        touched = sorted(r.bucket for r in placed.select("bucket").distinct().collect())
        old = _folders(before, root, touched)
        rows = placed.drop("bucket")
        if old:
            rows = (merge or replace_rows(keys))(spark.read.schema(changes.schema).parquet(*old), rows)
        rows.withColumn("bucket", bucket_of(keys, before["buckets"])).repartition("bucket").write.mode("overwrite").partitionBy(
            "bucket").parquet(f"{root}/version={version}")
    finally:
        placed.unpersist()
    now = {"buckets": before["buckets"], "versions": before["versions"] | {str(b): version for b in touched}}
    commit(spark, root, version, now)
    if written is not None:
        written += [f"{root}/version={version}/bucket={b}" for b in touched]
        for folder in set(written) - set(_folders(now, root)) - set(_folders(before, root)):
            remove_folder(spark, folder)
            written.remove(folder)
    return touched


def to_keyed_table(stream: DataFrame, name: str, folder: str, checkpoint: str, keys: Sequence[str],
                   trigger: dict | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Expose a running aggregate to SQL as temporary view ``name``.

    The stream is an aggregation with one row per ``keys``.  Each micro-batch
    delivers only groups that have changed, and only their buckets are written
    again; then the view is pointed at the new state.  Before the first batch it
    shows what an earlier run left in ``folder``, or nothing.
    """
    spark, schema = stream.sparkSession, stream.schema
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        update_buckets(batch, folder, keys, batch_id, buckets=buckets, written=written)
        read_buckets(spark, folder, schema).createOrReplaceTempView(name)

    read_buckets(spark, folder, schema).createOrReplaceTempView(name)
    return for_each_batch(stream, publish, checkpoint, "update", trigger, name)
