"""Sinks.  Streaming sinks take a checkpoint folder that records source
offsets and sink progress, so a restart neither loses nor repeats rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import checkpoint_root

# Headerless CSV that reads back exactly: no trimming, embedded quotes
# doubled, embedded newlines kept inside quotes.  Null is written as an
# empty field and '' as a quoted empty field; on reading, an unquoted empty
# field stands for the marker below, which is read as null, while a quoted
# empty field stays ''.  Only a text equal to the marker itself (NUL then
# SOH) would come back as null.
CSV_NULL_MARKER = "\u0000\u0001"
CSV_WRITE = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ = {**CSV_WRITE, "multiLine": "true", "nullValue": CSV_NULL_MARKER, "emptyValue": ""}


def write_topic(df: DataFrame, target: str, topic: str | None = None, bootstrap_servers: str | None = None,
                checkpoint: str | None = None, trigger: dict | None = None,
                keep: Sequence[str] = ()) -> StreamingQuery | None:
    """Publish rows of ``value`` (and optional ``key``, ``topic``) as messages.

    With ``bootstrap_servers`` this is Spark's Kafka sink (at-least-once);
    otherwise ``target`` is a parquet landing of (topic, key, value)
    partitioned by topic, which also holds the columns ``keep``, such as where
    a message came from.  A streaming ``df`` needs ``checkpoint``.
    """
    cols = [F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary").alias("key")]
    cols.append(F.lit(topic).alias("topic") if topic else F.col("topic"))
    cols.append(F.col("value").cast("binary"))
    extra = () if bootstrap_servers else keep
    msgs = df.select(*extra, *[c.alias(n) for c, n in zip(cols, ("key", "topic", "value"))])
    if df.isStreaming:
        w = msgs.writeStream.option("checkpointLocation", checkpoint)
        if trigger:
            w = w.trigger(**trigger)
        if bootstrap_servers:
            return w.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).start()
        return w.format("parquet").partitionBy("topic").start(target)
    if bootstrap_servers:
        msgs.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
        return None
    msgs.write.mode("append").partitionBy("topic").parquet(target)
    return None


def delivery_report_of(spark: SparkSession, landing: str) -> DataFrame:
    """Per topic partition of a parquet topic landing: messages and offset
    range.  Spark's topic sink has no per-message callback, so delivery is
    confirmed by reading back what landed."""
    from rivulet.operators.topics import delivery_report

    return delivery_report(spark.read.parquet(landing))


def to_console(stream: DataFrame, truncate: bool = True, num_rows: int = 20, mode: str = "append",
               trigger: dict | None = None, checkpoint: str | None = None) -> StreamingQuery:
    """Print each micro-batch."""
    w = stream.writeStream.format("console").outputMode(mode).option("truncate", str(truncate).lower())
    w = w.option("numRows", num_rows)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def to_csv_files(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream as headerless CSV files.  The file sink's log makes
    the output exactly-once across restarts; the checkpoint lives apart
    from the output."""
    w = stream.writeStream.format("csv").outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in CSV_WRITE.items():
        w = w.option(k, v)
    if trigger:
        w = w.trigger(**trigger)
    return w.start(path)


def read_csv_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a landing written by ``to_csv_files``."""
    reader = spark.read.schema(schema)
    for k, v in CSV_READ.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   mode: str = "append", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every micro-batch."""
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def write_batch_output(batch: DataFrame, folder: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch under ``folder/batch_id=N``, replacing any
    earlier attempt of the same batch, so a replayed batch is not doubled."""
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/batch_id={batch_id}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job has written itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def keep_last_two(spark: SparkSession, written: list[str], version: str) -> None:
    """Note that this run has written the folder ``version``, and remove the
    folders in ``written`` that come before the previous one."""
    written.append(version)
    while len(written) > 2:
        remove_folder(spark, written.pop(0))


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """The parquet files a sink wrote under ``path``; a stream that saw no
    input wrote nothing, which reads as an empty table of ``schema``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_batch_outputs(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All batches written by ``write_batch_output`` (without ``batch_id``)."""
    out = read_output(spark, folder, schema)
    return out.drop("batch_id") if "batch_id" in out.columns else out


def to_table(stream: DataFrame, name: str, folder: str, checkpoint: str, mode: str = "append",
             trigger: dict | None = None) -> StreamingQuery:
    """Expose a stream's result to SQL as temporary view ``name``.

    Each micro-batch is written to files under ``folder`` (all batches in
    append mode, the newest full result in complete mode) and the view is
    pointed at it once the write has finished, so a query over the name
    sees completed batches only.  Before the first batch the view shows what
    an earlier run left in ``folder``, or nothing.  Nothing is collected to
    the driver.  In complete mode every batch writes a new ``version=N``
    folder; this run's folders before the previous one are removed.
    """
    spark = stream.sparkSession
    schema = stream.schema
    written: list[str] = []  # versions made by this run, oldest first

    def show(batch_id: int | None) -> None:
        if mode == "complete":
            current = f"{folder}/version={batch_id}" if batch_id is not None else latest_complete(spark, folder)
            view = read_output(spark, current, schema) if current else spark.createDataFrame([], schema)
        else:
            view = read_batch_outputs(spark, folder, schema)
        view.createOrReplaceTempView(name)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if mode == "complete":
            version = f"{folder}/version={batch_id}"
            batch.write.mode("overwrite").parquet(version)
            keep_last_two(spark, written, version)
        else:
            write_batch_output(batch, folder, batch_id)
        show(batch_id)

    show(None)
    return for_each_batch(stream, publish, checkpoint, mode, trigger, name)


def latest_complete(spark: SparkSession, folder: str) -> str | None:
    """Newest ``version=N`` folder written in full under ``folder``."""
    if not path_exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [
        st.getPath().getName()
        for st in fs.listStatus(root)
        if st.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{st.getPath().getName()}/_SUCCESS"))
    ]
    return f"{folder}/{max(done, key=lambda v: int(v.split('=')[1]))}" if done else None


def merge_new_keys(spark: SparkSession, updates: DataFrame, table: str, keys: Sequence[str], rising: str) -> int:
    """Append to the parquet table at ``table`` only the rows of ``updates``
    whose key is not present yet; rows sharing a key in ``updates`` are
    copies, so one is kept.  Rerunning with the same rows adds nothing.
    Returns the number of rows added.

    ``rising`` is a key column that grows with time, such as the offset.  Only
    files whose range of it meets that of the updates are read, so a small
    update stays cheap as the table grows.
    """
    fresh = updates.dropDuplicates(list(keys))
    if path_exists(spark, table):
        # The updates are used twice: for their range and for the rows.
        checkpoint_root(spark)
        fresh = fresh.checkpoint(eager=True)
        low, high = fresh.agg(F.min(rising), F.max(rising)).first()
        # A stop during the first write leaves a folder without data files.
        existing = spark.read.schema(updates.schema).parquet(table).where(F.col(rising).between(low, high))
        fresh = fresh.join(existing.select(*keys), list(keys), "left_anti")
        added = Observation()
        # The files to check against were listed above, so a task that runs
        # again does not see rows of this write.
        fresh.observe(added, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(table)
        return added.get["rows"]
    fresh.write.mode("append").parquet(table)
    # Counting a new parquet table reads only its file footers.
    return spark.read.parquet(table).count()


def write_routed(df: DataFrame, path: str, route: str = "route", keys: Sequence[str] = ("file_name",)) -> None:
    """Land rows (such as file name and content) in one folder per route.

    Within a route ``keys`` name a file.  What landed before stays: a listing
    that is landed again adds nothing, and a new file takes nothing away.
    """
    spark, fresh = df.sparkSession, df.dropDuplicates([route, *keys])
    if path_exists(spark, path):
        landed = spark.read.schema(df.schema).parquet(path).select(route, *keys)
        fresh = fresh.join(landed, [route, *keys], "left_anti").select(*df.columns)
    fresh.write.mode("append").partitionBy(route).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``, leaving the others."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
