"""Topic logs.

A topic log is a DataFrame with Kafka's envelope schema: ``key binary, value
binary, topic string, partition int, offset bigint, timestamp timestamp,
timestampType int``.  ``read_topic`` reads it from a Kafka broker when given
``bootstrap_servers`` (this needs the Spark Kafka connector) or from a parquet
landing of the same schema otherwise; nothing downstream knows which.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import utf8_text

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
# Later than any message, so that all that has landed comes before the start.
END_OF_TIME = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
POSITION = ["topic", "partition", "offset"]


def read_topic(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    start: str = "earliest",
    stream: bool = False,
    bootstrap_servers: str | None = None,
    glob: str | None = None,
    options: dict[str, str] | None = None,
    offsets: str | None = None,
) -> DataFrame:
    """Subscribe to ``topic``.

    With ``bootstrap_servers`` this is Spark's Kafka source, ``source`` being
    ignored.  Otherwise ``source`` is a folder of parquet envelopes (``glob``
    picks its files) and ``topic``, when given, filters by topic.
    ``start`` is "earliest" or "latest": all messages, or only those appended
    after the first start.  On a landing the latter needs ``offsets``, a folder
    (such as one beside the checkpoint) that keeps where each topic partition
    ended then, so that a restart goes on from there.
    """
    if bootstrap_servers:
        reader = spark.readStream if stream else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", start)
        )
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if stream:
        reader = spark.readStream.schema(ENVELOPE_SCHEMA)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        df = reader.parquet(source)
    else:
        reader = spark.read
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        df = reader.parquet(source)
    df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA.fields])
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    if start == "earliest":
        return df
    if start != "latest" or not offsets:
        raise ValueError('a landing starts "earliest", or "latest" with a folder for its offsets')
    from rivulet.operators.topics import messages_from
    from rivulet.streaming.jobs import start_offsets_once

    landed = read_topic(spark, source, topic, glob=glob) if stream else df
    return messages_from(df, start_offsets_once(spark, landed, END_OF_TIME, offsets))


def tail_topic(envelope: DataFrame) -> DataFrame:
    """Every message as UTF-8 key and value text with its position.

    Null bytes give null, empty bytes ''; invalid UTF-8 becomes U+FFFD, one
    per maximal invalid sequence; valid text is unchanged.
    """
    return envelope.select(
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
    )


def envelope_text(envelope: DataFrame, *cols: str) -> DataFrame:
    """Cast ``value`` and any of ``topic``/``offset`` listed in ``cols`` to text."""
    out: list[Column] = [utf8_text("value").alias("value")]
    out += [F.col(c).cast("string").alias(c) for c in cols]
    return envelope.select(*out)
