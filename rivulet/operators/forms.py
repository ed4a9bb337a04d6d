"""Web form posts: decoding, publishing as payments, double submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.forms import form_value
from rivulet.functions.time import MICROS_PER_SECOND, utc_text

# The payment fields a form sends; the server adds DT.
FORM_FIELDS = ("NM", "CDI", "AMT", "DAN", "DSN", "CAN", "CSN")
PAYMENT_TOPIC = "payments"


def decode_forms(posts: DataFrame, keep=("post_id",)) -> DataFrame:
    """The seven payment fields of each URL-encoded body; the first pair
    with a key wins, absent keys give null and empty values ''."""
    return posts.select(*keep, *[form_value(F.col("body"), k).alias(k) for k in FORM_FIELDS])


def stamp_ingest_time(df: DataFrame, col: str = "DT", clock: Column | None = None) -> DataFrame:
    """Set ``col`` to the ingest time as UTC 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    overwriting any value sent.  ``clock`` defaults to the job's start
    time; tests pass a fixed one."""
    now = clock if clock is not None else F.current_timestamp()
    return df.withColumn(col, utc_text(now, micros=True))


def publish_forms(posts: DataFrame, clock: Column | None = None, topic: str = PAYMENT_TOPIC) -> DataFrame:
    """One keyless JSON payment message per post, stamped with the ingest
    time: post_id, the eight fields, topic and value."""
    decoded = stamp_ingest_time(decode_forms(posts), "DT", clock)
    payload = F.struct(*FORM_FIELDS, "DT")
    return decoded.select(
        "post_id",
        *FORM_FIELDS,
        "DT",
        F.lit(topic).alias("topic"),
        F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


def double_submissions(posts: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Posts repeating the exact body of an earlier post, under another id,
    at most ``within_seconds`` later.

    The earlier post is the latest one before it in (received_at, post_id)
    order.  Posts meet by body, told by its SHA-256 digest, and second, so a
    body sent millions of times is spread over many tasks.  The first post of
    a second finds its predecessor in a table that holds the last post of
    each body and second.
    """
    second = F.floor(F.unix_micros("received_at") / F.lit(MICROS_PER_SECOND))
    placed = (
        posts.where(F.col("body") != "")
        .select("post_id", "received_at", F.unhex(F.sha2("body", 256)).alias("_body"), second.alias("_second"))
        .repartition("_body", "_second")
        # Copies of a post id are equal rows, so they land together.
        .dropDuplicates(["_body", "_second", "post_id"])
    )
    mark = F.struct(F.col("received_at").alias("t"), F.col("post_id").alias("id"))
    in_second = Window.partitionBy("_body", "_second").orderBy("received_at", "post_id")
    seconds = placed.groupBy("_body", "_second").agg(F.max(mark).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("_body").orderBy("_second"))
    paired = placed.withColumn("_prev", F.lag(mark).over(in_second)).join(
        seconds.select("_body", "_second", before.alias("_before")), ["_body", "_second"])
    earlier = paired.select("post_id", "received_at", F.coalesce("_prev", "_before").alias("_prev"))
    gap = F.unix_micros("received_at") - F.unix_micros(F.col("_prev.t"))
    return earlier.where(gap <= F.lit(within_seconds * MICROS_PER_SECOND)).select(
        "post_id",
        F.col("_prev.id").alias("earlier_post_id"),
        F.floor(gap / F.lit(1000)).cast("long").alias("gap_ms"),
    )


def form_messages(published: DataFrame) -> DataFrame:
    """Published form payments as topic envelopes, positioned by post id,
    so the payment router can consume them like the payments topic."""
    return published.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        "topic",
        F.lit(0).alias("partition"),
        F.col("post_id").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
