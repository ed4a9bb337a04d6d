"""Streaming jobs.

Each job takes a streaming DataFrame (a topic, a landing folder or a file
stream), an output folder and a checkpoint folder, and returns the started
``StreamingQuery``.  ``trigger`` is passed to ``DataStreamWriter.trigger``:
``{"processingTime": "1 second"}`` for a continuous run or
``{"availableNow": True}`` to drain what is there and stop.  A restart with
the same checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators import payments as P
from rivulet.operators.words import explode_tokens, token_counts
from rivulet.sinks.buckets import to_keyed_table
from rivulet.sinks.commits import commit, is_committed
from rivulet.sinks.writers import for_each_batch, path_exists, write_batch_output
from rivulet.sources.kept import KeptTable
from rivulet.functions.text import utf8_text

ROUTED = "routed"
REJECTED = "rejected"


def route_payment_stream(topic: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                         rejects: bool = True) -> StreamingQuery:
    """Route a payments topic stream; routed rows go to ``output/routed``
    and rejects (with their reason) to ``output/rejected``.

    Both outputs of a micro-batch are written under its batch id, replacing
    an earlier attempt of the same batch, and then committed together: read
    them with ``read_committed``.  A batch replayed after its commit is left
    as it is.  No watermark: no row is dropped as late.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if is_committed(batch.sparkSession, output, batch_id):
            return
        classified = P.classify_payments(batch, keep=("partition", "offset")).persist()
        try:
            write_batch_output(P.routed(classified), f"{output}/{ROUTED}", batch_id)
            if rejects:
                write_batch_output(P.rejects(classified), f"{output}/{REJECTED}", batch_id)
            commit(batch.sparkSession, output, batch_id, {})
        finally:
            classified.unpersist()

    return for_each_batch(topic, write, checkpoint, "append", trigger)


def land_sent_payments(topic: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land what tells routed payments and their resends apart: topic,
    partition, key, a digest of the payload as ``value``, timestamp and both
    accounts.  The exactly-once file sink survives restarts."""
    sent = P.route_payments(topic, keep=("topic", "partition", "key", "value", "timestamp"))
    rows = sent.select("topic", "partition", "key", F.unhex(F.sha2("value", 256)).alias("value"), "timestamp",
                       "DebitAccountNumber", "CreditAccountNumber")
    return file_sink_stream(rows, output, checkpoint, trigger=trigger)


def enrich_stream(lines: DataFrame, table: DataFrame, output: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Type a stream of player lines and join each to the static table,
    appending joined rows to parquet files (exactly-once file sink)."""
    from rivulet.operators.players import body_lines, decode_player_lines, enrich

    players = decode_player_lines(body_lines(lines)).drop("source_file", "line_no")
    joined = enrich(players, table, "Player_Fifa_Id", "player_fifa_api_id")
    w = joined.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "1 second"})).start(output)


def enrich_batches(lines: DataFrame, table: KeptTable, output: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """``enrich_stream`` with a static table that is kept between batches and
    read again when its files change.  A line meets the table as it is when the
    line arrives.  Read the result with ``read_batch_outputs``."""
    from rivulet.operators.players import body_lines, decode_player_lines, enrich

    def write(batch: DataFrame, batch_id: int) -> None:
        players = decode_player_lines(body_lines(batch)).drop("source_file", "line_no")
        write_batch_output(enrich(players, table.current(), "Player_Fifa_Id", "player_fifa_api_id"), output, batch_id)

    return for_each_batch(lines, write, checkpoint, "append", trigger or {"processingTime": "1 second"})


def running_word_count(lines: DataFrame, name: str, folder: str, checkpoint: str,
                       trigger: dict | None = None, sep: str = " ", token: str = "word") -> StreamingQuery:
    """Running count per token (split on every ``sep``) since the query
    began, queryable with SQL as ``name`` after each finished batch.  A batch
    rewrites only the parts of the table that hold its words."""
    counts = token_counts(explode_tokens(lines, utf8_text("value"), sep, token), token)
    return to_keyed_table(counts, name, folder, checkpoint, [token], trigger)


def running_color_counts(users: DataFrame, name: str, folder: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running count of JSON user records per exact favorite colour,
    queryable as ``name``."""
    from rivulet.operators.users import color_counts

    return to_keyed_table(color_counts(users), name, folder, checkpoint, ["favorite_color"], trigger)


def window_max_stream(lines: DataFrame, table: DataFrame, name: str, folder: str, checkpoint: str,
                      trigger: dict | None = None, duration: str = "30 days") -> StreamingQuery:
    """Tallest enriched player per birthday window over a stream of player
    lines, queryable as ``name``.  Birthdays are unrelated
    to arrival time, so there is no watermark and every window is kept."""
    from rivulet.operators.players import body_lines, decode_player_lines, enrich, window_max

    players = decode_player_lines(body_lines(lines)).drop("source_file", "line_no")
    joined = enrich(players, table, "Player_Fifa_Id", "player_fifa_api_id")
    return to_keyed_table(window_max(joined, duration=duration), name, folder, checkpoint, ["window_start"], trigger)


def per_batch_counts(lines: DataFrame, output: str, checkpoint: str, sep: str = " ",
                     trigger: dict | None = None) -> StreamingQuery:
    """Word counts of each micro-batch alone, carrying nothing over; each
    batch's result replaces only that batch's output folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = token_counts(explode_tokens(batch, utf8_text("value"), sep))
        write_batch_output(counts, output, batch_id)

    return for_each_batch(lines, write, checkpoint, "append", trigger)


def ledger_window_counts(topic: DataFrame, output: str, checkpoint: str, window: str = "10 minutes",
                         delay: str = "30 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Routed payments per ledger and event-time window, each window
    emitted once when the watermark (latest time seen minus ``delay``)
    passes its end.  Messages later than that are not counted; state for
    closed windows is dropped, so state stays bounded."""
    routed = P.route_payments(topic, keep=("timestamp",))
    counts = (
        routed.withWatermark("timestamp", delay)
        .groupBy(F.window("timestamp", window), "Ledger")
        .agg(F.count(F.lit(1)).alias("payments"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "Ledger",
            "payments",
        )
    )
    w = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "10 seconds"})).start(output)


def drain(query: StreamingQuery, bounded: bool = True) -> None:
    """Wait for a query to finish its work.

    A bounded query (``availableNow``) stops by itself once it has read
    everything; an unbounded one is stopped after processing what is
    available.  A failure of the query is raised here.
    """
    if bounded:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc


def file_sink_stream(stream: DataFrame, output: str, checkpoint: str, partition_by=(),
                     trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to parquet files with the exactly-once file sink."""
    w = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if trigger:
        w = w.trigger(**trigger)
    return w.start(output)


def start_offsets_once(spark: SparkSession, envelope: DataFrame, start_time, checkpoint: str) -> DataFrame:
    """Start offsets per topic partition, computed at the first start and
    saved in the checkpoint; later starts read the saved offsets, so a
    restart resumes from its checkpoint rather than from ``start_time``."""
    from rivulet.operators.topics import start_offsets

    path = f"{checkpoint}/start_offsets"
    # Only a finished write counts; a stop while saving starts it afresh.
    if not path_exists(spark, f"{path}/_SUCCESS"):
        start_offsets(envelope, start_time).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ledger_hourly_stream(topic: DataFrame, name: str, folder: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Routed payments per ledger per UTC hour, queryable as ``name``.  Without a watermark a late message still
    counts in the hour of its own timestamp."""
    counts = P.ledger_hourly_counts(P.classify_payments(topic, keep=("timestamp",)))
    return to_keyed_table(counts, name, folder, checkpoint, ["hour_start", "Ledger"], trigger)


def word_hourly_stream(lines: DataFrame, name: str, folder: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Word counts per one-hour window of message time, queryable as ``name``; late lines count in their own hour."""
    from rivulet.operators.words import bucketed_counts

    tokens = explode_tokens(lines, utf8_text("value"), " ", keep=("timestamp",))
    counts = bucketed_counts(tokens, "timestamp", 3600, "window_start")
    return to_keyed_table(counts, name, folder, checkpoint, ["window_start", "word"], trigger)


def new_messages_stream(spark: SparkSession, topic: DataFrame, landed: DataFrame, start_time,
                        checkpoint: str) -> DataFrame:
    """``topic`` (a stream) from the latest offsets at ``start_time``.

    The start offsets are taken from ``landed`` (the topic as a table) when
    the query first starts and saved next to its checkpoint; a restart reads
    the saved offsets, so it resumes where it was rather than from
    ``start_time`` again.
    """
    from rivulet.operators.topics import messages_from

    return messages_from(topic, start_offsets_once(spark, landed, start_time, checkpoint))


PUBLISHED = "published"


def publish_users_stream(users: DataFrame, output: str, checkpoint: str, topic: str = "users_avro",
                         trigger: dict | None = None) -> StreamingQuery:
    """Validate JSON user records against the user schema and publish the
    valid ones as keyless bare Avro messages on ``topic``; invalid records
    go, with their reason, to ``output/rejected``.  Each micro-batch's
    outputs are committed together, as in ``route_payment_stream``."""
    from rivulet.operators.users import users_to_avro

    def write(batch: DataFrame, batch_id: int) -> None:
        if is_committed(batch.sparkSession, output, batch_id):
            return
        checked = users_to_avro(batch, utf8_text("value")).persist()
        try:
            messages = checked.where(F.col("reject_reason").isNull()).select(
                F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), "value", "partition", "offset"
            )
            write_batch_output(messages, f"{output}/{PUBLISHED}", batch_id)
            rejected = checked.where(F.col("reject_reason").isNotNull()).select("partition", "offset", "reject_reason")
            write_batch_output(rejected, f"{output}/{REJECTED}", batch_id)
            commit(batch.sparkSession, output, batch_id, {})
        finally:
            checked.unpersist()

    return for_each_batch(users, write, checkpoint, "append", trigger)


def current_users_stream(users: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert both user topics, batch by batch, into the current table at
    ``root`` (latest record per name), rewriting only the buckets of the names
    that a batch holds.  A replayed batch changes nothing."""
    from rivulet.operators.users import unified_users
    from rivulet.sinks.current import merge_current_table

    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_current_table(unified_users(batch), root, written)

    return for_each_batch(users, write, checkpoint, "append", trigger)
