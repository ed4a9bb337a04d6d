"""Streaming jobs over the landed tables, run to completion.

Each function streams a landed table from the beginning with an
``availableNow`` trigger into a fresh folder under the session's checkpoint
root, waits for the stream to drain and returns what the sink holds.  A
rerun with the same checkpoint would add nothing; rows landed later appear
after the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.payments import PAYMENT_COLUMNS
from rivulet.operators import inbox as I
from rivulet.operators import users as U
from rivulet.operators.documents import document_messages
from rivulet.operators.trails import payment_bursts
from rivulet.plans.common import INBOX_FILES, JSON_DROPS, LINE_FEED, PAYMENT_FEED, PLAYER_ATTRIBUTES, PLAYER_LINES, USER_FEED
from rivulet.session import new_run_dir
from rivulet.sinks.commits import read_committed
from rivulet.sinks.writers import (
    path_exists,
    read_batch_outputs,
    read_csv_files,
    read_output,
    to_csv_files,
    to_table,
    write_topic,
)
from rivulet.sources.kept import KeptTable
from rivulet.sources.tables import read_table, stream_table, table_path
from rivulet.streaming import jobs as S

AVAILABLE_NOW = {"availableNow": True}

# The routed payment columns, all text.
ROUTED_SCHEMA = ", ".join(f"{c} string" for c in (*PAYMENT_COLUMNS, "Ledger"))

SENT_SCHEMA = ("topic string, partition int, key binary, value binary, timestamp timestamp, "
               "DebitAccountNumber string, CreditAccountNumber string")


def payment_routing_stream(spark: SparkSession, base: str) -> DataFrame:
    """Payments routed by a checkpointed stream; rejects go to a second output."""
    run = new_run_dir(spark, "payment_routing_stream")
    q = S.route_payment_stream(stream_table(spark, base, PAYMENT_FEED), f"{run}/out", f"{run}/checkpoint", AVAILABLE_NOW)
    S.drain(q)
    return read_committed(spark, f"{run}/out", S.ROUTED, ROUTED_SCHEMA)


def account_payment_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Runs of at least three payments from one account within ten minutes of
    each other.  A stream lands the payments; the runs are formed from all that
    has landed, so late ones count at their own time."""
    run = new_run_dir(spark, "account_payment_bursts")
    S.drain(S.land_sent_payments(stream_table(spark, base, PAYMENT_FEED), f"{run}/sent", f"{run}/checkpoint", AVAILABLE_NOW))
    sent = read_output(spark, f"{run}/sent", SENT_SCHEMA)
    return payment_bursts(sent.dropDuplicates(["topic", "partition", "key", "value", "timestamp"]))


def player_enrichment_stream(spark: SparkSession, base: str) -> DataFrame:
    """Player lines enriched from a static table that the stream keeps between
    its batches, appended to files."""
    run = new_run_dir(spark, "player_enrichment_stream")
    lines = stream_table(spark, base, PLAYER_LINES)
    attributes = read_table(spark, base, PLAYER_ATTRIBUTES)
    table = KeptTable(spark, table_path(base, PLAYER_ATTRIBUTES))
    try:
        S.drain(S.enrich_batches(lines, table, f"{run}/out", f"{run}/checkpoint", AVAILABLE_NOW))
    finally:
        table.release()
    return read_batch_outputs(spark, f"{run}/out", _enriched_schema(lines, attributes))


def word_count_table(spark: SparkSession, base: str, name: str = "word_counts") -> DataFrame:
    """Running word counts published as a named table, read with SQL."""
    run = new_run_dir(spark, "word_count")
    q = S.running_word_count(stream_table(spark, base, LINE_FEED), name, f"{run}/table", f"{run}/checkpoint", AVAILABLE_NOW)
    S.drain(q)
    return spark.sql(f"SELECT word, `count` FROM {name}")


def micro_batch_word_count(spark: SparkSession, base: str, trigger: dict | None = None) -> DataFrame:
    """Words counted within each micro-batch alone: batch_id, word, count.

    The trigger drains what has landed; a continuous run passes
    ``{"processingTime": "10 seconds"}`` to ``per_batch_counts``.
    """
    run = new_run_dir(spark, "micro_batch_word_count")
    q = S.per_batch_counts(stream_table(spark, base, LINE_FEED), f"{run}/out", f"{run}/checkpoint", trigger=trigger or AVAILABLE_NOW)
    S.drain(q)
    counts = read_output(spark, f"{run}/out", "word string, count bigint, batch_id bigint")
    return counts.select("batch_id", "word", "count")


def topic_to_csv(spark: SparkSession, base: str) -> DataFrame:
    """User records landed as headerless CSV by a checkpointed stream, read back."""
    return _land_users_csv(spark, base, new_run_dir(spark, "topic_to_csv"))


def _land_users_csv(spark: SparkSession, base: str, run: str) -> DataFrame:
    """Land what the checkpoint under ``run`` has not seen; all that landed."""
    users = stream_table(spark, base, USER_FEED).where(F.col("topic") == U.JSON_TOPIC)
    q = to_csv_files(U.user_text_fields(users), f"{run}/csv", f"{run}/checkpoint", AVAILABLE_NOW)
    S.drain(q)
    schema = "name string, favorite_color string, favorite_number string"
    if not path_exists(spark, f"{run}/csv"):
        return spark.createDataFrame([], schema)
    return read_csv_files(spark, f"{run}/csv", schema)


def user_topic_csv_restart_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows that two runs of the CSV landing add to one folder: the second
    run restarts from the checkpoint of the first and should add none."""
    run = new_run_dir(spark, "user_topic_csv_restart_report")
    totals = [0]
    for _ in range(2):
        totals.append(_land_users_csv(spark, base, run).count())
    rows = [(i, after - before, after) for i, (before, after) in enumerate(zip(totals, totals[1:]), 1)]
    return spark.createDataFrame(rows, "run int, rows_landed bigint, rows_total bigint")


def document_publish_stream(spark: SparkSession, base: str) -> DataFrame:
    """JSON documents published once each by a checkpointed stream."""
    run = new_run_dir(spark, "document_publish_stream")
    messages = document_messages(stream_table(spark, base, JSON_DROPS))
    q = write_topic(messages, f"{run}/topics", checkpoint=f"{run}/checkpoint", trigger=AVAILABLE_NOW, keep=["file_path"])
    S.drain(q)
    landed = read_output(spark, f"{run}/topics", messages.schema)
    return landed.select("file_path", F.col("value").cast("string").alias("value"))


def file_triage_stream(spark: SparkSession, base: str) -> DataFrame:
    """Inbound files routed once each; name and content land under the route."""
    run = new_run_dir(spark, "file_triage_stream")
    routed = I.route_files(stream_table(spark, base, INBOX_FILES)).select(
        "file_path", "file_name", "length", "content", "route"
    )
    q = S.file_sink_stream(routed, f"{run}/out", f"{run}/checkpoint", ("route",), AVAILABLE_NOW)
    S.drain(q)
    return read_output(spark, f"{run}/out", routed.schema).select("file_path", "file_name", "route", "length")


def user_topic_stream_to_table(spark: SparkSession, base: str, name: str = "users_decoded") -> DataFrame:
    """Decoded JSON users published by a stream as a named table."""
    run = new_run_dir(spark, "user_topic_stream_to_table")
    users = stream_table(spark, base, USER_FEED).where(F.col("topic") == U.JSON_TOPIC)
    decoded = U.user_text_fields(users, keep=("partition", "offset"))
    q = to_table(decoded, name, f"{run}/table", f"{run}/checkpoint", "append", AVAILABLE_NOW)
    S.drain(q)
    return spark.sql(f"SELECT partition, `offset`, name, favorite_color, favorite_number FROM {name}")


def ledger_windowed_stream(spark: SparkSession, base: str) -> DataFrame:
    """Routed payments per ledger and 10-minute window, emitted as windows close."""
    run = new_run_dir(spark, "ledger_windowed_stream")
    q = S.ledger_window_counts(stream_table(spark, base, PAYMENT_FEED), f"{run}/out", f"{run}/checkpoint",
                               trigger=AVAILABLE_NOW)
    S.drain(q)
    schema = "window_start timestamp, window_end timestamp, Ledger string, payments bigint"
    return read_output(spark, f"{run}/out", schema)


def _enriched_schema(lines: DataFrame, attributes: DataFrame):
    from rivulet.operators.players import body_lines, decode_player_lines, enrich

    players = decode_player_lines(body_lines(lines)).drop("source_file", "line_no")
    return enrich(players, attributes, "Player_Fifa_Id", "player_fifa_api_id").schema
