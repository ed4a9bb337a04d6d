"""Table names of the landing and small shared readers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import new_run_dir
from rivulet.sinks.writers import read_output, write_topic
from rivulet.sources.tables import read_table
from rivulet.sources.topics import ENVELOPE_COLUMNS

PAYMENT_FEED = "payment_feed"
USER_FEED = "user_feed"
LINE_FEED = "line_feed"
TOPIC_FEEDS = (PAYMENT_FEED, USER_FEED, LINE_FEED)
PLAYER_LINES = "player_lines"
PLAYER_ATTRIBUTES = "player_attributes"
ACCOUNT_CSV = "account_csv"
FORM_POSTS = "form_posts"
JSON_DROPS = "json_drops"
INBOX_FILES = "inbox_files"


def topic_log(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A topic log with its message envelope."""
    return read_table(spark, base, name).select(*ENVELOPE_COLUMNS)


def all_topic_logs(spark: SparkSession, base: str) -> DataFrame:
    """The three topic logs as one envelope table (their topics differ)."""
    logs = [topic_log(spark, base, n) for n in TOPIC_FEEDS]
    return reduce(DataFrame.unionByName, logs)


def publish(messages: DataFrame, job: str) -> DataFrame:
    """Publish ``messages`` (with ``topic`` and ``value``) to a fresh landing
    under the checkpoint root and return what landed, with all columns."""
    spark, folder = messages.sparkSession, f"{new_run_dir(messages.sparkSession, job)}/topics"
    write_topic(messages, folder, keep=[c for c in messages.columns if c not in ("key", "topic", "value")])
    return read_output(spark, folder, messages.schema).select(*messages.columns)


def land_routed(rows: DataFrame, job: str) -> DataFrame:
    """Land rows in one folder per ``route``, in a fresh place under the
    checkpoint root, and return what landed."""
    spark, folder = rows.sparkSession, f"{new_run_dir(rows.sparkSession, job)}/routes"
    rows.write.partitionBy("route").parquet(folder)
    return read_output(spark, folder, rows.schema).select(*rows.columns)


def publish_valid(checked: DataFrame, topic: str, job: str) -> DataFrame:
    """Publish checked records to ``topic`` and return all of them.

    Records with a ``reject_reason`` land under the route ``rejected``, the
    others under ``valid``; messages are sent from what landed there, so
    sending them again repeats no check.
    """
    route = F.when(F.col("reject_reason").isNull(), "valid").otherwise("rejected")
    landed = land_routed(checked.withColumn("route", route), job)
    publish(landed.where(F.col("route") == "valid").select(F.lit(topic).alias("topic"), "value"), job)
    return landed.drop("route")
