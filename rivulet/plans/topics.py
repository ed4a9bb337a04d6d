"""Jobs over topic logs in general."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import topics as T
from rivulet.plans.common import PAYMENT_FEED, all_topic_logs, topic_log
from rivulet.sources.topics import ENVELOPE_COLUMNS, tail_topic

DEFAULT_START = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def topic_tail(spark: SparkSession, base: str) -> DataFrame:
    """Every message of the topic logs as UTF-8 key and value text."""
    return tail_topic(all_topic_logs(spark, base))


def topic_preview(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first ``n`` decoded messages by topic, partition and offset."""
    return topic_tail(spark, base).orderBy("topic", "partition", "offset").limit(n)


def delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Messages delivered and offset range per topic partition."""
    return T.delivery_report(all_topic_logs(spark, base))


def topic_hourly_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Messages, bytes and empty payloads per topic per hour."""
    return T.hourly_throughput(all_topic_logs(spark, base))


def topic_new_messages(spark: SparkSession, base: str, start=DEFAULT_START) -> DataFrame:
    """Messages appended after the latest offsets at ``start``."""
    return T.new_messages(all_topic_logs(spark, base), F.lit(start))


def payment_landing(spark: SparkSession, base: str) -> DataFrame:
    """The payments log merged by message position into a landed table (a
    fresh one under the checkpoint root), read back: one row per position.
    Merging the same log again adds nothing."""
    from rivulet.session import new_run_dir
    from rivulet.sinks.writers import merge_new_keys, read_output
    from rivulet.sources.topics import ENVELOPE_SCHEMA, POSITION

    table = f"{new_run_dir(spark, 'payment_landing')}/landed"
    merge_new_keys(spark, topic_log(spark, base, PAYMENT_FEED), table, POSITION, "offset")
    return read_output(spark, table, ENVELOPE_SCHEMA).select(*ENVELOPE_COLUMNS)


def duplicate_payment_report(spark: SparkSession, base: str) -> DataFrame:
    """Payment payloads delivered at more than one position."""
    return T.duplicate_payloads(topic_log(spark, base, PAYMENT_FEED))


def late_payment_report(spark: SparkSession, base: str) -> DataFrame:
    """Payments lagging the latest earlier message of their partition by over an hour."""
    return T.late_messages(topic_log(spark, base, PAYMENT_FEED), 3600).select(
        "partition", "offset", "timestamp", "lag_seconds"
    )


# Reference statements over the landed tables (DuckDB dialect), one per job
# above that plain SQL can state completely.  Tests run them next to the jobs.
# Timestamps come out as UTC wall-clock values without a zone, as Spark
# hands them to Python in a UTC process.
TOPIC_LOG_POSITIONS = """
    SELECT topic, "partition", "offset", "timestamp", value FROM payment_feed
    UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM user_feed
    UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM line_feed
"""

DELIVERY_REPORT_SQL = f"""
WITH logs AS ({TOPIC_LOG_POSITIONS})
SELECT topic, "partition", count(DISTINCT "offset") AS messages,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM logs
GROUP BY topic, "partition"
"""

TOPIC_HOURLY_THROUGHPUT_SQL = f"""
WITH logs AS ({TOPIC_LOG_POSITIONS}),
msgs AS (
    SELECT DISTINCT ON (topic, "partition", "offset")
           topic, epoch_us("timestamp") AS us, coalesce(octet_length(value), 0) AS n
    FROM logs
)
SELECT topic,
       make_timestamp(us - ((us % 3600000000) + 3600000000) % 3600000000) AS hour_start,
       count(*) AS messages, CAST(sum(n) AS BIGINT) AS bytes, count(*) FILTER (WHERE n = 0) AS empty_values
FROM msgs
GROUP BY ALL
"""

TOPIC_NEW_MESSAGES_SQL = """
WITH logs AS (
    SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM payment_feed
    UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM user_feed
    UNION ALL SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM line_feed
),
starts AS (
    SELECT topic, "partition",
           coalesce(max("offset") FILTER (WHERE "timestamp" <= TIMESTAMPTZ '2026-03-16 00:00:00+00') + 1,
                    min("offset")) AS start_offset
    FROM logs
    GROUP BY topic, "partition"
)
SELECT l.key, l.value, l.topic, l."partition", l."offset", l."timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       l."timestampType"
FROM logs l JOIN starts s ON l.topic = s.topic AND l."partition" = s."partition"
WHERE l."offset" >= s.start_offset
"""

PAYMENT_LANDING_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", "timestampType"
FROM payment_feed
"""

DUPLICATE_PAYMENT_REPORT_SQL = """
WITH msgs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
    FROM payment_feed
    WHERE value IS NOT NULL AND octet_length(value) > 0
)
SELECT value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "partition") AS partitions
FROM msgs
GROUP BY value
HAVING count(*) >= 2
"""

LATE_PAYMENT_REPORT_SQL = """
WITH msgs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
    FROM payment_feed
),
scan AS (
    SELECT *, max(epoch_us("timestamp")) OVER (
        PARTITION BY topic, "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_us
    FROM msgs
)
SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       (prev_us - epoch_us("timestamp")) // 1000000 AS lag_seconds
FROM scan
WHERE prev_us - epoch_us("timestamp") > 3600000000
"""
