"""Each job next to its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.plans import accounts, forms, inbox, players, topics, words

TABLES = ("payment_feed", "user_feed", "line_feed", "player_lines", "player_attributes", "account_csv",
          "form_posts", "json_drops", "inbox_files")

CASES = {
    "delivery_report": (topics.delivery_report, topics.DELIVERY_REPORT_SQL),
    "topic_hourly_throughput": (topics.topic_hourly_throughput, topics.TOPIC_HOURLY_THROUGHPUT_SQL),
    "topic_new_messages": (topics.topic_new_messages, topics.TOPIC_NEW_MESSAGES_SQL),
    "payment_landing": (topics.payment_landing, topics.PAYMENT_LANDING_SQL),
    "duplicate_payment_report": (topics.duplicate_payment_report, topics.DUPLICATE_PAYMENT_REPORT_SQL),
    "late_payment_report": (topics.late_payment_report, topics.LATE_PAYMENT_REPORT_SQL),
    "file_triage": (inbox.file_triage, inbox.FILE_TRIAGE_SQL),
    "inbox_listing": (inbox.inbox_listing, inbox.INBOX_LISTING_SQL),
    "inbox_route_summary": (inbox.inbox_route_summary, inbox.INBOX_ROUTE_SUMMARY_SQL),
    "inbox_name_clashes": (inbox.inbox_name_clashes, inbox.INBOX_NAME_CLASHES_SQL),
    "player_body_lines": (players.player_body_lines, players.PLAYER_BODY_LINES_SQL),
    "player_line_decode": (players.player_line_decode, players.PLAYER_LINE_DECODE_SQL),
    "player_enrichment": (players.player_enrichment, players.PLAYER_ENRICHMENT_SQL),
    "player_unmatched": (players.player_unmatched, players.PLAYER_UNMATCHED_SQL),
    "player_current_profile": (players.player_current_profile, players.PLAYER_CURRENT_PROFILE_SQL),
    "player_window_assign": (players.player_window_assign, players.PLAYER_WINDOW_ASSIGN_SQL),
    "player_window_max": (players.player_window_max, players.PLAYER_WINDOW_MAX_SQL),
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "word_top_k": (words.word_top_k, words.WORD_TOP_K_SQL),
    "batch_word_count": (words.batch_word_count, words.BATCH_WORD_COUNT_SQL),
    "word_hourly_counts": (words.word_hourly_counts, words.WORD_HOURLY_COUNTS_SQL),
    "form_double_submissions": (forms.form_double_submissions, forms.FORM_DOUBLE_SUBMISSIONS_SQL),
    "account_ragged_rows": (accounts.account_ragged_rows, accounts.ACCOUNT_RAGGED_ROWS_SQL),
    "form_decode": (forms.form_decode, forms.FORM_DECODE_SQL),
    "player_window_max_text": (players.player_window_max_text, players.PLAYER_WINDOW_MAX_TEXT_SQL),
    "player_line_rejects": (players.player_line_rejects, players.PLAYER_LINE_REJECTS_SQL),
}


def norm(v):
    if isinstance(v, dt.datetime):
        aware = v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
        return (aware - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else v
    return v


def spark_side(df):
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return Counter(tuple(norm(x) for x in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf, duck, name):
    job, sql = CASES[name]
    got = spark_side(job(spark, sf))
    cur = duck.execute(sql)
    want = Counter(tuple(norm(x) for x in r) for r in cur.fetchall())
    assert got == want
