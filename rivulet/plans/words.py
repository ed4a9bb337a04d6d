"""Jobs over the free-text topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.functions.text import utf8_text
from rivulet.operators import words as W
from rivulet.plans.common import LINE_FEED, topic_log


def _tokens(spark: SparkSession, base: str) -> DataFrame:
    return W.explode_tokens(topic_log(spark, base, LINE_FEED), utf8_text("value"), " ", keep=("timestamp",))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Total count per word (single-space split, nothing folded)."""
    return W.token_counts(_tokens(spark, base))


def batch_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word counts per 10-second batch of message time."""
    return W.bucketed_counts(_tokens(spark, base), "timestamp", 10, "batch_start")


def word_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word counts per one-hour window of message time."""
    return W.bucketed_counts(_tokens(spark, base), "timestamp", 3600, "window_start")


def word_top_k(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words."""
    return W.top_k(word_count(spark, base), k)


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct words."""
    return W.approx_distinct(_tokens(spark, base))


# Reference statements over the landed tables (DuckDB dialect).  ``decode``
# refuses invalid UTF-8 rather than replacing it, so these state the jobs for
# text topics whose payloads are valid UTF-8.
_WORDS = """
    SELECT "timestamp", unnest(string_split(decode(value), ' ')) AS word
    FROM line_feed
    WHERE value IS NOT NULL
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS "count" FROM ({_WORDS}) GROUP BY word
"""

WORD_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, word) AS INTEGER) AS rank, word, "count"
FROM ({WORD_COUNT_SQL})
ORDER BY "count" DESC, word
LIMIT 20
"""

BATCH_WORD_COUNT_SQL = f"""
WITH w AS (SELECT epoch_us("timestamp") AS us, word FROM ({_WORDS}))
SELECT make_timestamp((us - ((us % 10000000) + 10000000) % 10000000)) AS batch_start, word,
       count(*) AS "count"
FROM w
GROUP BY 1, 2
"""

WORD_HOURLY_COUNTS_SQL = f"""
WITH w AS (SELECT epoch_us("timestamp") AS us, word FROM ({_WORDS}))
SELECT make_timestamp((us - ((us % 3600000000) + 3600000000) % 3600000000)) AS window_start, word,
       count(*) AS "count"
FROM w
GROUP BY 1, 2
"""
