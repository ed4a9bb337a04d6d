"""Jobs over web form posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import forms as FM
from rivulet.plans.common import FORM_POSTS, publish
from rivulet.sources.tables import read_table


def form_decode(spark: SparkSession, base: str) -> DataFrame:
    """The seven payment fields of each form body."""
    return FM.decode_forms(read_table(spark, base, FORM_POSTS))


def form_publish(spark: SparkSession, base: str) -> DataFrame:
    """Form posts published as JSON payment messages, stamped with the ingest time."""
    return publish(FM.publish_forms(read_table(spark, base, FORM_POSTS)), "form_publish")


def form_routing(spark: SparkSession, base: str) -> DataFrame:
    """Form posts carried through to ledgers: published as stamped JSON
    payments, then decoded and routed like the payments topic.  Columns:
    post_id, the eight business columns and Ledger."""
    from rivulet.operators.payments import route_payments

    messages = FM.form_messages(FM.publish_forms(read_table(spark, base, FORM_POSTS)))
    return route_payments(messages, keep=("offset",)).withColumnRenamed("offset", "post_id")


def form_double_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Posts repeating an earlier post's body within a minute."""
    return FM.double_submissions(read_table(spark, base, FORM_POSTS), 60)


# Reference statement over the landed tables (DuckDB dialect).
FORM_DOUBLE_SUBMISSIONS_SQL = """
WITH posts AS (
    SELECT DISTINCT ON (post_id) post_id, body, received_at FROM form_posts
),
ordered AS (
    SELECT post_id, received_at,
           lag(post_id) OVER w AS prev_id,
           lag(received_at) OVER w AS prev_at
    FROM posts
    WHERE body <> ''
    WINDOW w AS (PARTITION BY body ORDER BY received_at, post_id)
)
SELECT post_id, prev_id AS earlier_post_id, (epoch_us(received_at) - epoch_us(prev_at)) // 1000 AS gap_ms
FROM ordered
WHERE prev_id IS NOT NULL AND epoch_us(received_at) - epoch_us(prev_at) <= 60000000
"""


# Reference statement for form_decode: the first pair with each key, '+' as
# a space, %XX escapes decoded and malformed ones kept (DuckDB refuses
# escapes that decode to invalid UTF-8 instead of replacing them).
def _form_field_sql(key: str) -> str:
    pairs = "'&' || body || '&'"
    return (
        f"CASE WHEN regexp_matches({pairs}, '&{key}(=[^&]*)?&') "
        f"THEN url_decode(replace(regexp_extract({pairs}, '&{key}(?:=([^&]*))?&', 1), '+', ' ')) "
        f'END AS "{key}"'
    )


FORM_DECODE_SQL = "SELECT post_id,\n  " + ",\n  ".join(_form_field_sql(k) for k in FM.FORM_FIELDS) + "\nFROM form_posts"
