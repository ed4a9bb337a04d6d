"""Jobs over dropped JSON files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.avro import PAYMENT_SCHEMA, USER_SCHEMA
from rivulet.functions.json import strip_document
from rivulet.operators import documents as D
from rivulet.operators.schemas import first_fitting_schema
from rivulet.operators.users import AVRO_TOPIC
from rivulet.plans.common import JSON_DROPS, land_routed, publish, publish_valid
from rivulet.sources.tables import read_table


def document_publish(spark: SparkSession, base: str) -> DataFrame:
    """Each JSON file published as one single-line JSON message."""
    messages = D.document_messages(read_table(spark, base, JSON_DROPS))
    return publish(messages, "document_publish").select("file_path", F.col("value").cast("string").alias("value"))


def json_document_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Files that are not one JSON document."""
    return D.document_rejects(read_table(spark, base, JSON_DROPS))


def payment_document_intake(spark: SparkSession, base: str, folder: str | None = None,
                            glob: str = "payment_*.json") -> DataFrame:
    """Named payment files as payment records."""
    return D.payment_documents(read_table(spark, base, JSON_DROPS), folder, glob)


def document_payment_routing(spark: SparkSession, base: str) -> DataFrame:
    """Named payment files that hold one JSON document, each sent as one
    message and routed to ledgers like the payments topic.  The message is
    the file's own text (without byte-order mark and padding), so numbers
    keep the text they were written with.  Columns: file_path, the eight
    business columns and Ledger."""
    from rivulet.operators.payments import route_payments

    picked = D.with_document(D.select_files(read_table(spark, base, JSON_DROPS), None, "payment_*.json"))
    envelope = picked.where(F.col("_doc").isNotNull()).select(
        F.col("file_path").alias("source"), strip_document(F.col("content")).cast("binary").alias("value")
    )
    return route_payments(envelope, keep=("source",)).withColumnRenamed("source", "file_path")


def document_avro_publish(spark: SparkSession, base: str) -> DataFrame:
    """JSON files published as Avro user datums, or rejected with a reason."""
    return publish_valid(D.documents_to_avro(read_table(spark, base, JSON_DROPS)), AVRO_TOPIC, "document_avro_publish")


def document_schema_publish(spark: SparkSession, base: str, schemas: Sequence[str] = (USER_SCHEMA, PAYMENT_SCHEMA)) -> DataFrame:
    """Each JSON file published as a datum of the first record schema that it
    fits, on the topic named after that schema; files that fit none land as
    rejects.  Returns all files with ``schema`` and ``value``, null for rejects."""
    fitted = first_fitting_schema(read_table(spark, base, JSON_DROPS), strip_document(F.col("content")), schemas, ["file_path"])
    route = F.when(F.col("schema").isNotNull(), "valid").otherwise("rejected")
    landed = land_routed(fitted.withColumn("route", route), "document_schema_publish")
    publish(landed.where(F.col("route") == "valid").select(F.col("schema").alias("topic"), "value"), "document_schema_publish")
    return landed.drop("route")


def quiz_questions(spark: SparkSession, base: str) -> DataFrame:
    """The questions of all dropped quiz documents as one table."""
    return D.quiz_questions(read_table(spark, base, JSON_DROPS))


# Reference statement over the landed tables (DuckDB dialect): the text
# without a leading byte-order mark and surrounding JSON white space is
# either empty or not one JSON value.
JSON_DOCUMENT_REJECTS_SQL = """
WITH d AS (
    SELECT file_path, trim(regexp_replace(content, '^' || chr(65279), ''), chr(32) || chr(9) || chr(13) || chr(10)) AS t
    FROM json_drops
)
SELECT file_path, CASE WHEN t = '' THEN 'empty' ELSE 'not_json' END AS reason
FROM d
WHERE t = '' OR NOT json_valid(t)
"""

# Payment files named payment_*.json: the eight wire keys as text when the
# stripped content is one JSON object, else nulls.
PAYMENT_DOCUMENT_INTAKE_SQL = """
WITH d AS (
    SELECT file_path, trim(regexp_replace(content, '^' || chr(65279), ''), chr(32) || chr(9) || chr(13) || chr(10)) AS t
    FROM json_drops
    WHERE regexp_full_match(regexp_extract(file_path, '([^/]*)$', 1), 'payment_.*\\.json', 's')
),
o AS (SELECT file_path, t, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object FROM d)
SELECT file_path,
""" + ",\n".join(
    f"       CASE WHEN is_object THEN json_extract_string(t, '$.{k}') END AS \"{k}\""
    for k in ("NM", "CDI", "AMT", "DAN", "DSN", "CAN", "CSN", "DT")
) + "\nFROM o\n"
