"""Jobs over the inbound file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import inbox as I
from rivulet.operators.messages import read_messages
from rivulet.plans.common import INBOX_FILES, land_routed
from rivulet.sources.tables import read_table


def _routes(spark: SparkSession, base: str) -> DataFrame:
    """Where each inbound file belongs, without its content."""
    return I.route_files(read_table(spark, base, INBOX_FILES)).select("file_path", "file_name", "route", "length")


def file_triage(spark: SparkSession, base: str) -> DataFrame:
    """Each inbound file landed, name and content, under archive or failed by
    its name; the inbox stays as it is."""
    routed = I.route_files(read_table(spark, base, INBOX_FILES))
    landed = land_routed(routed.select("file_path", "file_name", "route", "length", "content"), "file_triage")
    return landed.select("file_path", "file_name", "route", "length")


def archive_message_intake(spark: SparkSession, base: str) -> DataFrame:
    """The XML message of each archived file; files without one land apart
    from the others, under ``quarantine``.  All archived files are returned."""
    archived = I.route_files(read_table(spark, base, INBOX_FILES)).where(F.col("route") == I.ARCHIVE)
    route = F.when(F.col("is_message"), "messages").otherwise("quarantine")
    return land_routed(read_messages(archived).withColumn("route", route), "archive_message_intake").drop("route")


def inbox_listing(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Inbox files without dot-files."""
    return I.list_inbox(read_table(spark, base, INBOX_FILES), folder)


def inbox_route_summary(spark: SparkSession, base: str) -> DataFrame:
    """Files and bytes per route."""
    return I.route_summary(_routes(spark, base))


def inbox_name_clashes(spark: SparkSession, base: str) -> DataFrame:
    """Names that clash within a route."""
    return I.name_clashes(_routes(spark, base))


# Reference statements over the landed tables (DuckDB dialect).
FILE_TRIAGE_SQL = r"""
SELECT file_path, file_name,
       CASE WHEN regexp_full_match(file_name, 'I_.*01\.xml', 's') THEN 'archive' ELSE 'failed' END AS route,
       length
FROM inbox_files
WHERE NOT starts_with(file_name, '.')
"""

INBOX_LISTING_SQL = """
SELECT file_path, file_name, length, modified_at AT TIME ZONE 'UTC' AS modified_at
FROM inbox_files
WHERE NOT starts_with(file_name, '.')
"""

INBOX_ROUTE_SUMMARY_SQL = f"""
SELECT route, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes
FROM ({FILE_TRIAGE_SQL})
GROUP BY route
"""

INBOX_NAME_CLASHES_SQL = f"""
SELECT route, file_name, count(*) AS files, list_sort(list(file_path)) AS paths
FROM ({FILE_TRIAGE_SQL})
GROUP BY route, file_name
HAVING count(*) >= 2
"""
