"""Inbound file listings: listing, routing by name and landing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import glob_to_regex
from rivulet.operators.documents import parent_folder

# Files whose whole name matches this glob are archived, the rest fail.
ARCHIVE_GLOB = "I_*01.xml"
ARCHIVE = "archive"
FAILED = "failed"


def visible(files: DataFrame) -> DataFrame:
    """Files whose name does not start with '.'."""
    return files.where(~F.col("file_name").startswith("."))


def list_inbox(files: DataFrame, folder: str | None = None) -> DataFrame:
    """Files lying directly in ``folder`` (every folder when None), without
    dot-files; empty files and names starting with '_' are listed."""
    picked = visible(files)
    if folder is not None:
        picked = picked.where(parent_folder(F.col("file_path")) == folder.rstrip("/"))
    return picked.select("file_path", "file_name", "length", "modified_at")


def route_files(files: DataFrame, glob: str = ARCHIVE_GLOB, archive: str = ARCHIVE, failed: str = FAILED) -> DataFrame:
    """Add ``route``: ``archive`` when the whole name matches ``glob``
    (case-sensitive), else ``failed``.  Dot-files are not routed; content
    never matters."""
    matched = F.col("file_name").rlike(glob_to_regex(glob))
    return visible(files).withColumn("route", F.when(matched, F.lit(archive)).otherwise(F.lit(failed)))


def route_summary(routed: DataFrame) -> DataFrame:
    """Files and bytes per route."""
    return routed.groupBy("route").agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes"))


def name_clashes(routed: DataFrame) -> DataFrame:
    """Names held by two or more files of one route, which would overwrite
    each other if landed by name, with their paths in ascending order.

    Counting first keeps path lists to the clashing names only.
    """
    keys = ["route", "file_name"]
    clashing = routed.groupBy(*keys).agg(F.count(F.lit(1)).alias("files")).where(F.col("files") >= 2)
    paths = routed.join(clashing.select(*keys), keys, "left_semi")
    return paths.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("file_path")).alias("paths")
    )
