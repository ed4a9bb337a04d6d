"""Landed tables: one parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``base``."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream, be it one file or a folder of part
    files.  A file stream refuses the path of a single file, so the path is
    written as a pattern that only this table matches."""
    reader = spark.readStream.schema(read_table(spark, base, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]")
