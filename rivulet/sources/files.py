"""Readers for files on disk: text lines, CSV, JSON documents, inboxes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.json import strip_document
from rivulet.operators.records import conform_records


def read_lines(spark: SparkSession, path: str, stream: bool = True) -> DataFrame:
    """Text lines of the files under ``path`` as column ``value``.

    As a stream this has the schema of a socket source but is parallel and
    replayable: each new file is read once and progress is checkpointed.
    """
    reader = spark.readStream if stream else spark.read
    return reader.text(path)


def read_body_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files without each file's first line; blank lines
    are dropped.  Each line is one field of a CSV with an unused separator
    and no quoting, so the header skip is done by the CSV reader."""
    return (
        spark.read.option("header", "true")
        .option("sep", "\x01")
        .option("quote", "")
        .schema("value string")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV with header names and, unless ``schema`` is given, inferred types.
    Quoted fields may hold commas; rows with surplus fields are kept and the
    surplus ignored; missing fields are null."""
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_json_documents(spark: SparkSession, path: str, glob: str | None = None,
                        schema: T.StructType | None = None) -> DataFrame:
    """One multi-line JSON document per file, as (file_path, content) or,
    with ``schema``, as typed columns.  A leading byte-order mark is
    ignored.  A file that is not exactly one JSON object gives nulls.  A
    missing file or folder yields an empty result."""
    if _exists(spark, path):
        docs = spark.read.text(path, wholetext=True, pathGlobFilter=glob).select(
            F.input_file_name().alias("file_path"), F.col("value").alias("content"))
    else:
        docs = spark.createDataFrame([], "file_path string, content string")
    if schema is None:
        return docs
    return conform_records(docs.withColumn("content", strip_document(F.col("content"))), "content", schema, ["file_path"])


def read_if_present(spark: SparkSession, path: str, glob: str, schema: T.StructType) -> DataFrame:
    """Files named by ``glob`` in folder ``path`` parsed with ``schema``; a
    missing file or folder yields no rows and no error."""
    return read_json_documents(spark, path, glob, schema)


def list_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Every file directly in the given folders: file_path, file_name, length,
    modified_at and content, with empty files and names that start with '_' or
    '.'.  Each folder is listed by one task and its files are read by others;
    a missing folder has no files.  Paths are those of ``pyarrow.fs``."""
    listed = "file_path string, file_name string, length bigint, modified_at timestamp"

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (f for b in batches for f in b.column(0).to_pylist()):
            store, path = FileSystem.from_uri(folder)
            found = [f for f in store.get_file_info(FileSelector(path, allow_not_found=True)) if f.is_file]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder.rstrip('/')}/{f.base_name}" for f in found], pa.string()), pa.array([f.base_name for f in found], pa.string()),
                 pa.array([f.size for f in found], pa.int64()), pa.array([f.mtime for f in found], pa.timestamp("us", "UTC"))],
                names=["file_path", "file_name", "length", "modified_at"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # one file in memory at a time
                store, path = FileSystem.from_uri(batch.column(0)[i].as_py())
                with store.open_input_stream(path) as file:
                    data = pa.array([file.read()], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, data], names=[*batch.schema.names, "content"])

    wanted = spark.createDataFrame([(f,) for f in dict.fromkeys(folders)], "folder string").repartition(max(len(folders), 1))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return wanted.mapInArrow(names, listed).repartition(tasks, "file_path").mapInArrow(contents, f"{listed}, content binary")


def scan_inbox(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Files directly under ``path``: file_path, file_name, length,
    modified_at and content.  Spark's binary file source lists less than a
    directory listing: it skips empty files, names starting with '.' or '_'
    and subfolders.  ``list_folders`` lists those files too, though not as a
    stream; ``route_files`` accepts either."""
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ) if stream else spark.read
    files = reader.format("binaryFile").option("recursiveFileLookup", "false").load(path)
    return files.select(
        F.col("path").alias("file_path"),
        F.regexp_extract("path", "([^/]*)$", 1).alias("file_name"),
        "length",
        F.col("modificationTime").alias("modified_at"),
        "content",
    )
