"""Static tables that a stream keeps between its micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class KeptTable:
    """A table of files, read once and again only when the files have changed.

    ``current()`` gives the table as a persisted DataFrame.  It first lists the
    files at ``path`` and compares names, sizes and times with those it read.
    Should an executor be lost, Spark reads its part of the table again.
    """

    def __init__(self, spark: SparkSession, path: str, load: Callable[[], DataFrame] | None = None):
        self.spark, self.path = spark, path
        self.load = load or (lambda: spark.read.parquet(path))
        self.loads = 0
        self._files: list[tuple] | None = None
        self._table: DataFrame | None = None

    def _list(self) -> list[tuple]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        files = []
        while found.hasNext():
            status = found.next()
            files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        return sorted(files)

    def current(self) -> DataFrame:
        files = self._list()
        if self._table is None or files != self._files:
            self.release()
            self._table, self._files = self.load().persist(), files
            self.loads += 1
        return self._table

    def release(self) -> None:
        """Free the memory that the table takes."""
        if self._table is not None:
            self._table.unpersist()
            self._table = None
