"""Keys that tell rows apart where ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import new_run_dir

ROW = "_row_key"


def with_row_keys(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with a key of its own for every row, ordered by id, rows
    without an id last.  It is written out, so that a task that runs again
    finds the same keys."""
    folder = new_run_dir(docs.sparkSession, "keyed_rows")
    place = F.monotonically_increasing_id().alias("place")
    docs.select("*", F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), place).alias(ROW)).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def without_rows(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """``keyed`` rows but those whose keys are in ``dropped``, and without keys."""
    places = dropped.select(F.col(ROW)["place"].alias("_dropped"))
    return keyed.join(places, F.col(ROW)["place"] == F.col("_dropped"), "left_anti").drop(ROW)
