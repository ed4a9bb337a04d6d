"""Comparing what two topics say about the same names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_users(users: DataFrame, first: str, second: str, first_name: str = "json", second_name: str = "avro") -> DataFrame:
    """One row per name in either topic, with the latest record of each.

    ``users`` are rows of ``unified_users``; those that are not ok or have no
    name are left out.  Columns: ``name``, ``status`` (``only_`` and the topic's
    short name, ``same`` or ``differs``), and number and colour per topic.  The
    latest record has the largest timestamp, then partition, then offset.  All
    is one aggregation, so a name with many records costs one row per task.
    """
    record = F.struct("timestamp", "partition", "offset", F.col("favorite_number").alias("number"), F.col("favorite_color").alias("color"))
    latest = users.where(F.col("ok") & F.col("name").isNotNull() & F.col("topic").isin(first, second)).groupBy("name").agg(
        F.max(F.when(F.col("topic") == first, record)).alias("a"), F.max(F.when(F.col("topic") == second, record)).alias("b"))
    same = F.col("a.number").eqNullSafe(F.col("b.number")) & F.col("a.color").eqNullSafe(F.col("b.color"))
    status = (F.when(F.col("b").isNull(), f"only_{first_name}").when(F.col("a").isNull(), f"only_{second_name}")
              .when(same, "same").otherwise("differs"))
    return latest.select("name", status.alias("status"), *[
        F.col(f"{side}.{field}").alias(f"{name}_{field}") for side, name in (("a", first_name), ("b", second_name)) for field in ("number", "color")])
