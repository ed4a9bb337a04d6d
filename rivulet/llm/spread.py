"""Joins that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_PARTS = 1000


def join_spread(rows: DataFrame, keyed: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to ``keyed``, which has one row per ``key`` and
    in ``size`` the number of ``rows`` that have it, of ``total`` in all.

    Keys with a thousandth of all rows or more, of which there are a thousand
    at most, are broadcast, so their rows stay where they are.
    """
    heavy = F.col(size) * HEAVY_PARTS >= total
    few = keyed.where(heavy).drop(size)
    others = rows.join(F.broadcast(few.select(key)), key, "left_anti").join(keyed.where(~heavy).drop(size), key)
    return rows.join(F.broadcast(few), key).unionByName(others)
