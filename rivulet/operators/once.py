"""Computing expensive columns exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, keep, **exprs: Column) -> DataFrame:
    """``keep`` columns plus ``exprs``, each evaluated once per row.

    The new values pass through a one-row generator.  Catalyst pushes
    filters through projections by substituting expressions, which would
    repeat a JSON parse or a datum decode inside every predicate; it cannot
    push a filter on a generator's output below the generator.
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))
