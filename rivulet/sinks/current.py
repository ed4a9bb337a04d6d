"""The table of current users: the latest record per name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.operators.users import latest_per_name, merge_latest
from rivulet.sinks.buckets import read_buckets, update_buckets


def merge_current_table(updates: DataFrame, root: str, written: list[str] | None = None) -> DataFrame:
    """Upsert ok unified user rows into the table at ``root`` and return it.

    Merging the same rows again, or the input in several runs in any grouping,
    gives the same table.  ``written`` is as in ``update_buckets``.
    """
    fresh = merge_latest(None, updates)
    update_buckets(fresh, root, ["name"], merge=lambda now, new: latest_per_name(now.unionByName(new)), written=written)
    return read_buckets(updates.sparkSession, root, fresh.schema)
