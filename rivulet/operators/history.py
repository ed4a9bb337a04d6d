"""Versions of a record over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.time import hour_start


def change_history(users: DataFrame) -> DataFrame:
    """Each version of a user's favourites: name, version (from 1), the
    favourites, ``valid_from`` and ``valid_to`` (null for the last version).

    A name's records are ordered by timestamp, partition, offset and topic;
    successive equal favourites are one version.  Copies at one position
    count once.  Records without a name or timestamp have no place in a
    history and are left out.

    Changes are found within the hours of a name, whose rows share a task.
    What goes on from hour to hour is worked out from one row per name and
    hour, so a name with very many records is spread over many tasks.
    """
    favourites = F.struct("favorite_number", "favorite_color")
    order = ["timestamp", "partition", "offset", "topic"]
    hour = ["name", "_hour"]
    rows = (
        users.where(F.col("name").isNotNull() & F.col("timestamp").isNotNull())
        .select("name", hour_start(F.col("timestamp")).alias("_hour"), *order, favourites.alias("_now"))
        .repartition(*hour)
        .dropDuplicates([*hour, "topic", "partition", "offset"])
    )
    in_hour = Window.partitionBy(*hour).orderBy(*order)
    runs = (
        rows.withColumn("_before", F.lag("_now").over(in_hour))
        .where(F.col("_before").isNull() | ~F.col("_now").eqNullSafe(F.col("_before")))
        .withColumn("_run", F.row_number().over(in_hour))
    )

    start = F.min(F.when(F.col("_run") == 1, F.col("timestamp")))
    hours = runs.groupBy(*hour).agg(
        F.max("_run").alias("_runs"), F.min_by("_now", "_run").alias("_first"), F.max_by("_now", "_run").alias("_last"),
        start.alias("_start"), F.min(F.when(F.col("_run") == 2, F.col("timestamp"))).alias("_second"))
    earlier = Window.partitionBy("name").orderBy("_hour")
    hours = hours.withColumn("_before", F.lag("_last").over(earlier))
    # The first run of an hour may only carry on the version before it.
    goes_on = F.col("_before").isNotNull() & F.col("_first").eqNullSafe(F.col("_before"))
    hours = hours.withColumn("_skip", goes_on.cast("int"))
    later = Window.partitionBy("name").orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        *hour, "_skip",
        F.coalesce(F.sum(F.col("_runs") - F.col("_skip")).over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_done"),
        F.min(F.when(F.col("_skip") == 0, F.col("_start")).otherwise(F.col("_second"))).over(later).alias("_next"))

    versions = runs.withColumn("_ends", F.lead("timestamp").over(in_hour)).join(hours, hour)
    return versions.where(F.col("_run") > F.col("_skip")).select(
        "name", (F.col("_done") + F.col("_run") - F.col("_skip")).cast("long").alias("version"),
        "_now.favorite_number", "_now.favorite_color", F.col("timestamp").alias("valid_from"),
        F.coalesce("_ends", "_next").alias("valid_to"))
