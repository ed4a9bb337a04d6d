"""Sets of keys as bitmaps of fixed size, to tell rows apart before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 1,024 bitmaps of 4,096 bytes: 4 MB at any number of keys.
BITS_PER_MAP = 4096 * 8
MAPS = 1024


def key_bitmaps(keys: DataFrame) -> DataFrame:
    """Bitmaps that mark every value of the long column ``key``."""
    slot = F.pmod("key", F.lit(BITS_PER_MAP * MAPS))
    return keys.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / BITS_PER_MAP).alias("map")).agg(
        F.bitmap_construct_agg(F.col("slot") % BITS_PER_MAP).alias("bits"))


def mark(rows: DataFrame, key: str, bitmaps: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether the bitmaps mark the row's key.  Always true for
    a key of the set, and by chance for some others."""
    slot = F.pmod(F.col(key), F.lit(BITS_PER_MAP * MAPS))
    byte = F.conv(F.hex(F.expr("substring(bits, int(bit div 8) + 1, 1)")), 16, 10).cast("int")
    joined = rows.withColumns({"map": F.floor(slot / BITS_PER_MAP), "bit": slot % BITS_PER_MAP}).join(
        F.broadcast(bitmaps), "map", "left")
    marked = F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False))
    return joined.withColumn(name, marked).drop("map", "bits", "bit")
