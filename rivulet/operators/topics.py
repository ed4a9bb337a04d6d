"""Reports and landings over topic logs (message envelopes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.time import MICROS_PER_SECOND, hour_start
from rivulet.sources.topics import POSITION

# Offsets per block of the blocked running maximum, as a power of two; a
# window partition never holds more than 2**20 positions however large a
# topic partition grows.
OFFSET_BLOCK_BITS = 20


def distinct_messages(envelope: DataFrame, *cols: str) -> DataFrame:
    """One row per (topic, partition, offset), keeping only ``cols``.

    Copies at one position are the same message, so any one is kept.  Pass
    the columns you need so the shuffle carries nothing else.
    """
    wanted = {*POSITION, *cols}
    df = envelope.select(*[c for c in envelope.columns if c in wanted]) if cols else envelope
    return df.dropDuplicates(POSITION)


def delivery_report(envelope: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets delivered and their range.

    Offsets are marked in bitmaps, so each task passes on a few kilobytes per
    32,768 offsets in place of the offsets.
    """
    marks = envelope.select("topic", "partition", "offset").groupBy(
        "topic", "partition", F.bitmap_bucket_number("offset").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("_bits"),
        F.min("offset").alias("_first"), F.max("offset").alias("_last"))
    return marks.groupBy("topic", "partition").agg(
        F.sum(F.bitmap_count("_bits")).alias("messages"), F.min("_first").alias("min_offset"), F.max("_last").alias("max_offset"))


def hourly_throughput(envelope: DataFrame) -> DataFrame:
    """Messages, payload bytes and empty payloads per topic per UTC hour."""
    msgs = envelope.select(
        *POSITION,
        hour_start(F.col("timestamp")).alias("hour_start"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"),
    ).dropDuplicates(POSITION)
    return msgs.groupBy("topic", "hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_bytes").cast("long").alias("bytes"),
        F.count(F.when(F.col("_bytes") == 0, 1)).alias("empty_values"),
    )


def start_offsets(envelope: DataFrame, start_time) -> DataFrame:
    """Per topic partition, the first offset appended after ``start_time``:
    one more than the largest offset stamped at or before it, or the
    smallest offset when there is none."""
    before = F.col("timestamp") <= F.lit(start_time).cast("timestamp")
    return envelope.groupBy("topic", "partition").agg(
        F.coalesce(F.max(F.when(before, F.col("offset"))) + 1, F.min("offset")).alias("start_offset")
    )


def messages_from(envelope: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or above their partition's start offset (partitions
    missing from ``starts`` are read from the beginning)."""
    # ``starts`` has one row per topic partition, bounded by the topics'
    # partition counts, so it is shipped to every task instead of shuffling
    # the log.
    joined = envelope.join(F.broadcast(starts), ["topic", "partition"], "left")
    kept = joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
    return kept.select(*envelope.columns)


def new_messages(envelope: DataFrame, start_time) -> DataFrame:
    """Messages appended after the latest offsets at ``start_time``; position,
    not time, decides, so late messages above the start stay."""
    return messages_from(envelope, start_offsets(envelope, start_time))


def duplicate_payloads(envelope: DataFrame) -> DataFrame:
    """Non-empty payloads delivered at two or more positions.

    Columns: value, copies (distinct positions), first_offset, last_offset and
    partitions.  Payloads are counted by their SHA-256 digest; the payload
    itself is fetched from one position of each repeated one.  The counts
    combine map-side, so a payload repeated millions of times costs one row
    per task before the final merge.
    """
    filled = envelope.where(F.octet_length("value") > 0)
    digests = filled.select(*POSITION, F.unhex(F.sha2("value", 256)).alias("_digest")).dropDuplicates(POSITION)
    repeated = digests.groupBy("_digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("partition").alias("partitions"),
        F.min(F.struct(*POSITION)).alias("_at"),
    ).where(F.col("copies") >= 2)
    wanted = repeated.select("_at.*", "copies", "first_offset", "last_offset", "partitions")
    found = filled.select(*POSITION, "value").join(wanted, POSITION).dropDuplicates(POSITION)
    return found.select("value", "copies", "first_offset", "last_offset", "partitions")


def late_messages(envelope: DataFrame, threshold_seconds: int = 3600, block_bits: int = OFFSET_BLOCK_BITS) -> DataFrame:
    """Messages whose timestamp lags the latest earlier message in their
    partition by more than ``threshold_seconds``.

    The running maximum is computed in two levels so no task holds a whole
    partition: offsets are cut into blocks of ``2**block_bits``; the maximum of all
    earlier blocks comes from a small per-block table, the rest from a window
    inside the block.  Copies at one position carry equal timestamps, so they
    cannot change a lag that exceeds the threshold and are only removed from
    the (small) result.
    """
    msgs = envelope.select(*POSITION, "timestamp", F.shiftright(F.col("offset"), block_bits).alias("_block"))
    per_block = msgs.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier_blocks = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = per_block.select(
        "topic", "partition", "_block", F.max("_block_max").over(earlier_blocks).alias("_prior_max")
    )
    in_block = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = msgs.join(prior, ["topic", "partition", "_block"]).select(
        *POSITION,
        "timestamp",
        F.greatest(F.col("_prior_max"), F.max("timestamp").over(in_block)).alias("_prev_max"),
    )
    lag_micros = F.unix_micros("_prev_max") - F.unix_micros("timestamp")
    late = scanned.where(lag_micros > F.lit(threshold_seconds * MICROS_PER_SECOND)).select(
        *POSITION,
        "timestamp",
        F.floor(lag_micros / F.lit(MICROS_PER_SECOND)).cast("long").alias("lag_seconds"),
    )
    return late.dropDuplicates(POSITION)
