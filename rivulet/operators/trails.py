"""Bursts and trails of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import new_run_dir


def payment_bursts(payments: DataFrame, gap_seconds: int = 600, least: int = 3) -> DataFrame:
    """Runs of payments from one account, each less than the gap after the one
    before: account, started_at, ended_at, payments and receivers.

    ``payments`` holds DebitAccountNumber, CreditAccountNumber and timestamp.
    Payments within one slot as wide as the gap always belong together, so runs
    are formed from one row per account and slot, and an account with most of
    the payments has no more slots than others.
    """
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros("timestamp")
    placed = payments.select(
        F.col("DebitAccountNumber").alias("account"), F.col("CreditAccountNumber").alias("receiver"), "timestamp",
        F.floor(micros / F.lit(gap)).alias("slot"))
    slots = placed.groupBy("account", "slot").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("n"))
    in_order = Window.partitionBy("account").orderBy("slot")
    before = F.lag("last").over(in_order)
    opens = F.when(before.isNull() | (F.unix_micros("first") - F.unix_micros(before) >= gap), F.col("first"))
    slots = slots.withColumn("opens", opens).withColumn(
        "started_at", F.max("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    bursts = slots.groupBy("account", "started_at").agg(F.max("last").alias("ended_at"), F.sum("n").alias("payments")).where(
        F.col("payments") >= least)
    seen = placed.select("account", "slot", "receiver").distinct().join(slots.select("account", "slot", "started_at"), ["account", "slot"])
    receivers = seen.distinct().select("account", "started_at", "receiver").distinct().groupBy("account", "started_at").agg(
        F.count("*").alias("receivers"))
    return bursts.join(receivers, ["account", "started_at"])


def money_trail(payments: DataFrame, start: str) -> DataFrame:
    """Accounts that money from account ``start`` may have reached: account,
    reached_at (the earliest time) and payments (the fewest that get there by
    then).

    A trail goes on with payments made strictly later than the one that
    credited the account.  Round ``n`` follows the accounts reached earlier than
    before in the last round by one more payment, so the number of rounds is
    that of payments in the longest such trail.  Each round's result is written,
    and a lost executor costs no earlier round.
    """
    spark = payments.sparkSession
    folder = new_run_dir(spark, "money_trail")
    payments.select(
        F.col("DebitAccountNumber").alias("payer"), F.col("CreditAccountNumber").alias("account"), F.col("timestamp").alias("paid_at"),
    ).where((F.col("account") != start) & (F.col("payer") != F.col("account"))).distinct().write.parquet(f"{folder}/payments")
    paid = spark.read.parquet(f"{folder}/payments")
    found, step = paid.where(F.col("payer") == start), 1
    reached = None
    while True:
        earliest = found.groupBy("account").agg(F.min("paid_at").alias("reached_at")).withColumn("payments", F.lit(step).cast("long"))
        if reached is not None:
            # Fewer payments win where the time is the same.
            first = F.min(F.struct("reached_at", "payments")).alias("first")
            earliest = reached.unionByName(earliest).groupBy("account").agg(first).select("account", "first.*")
        earliest.write.parquet(f"{folder}/reached_{step}")
        reached = spark.read.parquet(f"{folder}/reached_{step}")
        latest = reached.where(F.col("payments") == step)
        if latest.isEmpty():
            return reached
        found = paid.join(latest.select(F.col("account").alias("payer"), "reached_at"), "payer").where("paid_at > reached_at").select(*paid.columns)
        step += 1
