"""Account balances from routed payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.time import utc_day

# Amounts that move money: plain decimals of up to 18 digits and two places.
BOOKED_AMOUNT = r"^[0-9]{1,18}(\.[0-9]{1,2})?\z"
MONEY = "decimal(38,2)"


def without_resends(messages: DataFrame) -> DataFrame:
    """One row per message that a producer sent, however often it was resent
    or landed: rows of a partition with equal key, payload and timestamp are
    one message.  Payloads are compared by their SHA-256 digest, so the
    shuffle carries 32 bytes of each."""
    digest = F.unhex(F.sha2("value", 256))
    return messages.withColumn("value", digest).dropDuplicates(["topic", "partition", "key", "value", "timestamp"])


def daily_balances(payments: DataFrame) -> DataFrame:
    """Money out (``debited``), money in (``credited``) and running balance
    per account and UTC day with a payment.

    ``payments`` holds DebitAccountNumber, CreditAccountNumber, Amount and
    timestamp; rows without a plain amount are not booked.  The running sum
    works on one row per account and day, so a busy account is no larger
    there than a quiet one.
    """
    none, amount = F.lit(0).cast("decimal(20,2)"), F.col("Amount").try_cast("decimal(20,2)")
    sides = F.array(
        F.struct(F.col("DebitAccountNumber").alias("account"), amount.alias("debited"), none.alias("credited")),
        F.struct(F.col("CreditAccountNumber").alias("account"), none.alias("debited"), amount.alias("credited")),
    )
    booked = payments.where(F.col("Amount").rlike(BOOKED_AMOUNT))
    entries = booked.select(utc_day(F.col("timestamp")).alias("day"), F.inline(sides))
    days = entries.groupBy("account", "day").agg(
        F.sum("debited").cast(MONEY).alias("debited"), F.sum("credited").cast(MONEY).alias("credited"))
    so_far = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    balance = (F.sum("credited").over(so_far) - F.sum("debited").over(so_far)).cast(MONEY)
    return days.select("account", "day", "debited", "credited", balance.alias("balance"))
