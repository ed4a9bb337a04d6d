"""Payment jobs over the payments topic log."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.payments import PAYMENT_COLUMNS
from rivulet.functions.pseudonyms import pseudonym
from rivulet.operators import payments as P
from rivulet.operators import trails
from rivulet.operators.balances import daily_balances, without_resends
from rivulet.plans.common import PAYMENT_FEED, land_routed, publish, topic_log
from rivulet.session import new_run_dir
from rivulet.sinks.writers import merge_new_keys, read_output

# The account through which most payments are cleared.
CLEARING_ACCOUNT = "9990000001"


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return topic_log(spark, base, PAYMENT_FEED)


def payment_routing(spark: SparkSession, base: str) -> DataFrame:
    """Decode JSON payments, drop incomplete or invalid ones, assign a ledger."""
    return P.route_payments(_feed(spark, base))


def payment_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every payment decoded into eight renamed columns plus is_object."""
    return P.decode_payments(_feed(spark, base)).drop("raw_value")


def payment_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Payments that cannot be routed, with the first reason."""
    return P.rejects(P.classify_payments(_feed(spark, base)))


def ledger_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Ledger of every decoded payment, null when a sort code is invalid."""
    return P.decode_payments(_feed(spark, base)).select("partition", "offset", P.ledger_of().alias("Ledger"))


def payment_routing_strict(spark: SparkSession, base: str) -> DataFrame:
    """Payments routed per partition up to the first bad sort code, which is
    where a consumer that stops on it halts."""
    return P.routed_before_first_bad_code(P.classify_payments(_feed(spark, base), keep=("topic", "partition", "offset")))


def payment_json_encode(spark: SparkSession, base: str) -> DataFrame:
    """Decoded payments re-encoded as JSON messages with nulls kept."""
    return P.encode_payment_json(P.decode_payments(_feed(spark, base)))


def ledger_topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Routed payments published as JSON messages to their ledger's topic."""
    return publish(P.ledger_messages(P.route_payments(_feed(spark, base))), "ledger_topic_publish")


def ledger_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Routed payments per ledger per UTC hour of message time."""
    return P.ledger_hourly_counts(P.classify_payments(_feed(spark, base), keep=("timestamp",)))


def reject_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rejected payments per reason per UTC hour of message time."""
    return P.reject_hourly_counts(P.classify_payments(_feed(spark, base), keep=("timestamp",)))


def top_debit_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The ten debit accounts with the most routed payments."""
    return P.top_debit_accounts(payment_routing(spark, base), 10)


def account_ledger_mix(spark: SparkSession, base: str) -> DataFrame:
    """Routed payments per debit account and ledger."""
    return P.account_ledger_mix(payment_routing(spark, base))


def ledger_amount_totals(spark: SparkSession, base: str) -> DataFrame:
    """Exact totals of plain decimal amounts per ledger."""
    return P.ledger_amount_totals(payment_routing(spark, base))


def approx_distinct_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct debit accounts per ledger."""
    return P.approx_distinct_accounts(payment_routing(spark, base))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate amount quantiles per ledger."""
    return P.approx_amount_quantiles(payment_routing(spark, base))


def routed_once(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct message position routed once, with its position.

    Copies at one position are equal, so routing before removing them gives
    the same rows while the shuffle carries only routed payments.
    """
    routed_rows = P.route_payments(_feed(spark, base), keep=("topic", "partition", "offset"))
    return routed_rows.dropDuplicates(["topic", "partition", "offset"]).drop("topic")


def payment_routing_exactly_once(spark: SparkSession, base: str) -> DataFrame:
    """Routed payments merged by partition and offset into a routed table (a
    fresh one under the checkpoint root), read back.  A rerun over the same
    input adds no row."""
    rows = P.route_payments(_feed(spark, base), keep=("partition", "offset"))
    table = f"{new_run_dir(spark, 'payment_routing_exactly_once')}/routed"
    merge_new_keys(spark, rows, table, ["partition", "offset"], "offset")
    return read_output(spark, table, rows.schema)


def money_trail(spark: SparkSession, base: str, account: str = CLEARING_ACCOUNT) -> DataFrame:
    """Accounts that money from one account may have reached, how soon, and
    over how many payments."""
    return trails.money_trail(P.route_payments(_feed(spark, base), keep=("timestamp",)), account)


def payment_pseudonym_export(spark: SparkSession, base: str, secret: str | None = None) -> DataFrame:
    """Routed payments written for others to analyse, with pseudonyms in place
    of names and account numbers.

    The secret is the argument or the session's ``spark.rivulet.secret``.
    Without either, a new one is made up and forgotten, so that the export can
    be used by itself but not be matched with another.
    """
    secret = secret or spark.conf.get("spark.rivulet.secret", None) or secrets.token_hex(32)
    rows = P.route_payments(_feed(spark, base), keep=("partition", "offset", "timestamp")).dropDuplicates(["partition", "offset"])
    hidden = {"name_token": "Name", "debit_token": "DebitAccountNumber", "credit_token": "CreditAccountNumber"}
    export = rows.select("partition", "offset", "timestamp", "Amount", "Ledger", *[
        pseudonym(F.col(c), secret).alias(token) for token, c in hidden.items()])
    folder = f"{new_run_dir(spark, 'payment_pseudonym_export')}/payments"
    export.write.parquet(folder)
    return read_output(spark, folder, export.schema)


def account_daily_balance(spark: SparkSession, base: str) -> DataFrame:
    """Money in, money out and running balance per account and day; a payment
    that its producer resent is booked once."""
    sent = P.route_payments(_feed(spark, base), keep=("topic", "partition", "key", "value", "timestamp"))
    return daily_balances(without_resends(sent))


def payment_reject_repair(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined payments whose hyphenated sort codes could be mended.

    Repaired payments land under the route ``repaired`` and those that still
    fail under ``quarantine``, in one pass; the repaired ones are returned.
    """
    tried = P.repair_payments(P.classify_payments(_feed(spark, base)))
    route = F.when(F.col("reject_reason").isNull(), "repaired").otherwise("quarantine")
    landed = land_routed(tried.withColumn("route", route), "payment_reject_repair")
    return landed.where(F.col("route") == "repaired").select("partition", "offset", *PAYMENT_COLUMNS, "Ledger")


def partition_skew_report(spark: SparkSession, base: str) -> DataFrame:
    """Per partition volume, distinct accounts and the busiest account's share."""
    return P.partition_skew_report(routed_once(spark, base))
