"""Payment messages: decoding, validation, ledger routing and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.payments import (
    BUSINESS_NAMES,
    PAYMENT_COLUMNS,
    PAYMENT_KEYS,
    PLAIN_AMOUNT_PATTERN,
    assign_ledger,
    mended_sort_code,
    parity_ledger,
    plain_amount,
    valid_sort_code,
)
from rivulet.functions.text import utf8_text
from rivulet.functions.time import hour_start
from rivulet.operators.json_fields import decode_json
from rivulet.operators.records import rename_columns

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_SORT_CODE = "bad_sort_code"


def decode_payments(envelope: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Every message decoded into the eight business columns, nothing dropped.

    Columns: ``keep``, ``raw_value`` (the payload as UTF-8 text), the eight
    renamed fields in wire order and ``is_object``, false when the payload is
    null, empty or not a JSON object (then all eight are null).  Empty strings
    stay ''.  The JSON is parsed once per row.
    """
    return rename_columns(decode_json(envelope, utf8_text("value"), PAYMENT_KEYS, keep, "raw_value"), BUSINESS_NAMES)


def reject_reason(decoded: DataFrame) -> Column:
    """First reason a decoded payment cannot be routed, or null."""
    complete = F.lit(True)
    for c in PAYMENT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    codes_ok = valid_sort_code(F.col("DebitSortCode")) & valid_sort_code(F.col("CreditSortCode"))
    return (
        F.when(~F.col("is_object"), F.lit(MALFORMED))
        .when(~complete, F.lit(MISSING_FIELD))
        .when(~codes_ok, F.lit(BAD_SORT_CODE))
    )


def ledger_of(strict: bool = False) -> Column:
    """Ledger column over decoded payment columns."""
    return assign_ledger(F.col("DebitSortCode"), F.col("CreditSortCode"), F.col("Indicator"), strict=strict)


def classify_payments(envelope: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Decoded payments with ``reject_reason`` (null when routable) and
    ``Ledger`` (null when not).  One pass feeds both the routed and the
    rejected output."""
    decoded = decode_payments(envelope, keep)
    classified = decoded.select("*", reject_reason(decoded).alias("reject_reason"))
    return classified.select("*", F.when(F.col("reject_reason").isNull(), _parity()).alias("Ledger"))


def _parity() -> Column:
    return parity_ledger(F.col("DebitSortCode"), F.col("CreditSortCode"), F.col("Indicator"))


def routed(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Routable payments: ``keep`` columns, the eight business columns and Ledger."""
    return classified.where(F.col("reject_reason").isNull()).select(*keep, *PAYMENT_COLUMNS, "Ledger")


def rejects(classified: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Quarantined payments with the raw payload text and the first reason."""
    return classified.where(F.col("reject_reason").isNotNull()).select(*keep, "raw_value", "reject_reason")


def route_payments(envelope: DataFrame, keep: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Decode, drop incomplete or invalid payments and assign a ledger.

    With ``strict=True`` a complete payment with a bad sort code fails the
    job instead of being dropped, as a UDF raising on it would.
    """
    decoded = decode_payments(envelope, keep)
    if not strict:
        ok = decoded.where(reject_reason(decoded).isNull())
        return ok.select(*keep, *PAYMENT_COLUMNS, _parity().alias("Ledger"))
    complete = F.lit(True)
    for c in PAYMENT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    kept = decoded.where(F.col("is_object") & complete)
    return kept.select(*keep, *PAYMENT_COLUMNS, ledger_of(strict=True).alias("Ledger"))


def repair_payments(classified: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Payments rejected for a sort code, with hyphenated codes mended and
    the routing rules applied again: ``keep``, ``raw_value``, the eight
    business columns, ``reject_reason`` (null when now routable) and
    ``Ledger``."""
    bad = classified.where(F.col("reject_reason") == BAD_SORT_CODE)
    mended = bad.withColumns({c: mended_sort_code(F.col(c)) for c in ("DebitSortCode", "CreditSortCode")})
    return mended.select(
        *keep, "raw_value", *PAYMENT_COLUMNS, reject_reason(mended).alias("reject_reason"), ledger_of().alias("Ledger"))


def routed_before_first_bad_code(classified: DataFrame) -> DataFrame:
    """Routed payments that precede, in their partition's log order, the
    first complete payment with a bad sort code.

    This is what a consumer that stops at the first bad sort code has
    delivered per partition.  Needs ``topic``, ``partition`` and ``offset``.
    """
    first_bad = (
        classified.where(F.col("reject_reason") == BAD_SORT_CODE)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_stop"))
    )
    ok = classified.where(F.col("reject_reason").isNull())
    # One row per topic partition, so the stop table is as small as the
    # topic's partition count.
    joined = ok.join(F.broadcast(first_bad), ["topic", "partition"], "left")
    kept = joined.where(F.col("_stop").isNull() | (F.col("offset") < F.col("_stop")))
    return kept.select(*PAYMENT_COLUMNS, "Ledger")


def encode_payment_json(decoded: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Decoded payments back to UTF-8 JSON messages under the wire keys,
    writing nulls as JSON null."""
    payload = F.struct(*[F.col(BUSINESS_NAMES[k]).alias(k) for k in PAYMENT_KEYS])
    value = F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary")
    return decoded.where(F.col("is_object")).select(*keep, value.alias("value"))


def ledger_messages(routed_rows: DataFrame) -> DataFrame:
    """One keyless JSON message per routed payment, addressed to the topic
    named after its ledger."""
    payload = F.struct(*PAYMENT_COLUMNS, "Ledger")
    return routed_rows.select(
        F.col("Ledger").alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


def ledger_hourly_counts(classified: DataFrame) -> DataFrame:
    """Routed payments per ledger per UTC hour of message time."""
    return (
        classified.where(F.col("reject_reason").isNull())
        .groupBy(hour_start(F.col("timestamp")).alias("hour_start"), "Ledger")
        .agg(F.count(F.lit(1)).alias("payments"))
    )


def reject_hourly_counts(classified: DataFrame) -> DataFrame:
    """Rejected payments per reason per UTC hour of message time."""
    return (
        classified.where(F.col("reject_reason").isNotNull())
        .groupBy(hour_start(F.col("timestamp")).alias("hour_start"), "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )


def top_debit_accounts(routed_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` debit accounts with the most routed payments.

    Ties go to the smaller account in code-point order.  Each task keeps
    its own top ``k`` before the merge, so only ``k`` rows per task move.
    """
    order = [F.desc("payments"), F.asc("DebitAccountNumber")]
    counts = routed_rows.groupBy("DebitAccountNumber").agg(F.count(F.lit(1)).alias("payments"))
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "DebitAccountNumber", "payments")


def account_ledger_mix(routed_rows: DataFrame) -> DataFrame:
    """Per debit account, routed payments per ledger."""
    return routed_rows.groupBy("DebitAccountNumber").agg(
        F.count(F.when(F.col("Ledger") == "Unisys", 1)).alias("unisys"),
        F.count(F.when(F.col("Ledger") == "Sap", 1)).alias("sap"),
        F.count(F.lit(1)).alias("payments"),
    )


def ledger_amount_totals(routed_rows: DataFrame) -> DataFrame:
    """Per ledger: payments, those with a plain decimal amount, and the exact
    sum of those amounts as decimal(38,2)."""
    amount = plain_amount(F.col("Amount"))
    return routed_rows.groupBy("Ledger").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(amount).alias("valid_amounts"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("total_amount"),
    )


def approx_distinct_accounts(routed_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct debit accounts per ledger."""
    return routed_rows.groupBy("Ledger").agg(
        F.approx_count_distinct("DebitAccountNumber", rsd).alias("accounts")
    )


def approx_amount_quantiles(routed_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of plain decimal amounts per ledger.

    Each value is one of the ledger's amounts with rank error at most
    1/``accuracy`` of the count.
    """
    amount = F.when(F.col("Amount").rlike(PLAIN_AMOUNT_PATTERN), F.col("Amount").cast("double"))
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (
        routed_rows.where(amount.isNotNull())
        .groupBy("Ledger")
        .agg(q.alias("_q"))
        .select("Ledger", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def partition_skew_report(routed_rows: DataFrame) -> DataFrame:
    """Per partition: payments, distinct debit accounts, the busiest account
    (ties to the smaller) and its share."""
    per_account = routed_rows.groupBy("partition", "DebitAccountNumber").agg(F.count(F.lit(1)).alias("n"))
    per_partition = per_account.groupBy("partition").agg(
        F.sum("n").alias("payments"),
        F.count(F.lit(1)).alias("accounts"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("DebitAccountNumber").alias("acct"))).alias("_top"),
    )
    return per_partition.select(
        "partition",
        "payments",
        "accounts",
        F.col("_top.acct").alias("top_account"),
        (-F.col("_top.neg") / F.col("payments")).alias("top_share"),
    )
