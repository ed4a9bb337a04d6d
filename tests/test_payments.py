from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.functions.payments import assign_ledger
from rivulet.operators import payments as P
from rivulet.plans import payments as plans
from tests.helpers import decode_payment, ledger, multiset, reject_reason, rows_of, spark_rows

BASES = ["sf", "odd"]


def envelope(spark, values):
    rows = [(None, v, "payments", 0, i, None, 0) for i, v in enumerate(values)]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("which", BASES)
def test_decode_matches_plain_python(spark, request, which):
    base = request.getfixturevalue(which)
    expected = []
    for r in rows_of(base, "payment_feed"):
        ok, fields = decode_payment(r["value"])
        expected.append((r["partition"], r["offset"], *fields, ok))
    assert spark_rows(plans.payment_decode(spark, base)) == multiset(expected)


@pytest.mark.parametrize("which", BASES)
def test_routing_and_rejects_partition_the_input(spark, request, which):
    base = request.getfixturevalue(which)
    routed, rejected, ledgers = [], [], []
    rows = rows_of(base, "payment_feed")
    for r in rows:
        ok, f = decode_payment(r["value"])
        reason = reject_reason(ok, f)
        ledgers.append((r["partition"], r["offset"], ledger(f[4], f[6], f[1]) if ok else None))
        if reason is None:
            routed.append((*f, ledger(f[4], f[6], f[1])))
        else:
            raw = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
            rejected.append((r["partition"], r["offset"], raw, reason))
    got_routed = plans.payment_routing(spark, base)
    got_rejects = plans.payment_rejects(spark, base)
    assert spark_rows(got_routed) == multiset(routed)
    assert spark_rows(got_rejects) == multiset(rejected)
    assert len(routed) + len(rejected) == len(rows)
    assert spark_rows(plans.ledger_assignment(spark, base)) == multiset(ledgers)


LEDGER_CASES = [
    ("Credit", "11", "20", "Unisys"),
    ("Credit", "10", "21", "Sap"),
    ("Debit", "10", "21", "Unisys"),
    ("Debit", "11", "20", "Sap"),
    ("credit", "11", "20", "Sap"),
    ("", "10", "21", "Unisys"),
    ("Debit", "-3", "20", "Sap"),
    ("Debit", " +012 ", "21", "Unisys"),
    ("Debit", "99999999999999999998", "21", "Unisys"),
    ("Debit", "1_001", "21", "Sap"),
    ("Credit", "12-34-56", "20", None),
    ("Debit", "", "20", None),
    ("Debit", "１２", "20", None),
    (None, "10", "21", "Unisys"),
]


def test_ledger_rule_cases(spark):
    df = spark.createDataFrame([c[:3] for c in LEDGER_CASES], "ind string, dsn string, csn string")
    got = df.select(assign_ledger(F.col("dsn"), F.col("csn"), F.col("ind")).alias("l")).collect()
    assert [r.l for r in got] == [c[3] for c in LEDGER_CASES]


def test_edge_payloads(spark):
    # Payloads made up for the test, including cut-off JSON and invalid UTF-8.
    good = b'{"NM": "A", "CDI": "Credit", "AMT": 1.50, "DAN": "1", "DSN": 10, "CAN": "2", "CSN": "21", "DT": "d"}'
    values = [
        good,
        b'{"NM": "A", "CDI": "Debit", "AMT": "", "DAN": "1", "DSN": "10", "CAN": "2", "CSN": "21", "DT": ""}',
        b'{"NM": null, "CDI": "Debit", "AMT": "1", "DAN": "1", "DSN": "10", "CAN": "2", "CSN": "21", "DT": "d"}',
        b'{"nm": "low", "CDI": "Debit", "AMT": "1", "DAN": "1", "DSN": "10", "CAN": "2", "CSN": "21", "DT": "d"}',
        b'{"NM": "A", "CDI": "Credit", "AMT": "1", "DAN": "1", "DSN": "N/A", "CAN": "2", "CSN": "20", "DT": "d"}',
        b"[1, 2, 3]",
        b"42",
        b"",
        None,
        b'{"NM": "cut',
        b'{"NM": "\xff\xfe", "CDI": "Debit", "AMT": "1", "DAN": "1", "DSN": "10", "CAN": "2", "CSN": "21", "DT": "d"}',
    ]
    classified = P.classify_payments(envelope(spark, values)).orderBy("offset").collect()
    reasons = [r.reject_reason for r in classified]
    assert reasons == [None, None, "missing_field", "missing_field", "bad_sort_code", "malformed", "malformed",
                       "malformed", "malformed", "malformed", None]
    assert classified[0].Amount == "1.5" and classified[0].DebitSortCode == "10"
    assert classified[0].Ledger == "Sap"
    assert classified[1].Amount == "" and classified[1].Ledger == "Unisys"
    assert classified[10].Name == "��"


def test_strict_routing_fails_on_bad_code(spark):
    # A made-up payment with a malformed sort code.
    values = [b'{"NM": "A", "CDI": "Credit", "AMT": "1", "DAN": "1", "DSN": "12-34-56", "CAN": "2", "CSN": "20", "DT": "d"}']
    with pytest.raises(Exception, match="bad sort code"):
        P.route_payments(envelope(spark, values), strict=True).collect()


def test_strict_routing_keeps_rows_before_first_bad_code(spark):
    row = '{"NM": "A", "CDI": "Debit", "AMT": "1", "DAN": "1", "DSN": "%s", "CAN": "2", "CSN": "20", "DT": "d"}'
    values = [(row % c).encode() for c in ("10", "11", "x", "12")]
    got = P.routed_before_first_bad_code(P.classify_payments(envelope(spark, values), keep=("topic", "partition", "offset")))
    assert sorted(r.DebitSortCode for r in got.collect()) == ["10", "11"]


def test_reports_follow_routed_rows(spark, sf):
    routed = [r for r in plans.payment_routing(spark, sf).collect()]
    by_account = {}
    for r in routed:
        by_account.setdefault(r.DebitAccountNumber, [0, 0])
        by_account[r.DebitAccountNumber][0 if r.Ledger == "Unisys" else 1] += 1
    mix = {r.DebitAccountNumber: (r.unisys, r.sap, r.payments) for r in plans.account_ledger_mix(spark, sf).collect()}
    assert mix == {k: (u, s, u + s) for k, (u, s) in by_account.items()}
    top = plans.top_debit_accounts(spark, sf).collect()
    ranked = sorted(((-(u + s), k) for k, (u, s) in by_account.items()))[:10]
    assert [(r.rank, r.DebitAccountNumber, r.payments) for r in top] == [
        (i + 1, k, -n) for i, (n, k) in enumerate(ranked)
    ]


def test_amount_totals_are_exact(spark, sf):
    import re
    from decimal import Decimal

    routed = plans.payment_routing(spark, sf).collect()
    plain = re.compile(r"^[0-9]+(\.[0-9]{1,2})?$")
    expected = {}
    for r in routed:
        e = expected.setdefault(r.Ledger, [0, 0, Decimal("0")])
        e[0] += 1
        if plain.match(r.Amount) and "\n" not in r.Amount:
            e[1] += 1
            e[2] += Decimal(r.Amount)
    got = {r.Ledger: [r.payments, r.valid_amounts, r.total_amount] for r in plans.ledger_amount_totals(spark, sf).collect()}
    assert got == expected


def test_approximations_within_bounds(spark, sf):
    routed = plans.payment_routing(spark, sf).collect()
    exact = {}
    amounts = {}
    import re

    for r in routed:
        exact.setdefault(r.Ledger, set()).add(r.DebitAccountNumber)
        if re.match(r"^[0-9]+(\.[0-9]{1,2})?$", r.Amount) and "\n" not in r.Amount:
            amounts.setdefault(r.Ledger, []).append(float(r.Amount))
    for r in plans.approx_distinct_accounts(spark, sf).collect():
        assert abs(r.accounts - len(exact[r.Ledger])) <= 0.05 * len(exact[r.Ledger])
    for r in plans.approx_amount_quantiles(spark, sf).collect():
        xs = amounts[r.Ledger]
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            assert sum(x <= v for x in xs) >= (q - 0.01) * n
            assert sum(x >= v for x in xs) >= (1 - q - 0.01) * n


def test_skew_report(spark, sf):
    rows = {}
    for r in plans.payment_routing_exactly_once(spark, sf).collect():
        rows.setdefault(r.partition, {}).setdefault(r.DebitAccountNumber, 0)
        rows[r.partition][r.DebitAccountNumber] += 1
    for r in plans.partition_skew_report(spark, sf).collect():
        counts = rows[r.partition]
        total = sum(counts.values())
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        assert (r.payments, r.accounts, r.top_account) == (total, len(counts), top[0])
        assert r.top_share == pytest.approx(top[1] / total)


def test_json_encode_round_trips(spark, sf):
    encoded = plans.payment_json_encode(spark, sf)
    decoded = P.decode_payments(encoded.select("partition", "offset", "value")).drop("raw_value", "is_object")
    original = plans.payment_decode(spark, sf).where("is_object").drop("is_object")
    assert spark_rows(decoded) == spark_rows(original)


def explain(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_plan_parses_once_and_prunes(spark, sf):
    text = explain(plans.payment_routing(spark, sf))
    assert text.count("parseJson") == 1 and "from_json(" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "ReadSchema: struct<value:binary>" in text


def test_routing_needs_only_the_payload(spark):
    # A made-up message with nothing but its payload.
    df = spark.createDataFrame(
        [(b'{"NM": "A", "CDI": "Debit", "AMT": "1", "DAN": "1", "DSN": "10", "CAN": "2", "CSN": "21", "DT": "d"}',)],
        "value binary",
    )
    assert [r.Ledger for r in P.route_payments(df).collect()] == ["Unisys"]
