"""Bursts, trails and XML messages, next to plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rivulet.operators.messages import read_message
from rivulet.operators.trails import money_trail, payment_bursts
from rivulet.plans import inbox, payments, streams
from tests.helpers import rows_of, spark_rows

SCHEMA = "DebitAccountNumber string, CreditAccountNumber string, timestamp timestamp"
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def plain_bursts(rows, gap=dt.timedelta(minutes=10), least=3):
    bursts = []
    for payer, receiver, at in sorted(rows, key=lambda r: (r[0], r[2])):
        if bursts and bursts[-1][0] == payer and at - bursts[-1][2] < gap:
            bursts[-1][2:] = [at, bursts[-1][3] + 1, bursts[-1][4] | {receiver}]
        else:
            bursts.append([payer, at, at, 1, {receiver}])
    return {(p, first, last, n, len(to)) for p, first, last, n, to in bursts if n >= least}


def plain_trail(rows, start):
    """Follow every payment in order of time, then of payments used."""
    best, reached = {start: [(dt.datetime.min.replace(tzinfo=dt.timezone.utc), 0)]}, {}
    for payer, receiver, at in sorted(set(rows), key=lambda r: r[2]):
        steps = [n for t, n in best.get(payer, []) if t < at]
        if steps:
            best.setdefault(receiver, []).append((at, min(steps) + 1))
    for account, ways in best.items():
        if account != start:
            reached[account] = min(ways)
    return {(a, t, n) for a, (t, n) in reached.items()}


def _utc(rows):
    return [tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows]


@pytest.mark.parametrize("seed", range(3))
def test_made_up_payments(spark, seed):
    rng = random.Random(seed)
    rows = [(f"a{rng.randint(0, 12)}", f"a{rng.randint(0, 25)}", START + dt.timedelta(minutes=rng.choice([0, 5, 10, 10, 11]) + 10 * rng.randint(0, 60)))
            for _ in range(150)]
    table = spark.createDataFrame(rows + rows[:5], SCHEMA)
    assert set(_utc(payment_bursts(spark.createDataFrame(rows, SCHEMA)).collect())) == plain_bursts(rows)
    assert set(_utc(money_trail(table, "a0").collect())) == plain_trail(rows, "a0")


def test_no_payments(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert payment_bursts(none).count() == 0 and money_trail(none, "a").count() == 0


def test_landed_payments(spark, sf):
    routed = payments.P.route_payments(spark.read.parquet(f"{sf}/payment_feed.parquet"), keep=("partition", "offset", "key", "value", "timestamp"))
    rows = _utc(routed.select("DebitAccountNumber", "CreditAccountNumber", "timestamp", "partition", "key", "value").collect())
    sent = {(r[3], bytes(r[4]) if r[4] is not None else None, bytes(r[5]), r[2]): r[:3] for r in rows}
    assert set(_utc(streams.account_payment_bursts(spark, sf).collect())) == plain_bursts(list(sent.values()))
    found = _utc(payments.money_trail(spark, sf).collect())
    assert set(found) == plain_trail([r[:3] for r in rows], "9990000001") and len(found) > 1


def test_messages(spark, sf):
    read = lambda text: read_message(text.encode() if isinstance(text, str) else text)
    none = (False, None, None, None)
    assert read('<?xml version="1.0" encoding="ISO-8859-1"?>\n<msg id="1"><amt> 5 &amp; é</amt><ref/></msg>\n') == (True, "1", " 5 & é", "")
    assert read("<msg><x><amt>1</amt></x><Ref>a</Ref></msg>") == (True, None, None, None)
    for text in ("", None, "plain", "<msg>", "<msg/><msg/>", "<other><msg/></other>", "<m:msg xmlns:m='u'/>", b"\x00\xff"):
        assert read(text) == none
    found = inbox.archive_message_intake(spark, sf)
    content = {r["file_path"]: r["content"] for r in rows_of(sf, "inbox_files")}
    archived = inbox.file_triage(spark, sf).where("route = 'archive'").collect()
    assert spark_rows(found) == {(r.file_path, *read_message(content[r.file_path])): 1 for r in archived}
    assert found.where("is_message").count() > 0
