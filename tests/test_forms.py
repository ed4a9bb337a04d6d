from __future__ import annotations

import datetime as dt
import json
from urllib.parse import unquote_plus

from pyspark.sql import functions as F

from rivulet.functions.forms import form_value
from rivulet.operators import forms as FM
from rivulet.plans import forms as plans
from tests.helpers import multiset, rows_of, spark_rows

KEYS = ("NM", "CDI", "AMT", "DAN", "DSN", "CAN", "CSN")


def decode_body(body):
    first = {}
    for pair in body.split("&"):
        k, _, v = pair.partition("=")
        if k not in first:
            first[k] = unquote_plus(v, errors="replace")
    return [first.get(k) for k in KEYS]


def test_form_examples(spark):
    # Form bodies made up for the test, with a malformed escape and bad UTF-8.
    df = spark.createDataFrame(
        [("NM=A+B%26C",), ("NM=x&NM=y",), ("NM=%ZZ%41",), ("NM",), ("XNM=1&NM=",), ("",), ("NM=%E2%82%AC%FF",)],
        "body string",
    )
    got = [r.v for r in df.select(form_value(F.col("body"), "NM").alias("v")).collect()]
    assert got == ["A B&C", "x", "%ZZA", "", "", None, "€�"]


def test_decode_matches_plain_python(spark, sf):
    expected = [(r["post_id"], *decode_body(r["body"])) for r in rows_of(sf, "form_posts")]
    assert spark_rows(plans.form_decode(spark, sf)) == multiset(expected)


def test_publish_stamps_and_encodes(spark, sf):
    clock = F.lit(dt.datetime(2026, 3, 5, 7, 8, 9, 123, tzinfo=dt.timezone.utc))
    got = FM.publish_forms(spark.read.parquet(f"{sf}/form_posts.parquet"), clock=clock).collect()
    posts = rows_of(sf, "form_posts")
    assert len(got) == len(posts)
    for r in got:
        assert r.DT == "2026-03-05 07:08:09.000123" and r.topic == "payments"
        msg = json.loads(bytes(r.value).decode("utf-8"))
        assert list(msg) == [*KEYS, "DT"] or set(msg) == {*KEYS, "DT"}
        assert [msg[k] for k in KEYS] == [r[k] for k in KEYS]


def test_double_submissions(spark, sf):
    posts = {r["post_id"]: r for r in rows_of(sf, "form_posts")}
    ordered = sorted(posts.values(), key=lambda r: (r["received_at"], r["post_id"]))
    last_by_body, expected = {}, []
    for r in ordered:
        body = r["body"]
        if body == "":
            continue
        prev = last_by_body.get(body)
        if prev is not None:
            gap = (r["received_at"] - prev["received_at"]) // dt.timedelta(microseconds=1)
            if gap <= 60_000_000:
                expected.append((r["post_id"], prev["post_id"], gap // 1000))
        last_by_body[body] = r
    assert spark_rows(plans.form_double_submissions(spark, sf)) == multiset(expected)


def test_double_submissions_across_buckets(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 59, 500000, tzinfo=dt.timezone.utc)
    rows = [(1, t0, "b"), (2, t0 + dt.timedelta(seconds=1), "b"), (3, t0 + dt.timedelta(seconds=61), "b"),
            (5, t0 + dt.timedelta(seconds=122), "b"), (4, t0 + dt.timedelta(seconds=122), "b"), (6, t0, "")]
    df = spark.createDataFrame(rows, "post_id bigint, received_at timestamp, body string")
    got = sorted(tuple(r) for r in FM.double_submissions(df).collect())
    assert got == [(2, 1, 1000), (3, 2, 60000), (5, 4, 0)]


def test_form_routing_follows_payment_rules(spark, sf):
    from tests.helpers import ledger, valid_code

    got = {r.post_id: r for r in plans.form_routing(spark, sf).collect()}
    expected = {}
    for r in rows_of(sf, "form_posts"):
        f = decode_body(r["body"])
        if all(x is not None for x in f) and valid_code(f[4]) and valid_code(f[6]):
            expected[r["post_id"]] = ledger(f[4], f[6], f[1])
    assert {k: v.Ledger for k, v in got.items()} == expected
