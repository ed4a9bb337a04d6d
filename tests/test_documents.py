from __future__ import annotations

import json

from rivulet.plans import documents as plans
from tests.helpers import PAYMENT_KEYS, json_text, multiset, rows_of, spark_rows


def one_value(content):
    text = content.lstrip("﻿").strip(" \t\r\n")
    if text == "":
        return "empty", None
    try:
        return None, json.loads(text)
    except ValueError:
        return "not_json", None


def test_publish_and_rejects_partition_the_drops(spark, sf):
    drops = rows_of(sf, "json_drops")
    published = {r.file_path: json.loads(r.value) for r in plans.document_publish(spark, sf).collect()}
    rejected = {r.file_path: r.reason for r in plans.json_document_rejects(spark, sf).collect()}
    assert set(published).isdisjoint(rejected)
    assert set(published) | set(rejected) == {r["file_path"] for r in drops}
    for r in drops:
        reason, value = one_value(r["content"])
        if reason:
            assert rejected[r["file_path"]] == reason
        else:
            assert published[r["file_path"]] == value
    assert all("\n" not in v for v in (r.value for r in plans.document_publish(spark, sf).collect()))


def test_payment_intake(spark, sf):
    expected = []
    for r in rows_of(sf, "json_drops"):
        name = r["file_path"].rsplit("/", 1)[-1]
        if name.startswith("payment_") and name.endswith(".json"):
            _, v = one_value(r["content"])
            obj = v if isinstance(v, dict) else {}
            expected.append((r["file_path"], *[json_text(obj.get(k)) for k in PAYMENT_KEYS]))
    assert spark_rows(plans.payment_document_intake(spark, sf)) == multiset(expected)
    folder = expected[0][0].rsplit("/", 1)[0]
    in_folder = plans.payment_document_intake(spark, sf, folder=folder).collect()
    assert {r.file_path for r in in_folder} == {e[0] for e in expected if e[0].rsplit("/", 1)[0] == folder}
    assert plans.payment_document_intake(spark, sf, folder="/no/such/folder").count() == 0
    assert plans.payment_document_intake(spark, sf, glob="example_3.json").count() == 0


def test_document_payment_routing(spark, sf):
    from tests.helpers import decode_payment, ledger, reject_reason

    expected = []
    for r in rows_of(sf, "json_drops"):
        name = r["file_path"].rsplit("/", 1)[-1]
        if not (name.startswith("payment_") and name.endswith(".json")):
            continue
        reason, value = one_value(r["content"])
        if reason:
            continue
        ok, f = decode_payment(r["content"].lstrip("\ufeff").encode())
        if reject_reason(ok, f) is None:
            expected.append((r["file_path"], *f, ledger(f[4], f[6], f[1])))
    assert spark_rows(plans.document_payment_routing(spark, sf)) == multiset(expected)
