from __future__ import annotations

import csv
import datetime as dt

from rivulet.operators import accounts as A
from rivulet.plans import accounts as plans
from tests.helpers import multiset, rows_of, spark_rows

TYPES = ["string", "double", "double", "int", "double", "string", "timestamp", "string", "string"]


def parse(value, types=TYPES):
    fields = next(csv.reader([value]))
    out = []
    for i, kind in enumerate(types):
        f = fields[i] if i < len(fields) else None
        if f == "":
            f = None
        if f is not None and kind == "double":
            f = float(f)
        elif f is not None and kind == "int":
            f = int(f)
        elif f is not None and kind == "timestamp":
            t = dt.datetime.strptime(f, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
            f = int(t.timestamp()) * 1_000_000
        out.append(f)
    return out


def test_account_table_types_and_rows(spark, sf):
    got = plans.account_table(spark, sf)
    assert [f.dataType.simpleString() for f in got.schema.fields] == TYPES
    expected = [tuple(parse(r["value"])) for r in rows_of(sf, "account_csv") if r["line_no"] > 1]
    cols = [f"unix_micros({c})" if t == "timestamp" else c for c, t in zip(got.columns, TYPES)]
    assert spark_rows(got.selectExpr(*cols)) == multiset(expected)


def test_customer_filter(spark, sf):
    expected = []
    for r in rows_of(sf, "account_csv"):
        if r["line_no"] == 1:
            continue
        f = parse(r["value"])
        if f[4] is not None and f[1] is not None and f[4] < 8 and f[1] == 37:
            expected.append((f[0], f[1], f[4], f[8]))
    assert spark_rows(plans.customer_filter(spark, sf)) == multiset(expected)


def test_ragged_rows(spark, sf):
    expected = []
    for r in rows_of(sf, "account_csv"):
        if r["line_no"] > 1:
            n = len(next(csv.reader([r["value"]])))
            if n != 9:
                expected.append((r["source_file"], r["line_no"], n))
    assert spark_rows(plans.account_ragged_rows(spark, sf)) == multiset(expected)


def test_inference_on_made_up_lines(spark):
    lines = [
        ("a.csv", 1, "Name,N,X,When,Flag,Mixed"),
        ("a.csv", 2, '"Doe, J",1,1.5,2011-08-29 18:37:54,true,8.0'),
        ("a.csv", 3, "Roe,2,,2011-08-30 00:00:00,false,NA,extra"),
        ("a.csv", 4, "Poe"),
        ("b.csv", 1, "Name,N,X,When,Flag,Mixed"),
        ("b.csv", 2, "Moe,3000000000,2,,TRUE,1"),
    ]
    df = spark.createDataFrame(lines, "source_file string, line_no bigint, value string")
    table = A.read_csv_lines(df)
    assert [f.dataType.simpleString() for f in table.schema.fields] == [
        "string", "bigint", "double", "timestamp", "boolean", "string"]
    rows = table.orderBy("Name").collect()
    assert [r.Name for r in rows] == ["Doe, J", "Moe", "Poe", "Roe"]
    assert rows[2].N is None and rows[3].Mixed == "NA"
