from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from rivulet.operators import players as PL
from rivulet.plans import players as plans
from tests.helpers import multiset, rows_of, spark_rows

INT = re.compile(r"^\s*([+-]?)([0-9]*)(?:\.[0-9]+)?\s*$")
HAS = re.compile(r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*$")
KINDS = ("int", "int", "string", "int", "string", "int", "int")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
DAY30 = 30 * 86400 * 1_000_000


def to_int(tok):
    if tok is None or not HAS.match(tok):
        return None
    sign, digits = INT.match(tok).groups()
    v = int(sign + (digits or "0"))
    return v if -(2**31) <= v < 2**31 else None


def decode(value):
    toks = value.split(",")
    out = []
    for i, kind in enumerate(KINDS):
        tok = toks[i] if i < len(toks) else None
        out.append(tok if kind == "string" else to_int(tok))
    return out


def decoded(base):
    return [
        (r["source_file"], r["line_no"], *decode(r["value"]))
        for r in rows_of(base, "player_lines")
        if r["line_no"] != 1 and r["value"] != ""
    ]


def birthday_micros(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def test_body_lines_and_decode(spark, sf):
    lines = rows_of(sf, "player_lines")
    body = [(r["source_file"], r["line_no"], r["value"]) for r in lines if r["line_no"] != 1 and r["value"] != ""]
    assert spark_rows(plans.player_body_lines(spark, sf)) == multiset(body)
    assert spark_rows(plans.player_line_decode(spark, sf)) == multiset(decoded(sf))


def test_integer_tokens(spark):
    df = spark.createDataFrame([("1,2,N,3,B,181.37,.5",), ("-3.9, 7 ,x,n/a,B,,70",), ("1,2",)], "value string")
    got = [tuple(r)[2:] for r in PL.decode_player_lines(df.selectExpr("'f' AS source_file", "2L AS line_no", "value")).collect()]
    assert got == [(1, 2, "N", 3, "B", 181, 0), (-3, 7, "x", None, "B", None, 70), (1, 2, None, None, None, None, None)]


def test_enrichment_and_unmatched(spark, sf):
    attrs = rows_of(sf, "player_attributes")
    by_key = {}
    for a in attrs:
        if a["player_fifa_api_id"] is not None:
            by_key.setdefault(a["player_fifa_api_id"], []).append(a)
    enriched, unmatched = [], []
    for row in decoded(sf):
        key = row[5]
        if key is None:
            unmatched.append((row[0], row[1], key, "no_key"))
        elif key not in by_key:
            unmatched.append((row[0], row[1], key, "no_match"))
        for a in by_key.get(key, []):
            enriched.append((*row[2:], a["id"], a["player_fifa_api_id"], a["player_api_id"], a["date"],
                             a["overall_rating"], a["potential"], a["preferred_foot"], a["sprint_speed"]))
    got = plans.player_enrichment(spark, sf)
    assert got.columns[7] == "attr_id"
    assert spark_rows(got) == multiset(enriched)
    assert spark_rows(plans.player_unmatched(spark, sf)) == multiset(unmatched)
    windows = {}
    for row in enriched:
        us = birthday_micros(row[4])
        if us is None:
            continue
        start = us - us % DAY30
        h = row[5]
        windows.setdefault(start, None)
        if h is not None:
            windows[start] = h if windows[start] is None else max(windows[start], h)
    got = plans.player_window_max(spark, sf).selectExpr("unix_micros(window_start) AS s", "unix_micros(window_end) AS e", "max_height").collect()
    assert {(r.s, r.e, r.max_height) for r in got} == {(s, s + DAY30, h) for s, h in windows.items()}
    assert [r.s for r in got] == sorted(r.s for r in got)
    text = plans.player_window_max_text(spark, sf).collect()
    as_text = {(EPOCH + dt.timedelta(microseconds=s)).strftime("%Y-%m-%d %H:%M:%S"): h for s, h in windows.items()}
    assert {r.start: r.max_height for r in text} == as_text


def test_window_alignment_before_1970(spark):
    df = spark.createDataFrame(
        [("1969-12-31 00:00:00",), ("1990-06-20 00:00:00",), (" 1990-06-20 00:00:00",), (None,), ("1990-02-30 00:00:00",)],
        "Birthday string",
    )
    got = PL.birthday_window(df).selectExpr("Birthday", "window.start AS s").collect()
    from rivulet.functions.time import utc_text
    from pyspark.sql import functions as F

    texts = PL.birthday_window(df).select(utc_text(F.col("window.start")).alias("s"), utc_text(F.col("window.end")).alias("e")).collect()
    assert [(r.s, r.e) for r in texts] == [
        ("1969-12-02 00:00:00", "1970-01-01 00:00:00"),
        ("1990-06-15 00:00:00", "1990-07-15 00:00:00"),
    ]
    assert len(got) == 2


def test_line_rejects(spark, sf):
    expected = []
    for r in rows_of(sf, "player_lines"):
        if r["line_no"] == 1:
            continue
        v = r["value"]
        toks = v.split(",")
        f = decode(v)
        if v == "":
            reason = "empty"
        elif len(toks) != 7:
            reason = "field_count"
        elif any(f[i] is None for i in (0, 1, 3, 5, 6)) or f[2] in ("", None) or f[4] in ("", None):
            reason = "bad_value"
        else:
            continue
        expected.append((r["source_file"], r["line_no"], v, reason))
    assert spark_rows(plans.player_line_rejects(spark, sf)) == multiset(expected)


def test_window_assign(spark, sf):
    expected = []
    for row in decoded(sf):
        us = birthday_micros(row[6])
        if us is not None:
            expected.append((row[0], row[1], us - us % DAY30, us - us % DAY30 + DAY30))
    got = plans.player_window_assign(spark, sf).selectExpr(
        "source_file", "line_no", "unix_micros(window_start)", "unix_micros(window_end)")
    assert spark_rows(got) == Counter(expected)
