from __future__ import annotations

import datetime as dt
from collections import defaultdict


from rivulet.operators import topics as T
from rivulet.plans import topics as plans
from rivulet.plans.common import TOPIC_FEEDS
from rivulet.sinks.writers import merge_new_keys
from rivulet.sources.topics import ENVELOPE_COLUMNS
from tests.helpers import multiset, rows_of, spark_rows, utf8

UTC = dt.timezone.utc


def all_rows(base):
    return [r for t in TOPIC_FEEDS for r in rows_of(base, t)]


def positions(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


def micros(ts):
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def test_tail_and_preview(spark, sf):
    rows = all_rows(sf)
    expected = [(r["topic"], r["partition"], r["offset"], utf8(r["key"]), utf8(r["value"])) for r in rows]
    assert spark_rows(plans.topic_tail(spark, sf)) == multiset(expected)
    first = sorted(expected, key=lambda r: (r[0], r[1], r[2]))[:20]
    got = plans.topic_preview(spark, sf).collect()
    assert [tuple(r)[:3] for r in got] == [r[:3] for r in first]


def test_delivery_report(spark, sf):
    msgs = positions(all_rows(sf))
    per = defaultdict(list)
    for (t, p, o) in msgs:
        per[(t, p)].append(o)
    expected = [(t, p, len(o), min(o), max(o)) for (t, p), o in per.items()]
    assert spark_rows(plans.delivery_report(spark, sf)) == multiset(expected)


def test_hourly_throughput(spark, sf):
    per = defaultdict(lambda: [0, 0, 0])
    for (t, _, _), r in positions(all_rows(sf)).items():
        us = micros(r["timestamp"])
        hour = us - us % 3_600_000_000
        n = 0 if r["value"] is None else len(r["value"])
        e = per[(t, hour)]
        e[0] += 1
        e[1] += n
        e[2] += n == 0
    got = plans.topic_hourly_throughput(spark, sf).selectExpr(
        "topic", "unix_micros(hour_start)", "messages", "bytes", "empty_values"
    )
    assert spark_rows(got) == multiset((t, h, *v) for (t, h), v in per.items())


def test_new_messages(spark, sf):
    rows = all_rows(sf)
    start = dt.datetime(2026, 3, 16, tzinfo=UTC)
    last_before, first = {}, {}
    for r in rows:
        k = (r["topic"], r["partition"])
        first[k] = min(first.get(k, r["offset"]), r["offset"])
        if r["timestamp"] <= start:
            last_before[k] = max(last_before.get(k, r["offset"]), r["offset"])
    begin = {k: (last_before[k] + 1 if k in last_before else first[k]) for k in first}
    expected = [r["offset"] for r in rows if r["offset"] >= begin[(r["topic"], r["partition"])]]
    got = plans.topic_new_messages(spark, sf).collect()
    assert sorted(r.offset for r in got) == sorted(expected)


def test_duplicates_and_late_messages(spark, sf):
    msgs = positions(rows_of(sf, "payment_feed"))
    by_value = defaultdict(list)
    for (t, p, o), r in msgs.items():
        if r["value"]:
            by_value[bytes(r["value"])].append((p, o))
    expected = [
        (v, len(ps), min(o for _, o in ps), max(o for _, o in ps), len({p for p, _ in ps}))
        for v, ps in by_value.items()
        if len(ps) >= 2
    ]
    got = plans.duplicate_payment_report(spark, sf).collect()
    assert multiset((bytes(r.value), *tuple(r)[1:]) for r in got) == multiset(expected)

    late = []
    per = defaultdict(list)
    for (t, p, o), r in msgs.items():
        per[(t, p)].append((o, micros(r["timestamp"])))
    for (t, p), items in per.items():
        items.sort()
        running = None
        for o, us in items:
            if running is not None and running - us > 3_600_000_000:
                late.append((p, o, us, (running - us) // 1_000_000))
            running = us if running is None else max(running, us)
    got = plans.late_payment_report(spark, sf).selectExpr("partition", "offset", "unix_micros(timestamp)", "lag_seconds")
    assert spark_rows(got) == multiset(late)


def test_late_messages_across_blocks(spark):
    # Block size 2**2 puts the running maximum across several blocks.
    rows = [(None, b"x", "t", 0, o, dt.datetime(2026, 3, 2, 12, tzinfo=UTC) - dt.timedelta(hours=h), 0)
            for o, h in [(1, 10), (2, 0), (3, 5), (4, 1), (5, 3), (9, 0), (10, 2), (10, 2)]]
    df = spark.createDataFrame(rows, ",".join(f"{n} {t}" for n, t in zip(ENVELOPE_COLUMNS, [
        "binary", "binary", "string", "int", "bigint", "timestamp", "int"])))
    got = sorted((r.offset, r.lag_seconds) for r in T.late_messages(df, 3600, block_bits=2).collect())
    assert got == [(3, 5 * 3600), (5, 3 * 3600), (10, 2 * 3600)]


def test_landing_is_idempotent(spark, sf, scratch_dir):
    table = f"{scratch_dir}/landed"
    feed = spark.read.parquet(f"{sf}/payment_feed.parquet")
    first_half = feed.where("offset % 2 = 0")
    added1 = merge_new_keys(spark, first_half, table, ["topic", "partition", "offset"], "offset")
    again = merge_new_keys(spark, first_half, table, ["topic", "partition", "offset"], "offset")
    added2 = merge_new_keys(spark, feed, table, ["topic", "partition", "offset"], "offset")
    assert again == 0
    landed = spark.read.parquet(table).select(*ENVELOPE_COLUMNS)
    assert added1 + added2 == landed.count()
    assert spark_rows(landed) == spark_rows(plans.payment_landing(spark, sf))


def test_landing_keeps_one_row_per_position(spark, sf):
    rows = rows_of(sf, "payment_feed")
    got = plans.payment_landing(spark, sf)
    assert got.columns == ENVELOPE_COLUMNS
    assert got.count() == len(positions(rows))
