from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.inbox import route_files
from rivulet.sinks.writers import delivery_report_of, replace_partitions, to_console, write_routed, write_topic
from rivulet.sources import files as FS
from rivulet.sources.topics import ENVELOPE_COLUMNS, read_topic
from rivulet.streaming.jobs import drain


def write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, encoding="utf-8") as f:
        f.write(text)


def explain(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_line_stream_and_body_lines(spark, scratch_dir):
    write(f"{scratch_dir}/lines/a.csv", "Id,Name\n1,a\n\n2, b \n")
    write(f"{scratch_dir}/lines/b.csv", "Id,Name\n3,c\n")
    body = FS.read_body_lines(spark, f"{scratch_dir}/lines")
    assert sorted(r.value for r in body.collect()) == ["1,a", "2, b ", "3,c"]
    stream = FS.read_lines(spark, f"{scratch_dir}/lines", stream=True)
    assert stream.isStreaming and stream.columns == ["value"]
    q = stream.writeStream.format("memory").queryName("lines_seen").trigger(availableNow=True).option(
        "checkpointLocation", f"{scratch_dir}/ckpt").start()
    drain(q)
    assert spark.table("lines_seen").count() == 6


def test_csv_reader_keeps_ragged_rows_and_pushes_filters(spark, scratch_dir):
    write(f"{scratch_dir}/c.csv", 'Names,Age,Years,Company\n"Doe, J",37.0,5.0,X\nRoe,37,9,"Y, Z",extra\nPoe,,1\n')
    df = FS.read_csv(spark, f"{scratch_dir}/c.csv")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "double", "double", "string"]
    picked = df.where("Years < 8 AND Age = 37").select("Names", "Age", "Years", "Company")
    assert [tuple(r) for r in picked.collect()] == [("Doe, J", 37.0, 5.0, "X")]
    text = explain(picked)
    assert "PushedFilters" in text and "LessThan(Years,8.0)" in text


def test_json_documents_and_missing_paths(spark, scratch_dir):
    # Files made up for the test: a payment with a byte-order mark, a cut-off
    # one and a plain-text note.
    write(f"{scratch_dir}/docs/payment_1.json", '﻿{\n  "NM": "x",\n  "AMT": 5\n}\n\n')
    write(f"{scratch_dir}/docs/payment_2.json", '{"NM": "y"')
    write(f"{scratch_dir}/docs/notes_1.txt", "see attached")
    schema = T.StructType([T.StructField("NM", T.StringType()), T.StructField("AMT", T.StringType())])
    got = FS.read_if_present(spark, f"{scratch_dir}/docs", "payment_*.json", schema)
    assert sorted((os.path.basename(r.file_path), r.NM, r.AMT) for r in got.collect()) == [
        ("payment_1.json", "x", "5"), ("payment_2.json", None, None)]
    assert FS.read_if_present(spark, f"{scratch_dir}/nowhere", "payment_*.json", schema).count() == 0
    assert FS.read_if_present(spark, f"{scratch_dir}/docs", "example_3.json", schema).count() == 0
    raw = FS.read_json_documents(spark, f"{scratch_dir}/docs")
    assert raw.count() == 3
    from rivulet.operators.documents import document_rejects, publish_documents

    published = publish_documents(raw).collect()
    assert [(os.path.basename(r.file_path), r.value) for r in published] == [("payment_1.json", '{"AMT":5,"NM":"x"}')]
    assert sorted(r.reason for r in document_rejects(raw).collect()) == ["not_json", "not_json"]


def test_inbox_scan_route_and_land(spark, scratch_dir):
    inbox = f"{scratch_dir}/inbox"
    for name, text in [("I_1_01.xml", "<a/>"), ("I_2_02.xml", "<b/>"), (".hidden", "x"), ("_under", "y")]:
        write(f"{inbox}/{name}", text)
    write(f"{inbox}/sub/I_3_01.xml", "<c/>")
    listing = FS.scan_inbox(spark, inbox)
    assert sorted(r.file_name for r in listing.collect()) == ["I_1_01.xml", "I_2_02.xml"]
    routed = route_files(listing)
    write_routed(routed.select("file_name", "content", "route"), f"{scratch_dir}/landed")
    landed = spark.read.parquet(f"{scratch_dir}/landed")
    assert sorted((r.route, r.file_name) for r in landed.collect()) == [("archive", "I_1_01.xml"), ("failed", "I_2_02.xml")]
    assert sorted(os.listdir(inbox)) == [".hidden", "I_1_01.xml", "I_2_02.xml", "_under", "sub"]


def test_topic_write_and_delivery_report(spark, sf, scratch_dir):
    feed = read_topic(spark, sf, glob="payment_feed.parquet")
    assert feed.columns == ENVELOPE_COLUMNS
    target = f"{scratch_dir}/topics"
    write_topic(feed.select("value"), target, topic="copy")
    landed = spark.read.parquet(target)
    assert landed.count() == feed.count()
    assert set(landed.columns) == {"key", "value", "topic"}
    report = delivery_report_of(spark, sf + "/payment_feed.parquet").collect()
    assert sum(r.messages for r in report) == feed.dropDuplicates(["topic", "partition", "offset"]).count()


def test_streaming_topic_write_and_console(spark, sf, scratch_dir):
    stream = read_topic(spark, sf, "payments", stream=True, glob="payment_feed.parquet")
    q = write_topic(stream.select("value"), f"{scratch_dir}/t", topic="copy", checkpoint=f"{scratch_dir}/ck",
                    trigger={"availableNow": True})
    drain(q)
    assert spark.read.parquet(f"{scratch_dir}/t").count() == spark.read.parquet(f"{sf}/payment_feed.parquet").count()
    console = to_console(stream.select("offset"), truncate=False, num_rows=15, trigger={"availableNow": True},
                         checkpoint=f"{scratch_dir}/console")
    drain(console)


def test_replace_partitions_leaves_other_partitions(spark, scratch_dir):
    path = f"{scratch_dir}/counts"
    first = spark.createDataFrame([(1, "a", 1), (2, "a", 5)], "batch int, word string, n int")
    replace_partitions(first, path, ["batch"])
    replace_partitions(spark.createDataFrame([(2, "b", 7)], "batch int, word string, n int"), path, ["batch"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("batch", "word", "n").collect())
    assert got == [(1, "a", 1), (2, "b", 7)]


def test_envelope_text(spark):
    from rivulet.sources.topics import envelope_text

    # A made-up message with an invalid byte in its payload.
    df = spark.createDataFrame([(b"a\xffb", "qwerty", 7)], "value binary, topic string, offset bigint")
    row = envelope_text(df, "topic", "offset").collect()[0]
    assert tuple(row) == ("a�b", "qwerty", "7")


def test_landing_files_keeps_what_landed_before(spark, scratch_dir):
    # Made-up files; b.xml goes to both routes.
    rows = lambda *names: spark.createDataFrame([(n, n.encode(), r) for n, r in names], "file_name string, content binary, route string")
    path, first, second = f"{scratch_dir}/landed", rows(("a.xml", "archive"), ("b.xml", "failed")), rows(("b.xml", "archive"))
    for listing in (first, second, first, second, second.unionByName(second)):
        write_routed(listing, path)
    landed = spark.read.parquet(path).select("route", "file_name").collect()
    assert sorted(tuple(r) for r in landed) == [("archive", "a.xml"), ("archive", "b.xml"), ("failed", "b.xml")]


def test_typed_documents_hold_exactly_one_object(spark, scratch_dir):
    import os

    os.makedirs(f"{scratch_dir}/docs")
    texts = {"a": '\ufeff{"a": "1", "n": 12345678901234567.25}', "b": '{"a":"1"} trailing', "c": '[{"a":"1"}]', "d": ""}
    for name, text in texts.items():
        with open(f"{scratch_dir}/docs/{name}.json", "w", encoding="utf-8") as file:
            file.write(text)
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.StringType())])
    found = {r.file_path[-6]: (r.a, r.n) for r in FS.read_json_documents(spark, f"{scratch_dir}/docs", schema=schema).collect()}
    assert found.pop("a") == ("1", "12345678901234567.25") and set(found.values()) == {(None, None)}


def test_folders_are_listed_in_full(spark, scratch_dir):
    import os

    files = {"I_1_01.xml": b"<msg/>", "_02.xml": b"x", ".hidden": b"y", "empty": b"", "two words ": b"z"}
    os.makedirs(f"{scratch_dir}/in/sub")
    for name, data in files.items():
        with open(f"{scratch_dir}/in/{name}", "wb") as file:
            file.write(data)
    found = FS.list_folders(spark, [f"{scratch_dir}/in", f"{scratch_dir}/nowhere"])
    assert {r.file_name: (bytes(r.content), r.length, r.file_path) for r in found.collect()} == {
        n: (d, len(d), f"{scratch_dir}/in/{n}") for n, d in files.items()}
    assert found.where("modified_at > current_timestamp() - interval 1 hour").count() == len(files)
    assert FS.list_folders(spark, []).count() == 0


def test_a_landing_read_from_its_latest_offsets(spark, sf, scratch_dir):
    feed = spark.read.parquet(f"{sf}/line_feed.parquet")
    land, offsets = f"{scratch_dir}/topic", f"{scratch_dir}/offsets"
    feed.where("offset % 2 = 0").write.parquet(land)
    assert read_topic(spark, land, start="latest", offsets=offsets).count() == 0
    later = feed.withColumn("offset", F.col("offset") + 10**9)
    later.write.mode("append").parquet(land)
    for _ in range(2):
        drain(write_topic(read_topic(spark, land, stream=True, start="latest", offsets=offsets), f"{scratch_dir}/copy",
                          checkpoint=f"{scratch_dir}/ck", trigger={"availableNow": True}))
    assert spark.read.parquet(f"{scratch_dir}/copy").count() == later.count()
    with pytest.raises(ValueError, match="latest"):
        read_topic(spark, land, start="latest")
