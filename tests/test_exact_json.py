"""Texts that are nearly one JSON value, numbers as text, and folder tables.
The odd messages are made up for the test."""

import pytest
from pyspark.sql import functions as F

from rivulet.functions.json import parse_document
from rivulet.operators.json_fields import decode_json
from rivulet.plans import payments, streams
from rivulet.sinks.writers import merge_new_keys

NOT_ONE = ['{"a":1} trailing', '{"a":1}{"a":2}', "{'a':1}", '{"a":1}}', '{"a":1,"a":2}', '{"a":1},"end of text"', "", '{"a":1']


def test_only_one_json_value_is_accepted(spark):
    rows = spark.createDataFrame([(t,) for t in [*NOT_ONE, "[1]", "7", "null", None, ' {"a":1}\n']], "t string")
    docs = {r.t: r.doc for r in rows.select("t", parse_document(F.col("t")).isNotNull().alias("doc")).collect()}
    assert not any(docs[t] for t in [*NOT_ONE, None]) and docs["[1]"] and docs["null"]
    found = decode_json(rows, F.col("t"), ["a"], ["t"]).collect()
    assert [(r.a, r.is_object) for r in found] == [(None, False)] * (len(NOT_ONE) + 4) + [("1", True)]


WRITTEN = {
    "12345678.25": "12345678.25", "0.0001": "0.0001", "-12345678.5": "-12345678.5", "7": "7", "7.5": "7.5", "120.0": "120.0", "1.500": "1.5", "3.00": "3.0", '"1.0E7"': "1.0E7",
    "12345678901234567.25": "12345678901234567.25", "0.000000000000000000012": "0.000000000000000000012", "1" * 45: "1" * 45,
    "1." + "1" * 45: "1." + "1" * 45, "1E400": "1" + "0" * 400, "-1.25e3": "-1250", "12.5E-3": "0.0125", "1.5e1": "15", "0e0": "0", "1.25e1": "12.5",
    "1e2147483647": "1e2147483647", '"Infinity"': "Infinity", "true": "true", "null": None, '"\\u0041\\"b"': 'A"b', '{"a":1.5}': '{"a":1.5}', "[7]": "[7]",
}


def test_numbers_keep_every_digit_in_plain_form(spark):
    rows = spark.createDataFrame([(f'{{"b":{{"a":44}},"a" : {n}, "c":"\\"a\\":9"}}',) for n in WRITTEN], "t string")
    found = decode_json(rows, F.col("t"), ["a"]).collect()
    assert [(r.a, r.is_object) for r in found] == [(text, True) for text in WRITTEN.values()]


@pytest.fixture()
def folder_tables(spark, sf, scratch_dir):
    for name in ("payment_feed", "line_feed"):
        spark.read.parquet(f"{sf}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_streams_read_tables_of_part_files(spark, sf, folder_tables):
    routed = payments.payment_routing(spark, sf).count()
    assert routed and streams.payment_routing_stream(spark, folder_tables).count() == routed
    total = {r.word: r["count"] for r in streams.word_count_table(spark, folder_tables).collect()}
    batches = streams.micro_batch_word_count(spark, folder_tables).groupBy("word").agg(F.sum("count").alias("n")).collect()
    assert total and {r.word: r.n for r in batches} == total


def test_merge_into_a_folder_left_by_a_stopped_write(spark, scratch_dir):
    import os

    os.makedirs(f"{scratch_dir}/landed/_temporary/0")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    assert merge_new_keys(spark, rows, f"{scratch_dir}/landed", ["id"], "id") == 2
    assert merge_new_keys(spark, rows, f"{scratch_dir}/landed", ["id"], "id") == 0
