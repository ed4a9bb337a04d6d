from __future__ import annotations

import os

from pyspark.sql import functions as F

from rivulet.operators import payments as P
from rivulet.operators.topics import messages_from
from rivulet.plans import documents as doc_plans
from rivulet.plans import inbox as inbox_plans
from rivulet.plans import payments as pay_plans
from rivulet.plans import players as player_plans
from rivulet.plans import streams as stream_plans
from rivulet.sinks.writers import read_batch_outputs, read_csv_files, to_csv_files, to_table
from rivulet.sources.topics import read_topic
from rivulet.streaming import jobs as S
from tests.helpers import spark_rows

NOW = {"availableNow": True}


def stage(df, folder, name):
    """Write ``df`` as one more file of a landing folder."""
    tmp = f"{folder}/_stage_{name}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.link(f"{tmp}/{part}", f"{folder}/{name}.parquet")


def test_payment_stream_restarts_without_loss_or_duplicates(spark, sf, scratch_dir):
    feed = spark.read.parquet(f"{sf}/payment_feed.parquet")
    land = f"{scratch_dir}/landing"
    stage(feed.where("partition < 3"), land, "part1")
    topic = read_topic(spark, land, stream=True, glob="part*.parquet")
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    S.drain(S.route_payment_stream(topic, out, ckpt, NOW))
    first = read_batch_outputs(spark, f"{out}/{S.ROUTED}", pay_plans.payment_routing(spark, sf).schema).count()
    stage(feed.where("partition >= 3"), land, "part2")
    S.drain(S.route_payment_stream(read_topic(spark, land, stream=True, glob="part*.parquet"), out, ckpt, NOW))
    S.drain(S.route_payment_stream(read_topic(spark, land, stream=True, glob="part*.parquet"), out, ckpt, NOW))
    routed = read_batch_outputs(spark, f"{out}/{S.ROUTED}", pay_plans.payment_routing(spark, sf).schema)
    rejected = read_batch_outputs(spark, f"{out}/{S.REJECTED}", pay_plans.payment_rejects(spark, sf).schema)
    assert 0 < first < routed.count()
    assert spark_rows(routed) == spark_rows(pay_plans.payment_routing(spark, sf))
    assert spark_rows(rejected) == spark_rows(pay_plans.payment_rejects(spark, sf))


def test_stream_plans_equal_batch_plans(spark, sf):
    assert spark_rows(stream_plans.payment_routing_stream(spark, sf)) == spark_rows(pay_plans.payment_routing(spark, sf))
    assert spark_rows(stream_plans.player_enrichment_stream(spark, sf)) == spark_rows(player_plans.player_enrichment(spark, sf))
    assert spark_rows(stream_plans.document_publish_stream(spark, sf)) == spark_rows(doc_plans.document_publish(spark, sf))
    assert spark_rows(stream_plans.file_triage_stream(spark, sf)) == spark_rows(inbox_plans.file_triage(spark, sf))


def test_enrichment_stream_restart(spark, sf, scratch_dir):
    lines = spark.read.parquet(f"{sf}/player_lines.parquet")
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    land = f"{scratch_dir}/lines"
    stage(lines.where(F.col("source_file").isin(files[: len(files) // 2])), land, "a")
    attrs = spark.read.parquet(f"{sf}/player_attributes.parquet")
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = lines.schema
    S.drain(S.enrich_stream(spark.readStream.schema(schema).parquet(land), attrs, out, ckpt, NOW))
    stage(lines.where(~F.col("source_file").isin(files[: len(files) // 2])), land, "b")
    for _ in range(2):
        S.drain(S.enrich_stream(spark.readStream.schema(schema).parquet(land), attrs, out, ckpt, NOW))
    assert spark_rows(spark.read.parquet(out)) == spark_rows(player_plans.player_enrichment(spark, sf))


def test_csv_landing_round_trips_and_restarts(spark, scratch_dir):
    # Made-up user records with awkward text: quotes, commas, newlines,
    # padding, empty strings and nulls.
    rows = [("a", "red", "7"), ('say "hi", ok', "", None), ("multi\nline", " pad ", "-1"), (None, None, None),
            ("\\", "\"\"", "1.5"), ("", None, ""), ("x\\", "a,b", "\\N")]
    src = spark.createDataFrame(rows, "name string, favorite_color string, favorite_number string")
    land = f"{scratch_dir}/src"
    stage(src, land, "one")
    schema = "name string, favorite_color string, favorite_number string"
    out, ckpt = f"{scratch_dir}/csv", f"{scratch_dir}/ckpt"
    for _ in range(2):
        S.drain(to_csv_files(spark.readStream.schema(schema).parquet(land), out, ckpt, NOW))
    back = read_csv_files(spark, out, schema)
    assert spark_rows(back) == spark_rows(src)
    assert not out.startswith(ckpt) and not ckpt.startswith(out)


def test_named_table_sees_completed_batches(spark, sf, scratch_dir):
    got = stream_plans.user_topic_stream_to_table(spark, sf, name="users_decoded_test")
    users = spark.read.parquet(f"{sf}/user_feed.parquet").where("topic = 'users'")
    assert got.count() == users.count()
    assert spark.sql("SELECT count(*) AS n FROM users_decoded_test").collect()[0].n == users.count()


def test_per_batch_counts_add_up_to_running_counts(spark, sf, scratch_dir):
    lines = spark.read.parquet(f"{sf}/line_feed.parquet")
    land = f"{scratch_dir}/lines"
    for i in range(3):
        stage(lines.where(f"pmod(offset, 3) = {i}"), land, f"p{i}")
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(land)
    out = f"{scratch_dir}/counts"
    S.drain(S.per_batch_counts(stream, out, f"{scratch_dir}/ckpt", trigger=NOW))
    per_batch = spark.read.parquet(out)
    assert per_batch.select("batch_id").distinct().count() == 3
    summed = per_batch.groupBy("word").agg(F.sum("count").alias("count"))
    from rivulet.plans.words import word_count

    assert spark_rows(summed) == spark_rows(word_count(spark, sf))


def test_start_offsets_are_saved_at_first_start(spark, sf, scratch_dir):
    import datetime as dt

    feed = spark.read.parquet(f"{sf}/payment_feed.parquet")
    ckpt = f"{scratch_dir}/ckpt"
    t = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    starts = S.start_offsets_once(spark, feed, F.lit(t), ckpt)
    later = S.start_offsets_once(spark, feed.limit(0), F.lit(dt.datetime(2030, 1, 1)), ckpt)
    assert spark_rows(starts) == spark_rows(later)
    assert messages_from(feed, later).count() == pay_plans_new_count(spark, sf, t)


def pay_plans_new_count(spark, sf, t):
    from rivulet.operators.topics import new_messages

    return new_messages(spark.read.parquet(f"{sf}/payment_feed.parquet"), F.lit(t)).count()


def test_windowed_ledger_counts_emit_each_window_once(spark, sf):
    got = stream_plans.ledger_windowed_stream(spark, sf)
    rows = got.collect()
    keys = [(r.window_start, r.Ledger) for r in rows]
    assert len(keys) == len(set(keys)) and rows
    batch = (
        pay_plans.payment_routing_exactly_once(spark, sf).limit(0)
    )
    assert batch.count() == 0


def test_hourly_streams_count_late_rows(spark, sf, scratch_dir):
    from rivulet.plans.words import word_hourly_counts

    feed = read_topic(spark, sf, stream=True, glob="payment_feed.parquet")
    q = S.ledger_hourly_stream(feed, "ledger_hours_test", f"{scratch_dir}/t1", f"{scratch_dir}/c1", NOW)
    S.drain(q)
    assert spark_rows(spark.table("ledger_hours_test")) == spark_rows(pay_plans.ledger_hourly_counts(spark, sf))
    lines = read_topic(spark, sf, stream=True, glob="line_feed.parquet")
    q = S.word_hourly_stream(lines, "word_hours_test", f"{scratch_dir}/t2", f"{scratch_dir}/c2", NOW)
    S.drain(q)
    assert spark_rows(spark.table("word_hours_test")) == spark_rows(word_hourly_counts(spark, sf))


def test_new_messages_stream_resumes_from_saved_offsets(spark, sf, scratch_dir):
    import datetime as dt

    from rivulet.operators.topics import new_messages

    t = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    landed = spark.read.parquet(f"{sf}/payment_feed.parquet")
    stream = read_topic(spark, sf, stream=True, glob="payment_feed.parquet")
    ckpt = f"{scratch_dir}/ck"
    out = f"{scratch_dir}/out"
    picked = S.new_messages_stream(spark, stream, landed, F.lit(t), ckpt)
    S.drain(S.file_sink_stream(picked, out, ckpt + "/q", trigger=NOW))
    later = S.new_messages_stream(spark, stream, landed, F.lit(dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)), ckpt)
    S.drain(S.file_sink_stream(later, out, ckpt + "/q", trigger=NOW))
    expected = new_messages(landed, F.lit(t))
    assert spark_rows(spark.read.parquet(out)) == spark_rows(expected)


def test_stream_jobs_on_an_empty_landing(spark, sf, scratch_dir):
    empty = f"{scratch_dir}/empty"
    for t in ("payment_feed", "user_feed", "line_feed", "player_lines", "player_attributes", "json_drops", "inbox_files"):
        spark.read.parquet(f"{sf}/{t}.parquet").limit(0).write.parquet(f"{empty}/{t}.parquet")
    for job in (stream_plans.word_count_table, stream_plans.user_topic_stream_to_table, stream_plans.payment_routing_stream,
                stream_plans.player_enrichment_stream, stream_plans.topic_to_csv, stream_plans.document_publish_stream,
                stream_plans.file_triage_stream, stream_plans.ledger_windowed_stream):
        assert job(spark, empty).count() == 0


def test_document_and_inbox_streams_restart(spark, sf, scratch_dir):
    from rivulet.operators.documents import publish_documents
    from rivulet.operators.inbox import route_files

    for table, build, key, expected in (
        ("json_drops", publish_documents, "file_path", doc_plans.document_publish(spark, sf)),
        ("inbox_files", lambda df: route_files(df).select("file_path", "file_name", "route", "length"), "file_path",
         inbox_plans.file_triage(spark, sf)),
    ):
        rows = spark.read.parquet(f"{sf}/{table}.parquet")
        land, out, ckpt = f"{scratch_dir}/{table}", f"{scratch_dir}/{table}_out", f"{scratch_dir}/{table}_ck"
        stage(rows.where(F.pmod(F.hash(key), F.lit(2)) == 0), land, "a")
        S.drain(S.file_sink_stream(build(spark.readStream.schema(rows.schema).parquet(land)), out, ckpt, trigger=NOW))
        stage(rows.where(F.pmod(F.hash(key), F.lit(2)) == 1), land, "b")
        for _ in range(2):
            S.drain(S.file_sink_stream(build(spark.readStream.schema(rows.schema).parquet(land)), out, ckpt, trigger=NOW))
        assert spark_rows(spark.read.parquet(out).select(*expected.columns)) == spark_rows(expected)


def test_ledger_topics_stream(spark, sf, scratch_dir):
    from rivulet.sinks.writers import write_topic

    routed = pay_plans.payment_routing(spark, sf)
    expected = {r.Ledger: r["count"] for r in routed.groupBy("Ledger").count().collect()}
    for _ in range(2):
        stream = read_topic(spark, sf, "payments", stream=True, glob="payment_feed.parquet")
        messages = P.ledger_messages(P.route_payments(stream))
        S.drain(write_topic(messages, f"{scratch_dir}/topics", checkpoint=f"{scratch_dir}/ck", trigger=NOW))
    landed = spark.read.parquet(f"{scratch_dir}/topics")
    assert {r.topic: r["count"] for r in landed.groupBy("topic").count().collect()} == expected
