"""Filtering stages over rows whose ids repeat or are missing.
All documents are made up for the test."""

from __future__ import annotations

from rivulet.llm.exact_dedup import drop_exact_duplicates
from rivulet.llm.near_dedup import drop_near_duplicates
from rivulet.llm.toxicity import drop_toxic

SCHEMA = "doc_id long, text string, place int"
LONG = "one text of its own that goes on for a good many words and then for a few more "
ROWS = [
    (1, "a  copy of it", 0), (5, "a copy of it", 1), (5, LONG * 3, 2), (7, "twice the same", 3), (7, "twice the same", 4),
    (None, "without id", 5), (9, "without id", 6), (None, "alone", 7), (None, None, 8), (10, "", 9),
]


def _kept(rows):
    return sorted((r.doc_id or 0, r.text) for r in rows.select("doc_id", "text").collect())


def test_exact_copies_go_and_other_texts_stay(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    found = drop_exact_duplicates(docs)
    assert found.schema == docs.schema
    assert _kept(found) == sorted([(1, "a  copy of it"), (5, LONG * 3), (7, "twice the same"), (9, "without id"), (0, "alone"), (10, "")])


def test_near_copies_go_and_other_texts_stay(spark):
    docs = spark.createDataFrame([r for r in ROWS if r[1]] + [(11, LONG * 3, 10)], SCHEMA).repartition(3)
    found = drop_near_duplicates(docs)
    assert found.schema == docs.schema
    assert _kept(found) == sorted([(1, "a  copy of it"), (5, LONG * 3), (7, "twice the same"), (9, "without id"), (0, "alone")])


def test_each_text_is_judged_by_itself(spark):
    texts = [(i, "you zorg idiot" if i % 2 else "a kind word") for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    odd = [(3, "a kind word"), (None, "you zorg idiot"), (None, "a kind word"), (2, "you zorg idiot")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts + odd], SCHEMA).repartition(3)
    found = drop_toxic(docs, labels)
    assert found.schema == docs.schema and {t for _, t in _kept(found)} == {"a kind word"}
    assert found.count() == 202


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert drop_exact_duplicates(none).count() == drop_near_duplicates(none).count() == drop_toxic(none, labels).count() == 0
