"""Budgets over the source tree, and the documents that fill them."""

from collections import Counter

from pyspark.sql import functions as F

from rivulet.llm.mixing import leaf_budgets, mix_sources


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("web", "a", 1000), ("web", "b", 100), ("books", "c", 1000), ("books", "d", 1000)], "domain string, source string, tokens long")
    found = leaf_budgets(leaves, ["domain", "source"], {"domain": {"web": 1.0, "books": 1.0}}, F.lit(1200), 1)
    # b cannot fill its 300, so a takes the other 200 and books is left alone.
    assert {r.source: r.budget for r in found.collect()} == {"a": 500, "b": 100, "c": 300, "d": 300}
    found = leaf_budgets(leaves, ["domain", "source"], {"domain": {"web": 3.0}}, F.lit(2400), 1)
    # web is short as a whole, so books takes what is left.
    assert {r.source: r.budget for r in found.collect()} == {"a": 1000, "b": 100, "c": 650, "d": 650}


def mixed(spark, rows, total, **more):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as tokens", "2 as epoch", "3 as bin")
    return mix_sources(docs, {"source": F.col("source")}, {"source": {"a": 3.0}}, F.lit(total), **more).collect()


def test_leaves_fill_their_budgets_in_order(spark):
    rows = [(i, "ab"[i % 2], "w " * (i % 7 + 1)) for i in range(4000)]
    found = mixed(spark, rows, 8000, seed=1)
    used = Counter()
    for r in found:
        used[r.source] += r.tokens
    assert 5990 < used["a"] <= 6000 and 1990 < used["b"] <= 2000
    assert len({r.doc_id for r in found}) == len(found)
    assert {r.doc_id for r in mixed(spark, rows, 4000, seed=1)} < {r.doc_id for r in found}
    assert {r.doc_id for r in mixed(spark, rows, 8000, seed=2)} != {r.doc_id for r in found}


def test_epochs_repeat_short_sources(spark):
    rows = [(i, "a" if i < 10 else "b", "one two") for i in range(100)]
    times = Counter(r.doc_id for r in mixed(spark, rows, 120, max_epochs=4))
    assert {times[i] for i in range(10)} == {4} and sum(times.values()) == 60


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "a", ""), (3, "a", "x " * 50000), (4, None, "y")]
    assert {r.doc_id for r in mixed(spark, rows, 10**6)} == {1, 2, 3, 4}
    assert mixed(spark, [(1, "a", "x")], 0) == []
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(docs, {"source": F.col("source")}, {}, F.lit(5)).count() == 0
