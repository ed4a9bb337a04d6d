"""Classifiers on texts made up for the test, judged on held-out documents."""

import random

from rivulet.llm.quality import score_quality, train_quality
from rivulet.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

ODD = [(10_001, None), (10_002, ""), (10_003, " "), (10_004, "word " * 100_000)]


def made_up(spark, ill, n=1200):
    rng = random.Random(6)
    words = ["".join(rng.choice("abdeiklmnorst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    rows, labels = [], []
    for i in range(n):
        text, label = [rng.choice(words) for _ in range(rng.randint(20, 200))], i % 4 == 0
        rows.append((i, ill(rng, text, label)))
        labels.append((i, int(label)))
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string").selectExpr("*", "1 as label", "2 as score")
    return docs, spark.createDataFrame(labels + [(5, None)], "doc_id long, toxic int").withColumnRenamed("toxic", "toxic")


def share_right(scores, labels):
    held = [r for r in scores if r.held_out and r.doc_id < 10_000]
    return sum(r.predicted == (r.doc_id % 4 == 0) for r in held) / len(held)


def test_toxicity_needs_pairs_of_terms(spark):
    def insult(rng, text, toxic):
        both = rng.choice([["grub", "zorgs"], ["snide", "zorgs"]])
        for word in both if toxic else [rng.choice([*both, "plain"])]:
            text.insert(rng.randrange(len(text)), word + rng.choice(["", ",", "!"]))
        return " ".join(text)

    docs, labels = made_up(spark, insult)
    scores = score_toxicity(docs, train_toxicity(docs, labels)).collect()
    assert len(scores) == 1204 and all(0 <= r.score <= 1 for r in scores)
    assert share_right(scores, labels) > 0.9
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and 850 < kept.count() < 1000


def test_quality_from_statistics(spark):
    docs, labels = made_up(spark, lambda rng, text, good: " ".join(text if good else [w + "###" for w in text]))
    scores = score_quality(docs, train_quality(docs, labels, "toxic")).collect()
    assert len(scores) == 1204 and all(0 <= r.score <= 1 for r in scores)
    assert share_right(scores, labels) > 0.95


def test_without_labels_or_documents(spark):
    docs, labels = made_up(spark, lambda rng, text, _: " ".join(text), 8)
    none = labels.where("false")
    assert score_toxicity(docs, train_toxicity(docs, none)).count() == 12
    assert {r.score for r in score_quality(docs, train_quality(docs, none, "toxic")).collect()} == {0.5}
    assert score_toxicity(docs.where("false"), train_toxicity(docs, labels)).count() == 0
