"""Corpus scores: base scores by counting, and the model on held-out texts."""

import random
import tracemalloc
import zlib
from collections import Counter
from math import isclose, log10

import numpy as np
import pytest

from rivulet.llm import language_model as lm


def docs_with_order(n=600):
    """Texts made up for the test in which a word depends on the one before."""
    rng, texts = random.Random(8), [None, "", " \t", "Word", "word WORD É é", "again " * 20000]
    names = [f"n{i}" for i in range(3000)]
    for _ in range(n):
        text = []
        for _ in range(rng.randint(1, 60)):
            text += rng.choice([["the", "small"], ["a", "large"], ["Was", "not"]]) + [rng.choice(names)]
        texts.append(" ".join(text))
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def scored(spark):
    rows = docs_with_order()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as word", "2 as n", "3 as score")
    return rows, {r.doc_id: r for r in lm.score_corpus(docs.repartition(3)).collect()}


def test_counts_and_base_scores(scored):
    rows, found = scored
    tokens = {i: [w.decode() for w in (t or "").encode().lower().split()] + [None] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total = sum(counts.values())
    assert len(found) == len(rows)
    for i, ws in tokens.items():
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(ws), sum(counts[w] > 0 for w in ws), total)
        assert isclose(r.base_score, base, rel_tol=1e-9)


def test_context_makes_held_out_texts_likelier(scored):
    held = [r for r in scored[1].values() if r.held_out and r.doc_id > 5]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in held)


def test_probabilities_add_up(spark):
    # The last word is never seen.
    pairs = np.array([[0, 5, 100000, 1, 0], [3, 0, 0, 0, 0], [0, 0, 0, 0, 0], [10, 10, 10, 10, 0]])
    rows = [(i, j, int(n)) for (i, j), n in np.ndenumerate(pairs)]
    chances = np.zeros(pairs.shape)
    for r in lm.sample_restaurants(spark.createDataFrame(rows, "before long, word long, count long")).collect():
        chances[r.before, r.word] = r.chance
    assert np.allclose(chances.sum(axis=1), 1) and (chances > 0).all()
    assert chances[0].argmax() == 2 and chances[2].max() < chances[0].max()


def test_rare_words_learn_what_follows_them(spark):
    rng = random.Random(5)
    texts = [f"first{i} second{i}" for i in range(3000) for _ in range(3)]
    rng.shuffle(texts)
    split = [" ".join(f"{word}{rng.randrange(3000)}" for word in ("first", "second")) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts + split)), "doc_id long, text string")
    found = [r for r in lm.score_corpus(docs).collect() if r.held_out and r.n_known == 3]
    mean = lambda rows: sum(r.score for r in rows) / len(rows)
    paired, others = ([r for r in found if (r.doc_id < len(texts)) is kind] for kind in (True, False))
    assert mean(paired) > mean(others) + 2


def test_no_documents_or_none_to_learn_from(spark):
    docs = spark.createDataFrame([(i, "some words") for i in range(40) if zlib.crc32(str(i).encode()) % 5 == 1], "doc_id long, text string")
    rows = lm.score_corpus(docs).collect()
    assert rows and all(r.n_known == 0 and r.train_tokens == 0 and abs(r.score) < 1e-9 for r in rows)
    assert lm.score_corpus(docs.where("false")).count() == 0


def test_scores_do_not_depend_on_partitions(spark):
    docs = spark.createDataFrame(docs_with_order(150), "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in lm.score_corpus(docs.repartition(n)).collect()} for n in (1, 7))
    assert one.keys() == many.keys() and all(isclose(one[i], many[i], rel_tol=1e-9) for i in one)


def test_only_pairs_that_occur_again_are_kept_between_sweeps(spark):
    texts = [f"a{i} b{i} c{i}" for i in range(500)] + ["same words"] * 3
    pairs = lm.count_pairs(spark.createDataFrame([(1, t) for t in texts], "learn int, text string"), groups=3)
    states, tokens, known, _ = lm.seat_restaurants(pairs, groups=3)
    kept = [n for row in states.toArrow().to_batches() for i in range(len(row)) for n in lm._row(row, "customers", i)]
    assert (kept, tokens, known) == ([3, 3, 3], 2009, 1503)


def test_sweeps_hand_on_only_what_they_use(spark, monkeypatch):
    written, kept = {}, lm._kept
    monkeypatch.setattr(lm, "_kept", lambda rows, path: written.setdefault(path.rpartition("/")[2], kept(rows, path)))
    pairs = lm.count_pairs(spark.createDataFrame([(1, t) for _, t in docs_with_order(50)], "learn int, text string"), groups=3)
    states = lm.seat_restaurants(pairs, groups=3)[0]
    fixed = {"context", "guests", "term", "seen"}
    assert not fixed & set(written[f"states{lm.SWEEPS}"].columns) and fixed < set(states.columns)


def test_restaurants_are_dealt_out_once_for_all_texts(spark):
    docs = spark.createDataFrame([(i, 1, t) for i, t in docs_with_order(50)], "id long, learn int, text string")
    states, *_, floor = lm.seat_restaurants(lm.count_pairs(docs, groups=3), groups=3)
    states.persist().count()
    found = lm._with_chances(lm._ask_pairs(docs, 3), states, 3, floor, lm._answer_pairs, "group int")
    above = found._jdf.queryExecution().executedPlan().toString().partition("InMemoryTableScan")[0]
    states.unpersist()
    assert "Union" in above and "Exchange" not in above


def test_what_is_sent_for_a_text_does_not_grow_with_the_groups(spark, monkeypatch):
    docs = spark.createDataFrame(docs_with_order(150), "doc_id long, text string").repartition(2)
    few = {r.doc_id: r for r in lm.score_corpus(docs).collect()}
    monkeypatch.setattr(lm, "GROUP_BYTES", 8 << 10)
    many = {r.doc_id: r for r in lm.score_corpus(docs).collect()}
    assert few.keys() == many.keys()
    for i, r in few.items():
        assert (r.n_tokens, r.n_known) == (many[i].n_tokens, many[i].n_known) and isclose(r.base_score, many[i].base_score, rel_tol=1e-9)
        assert isclose(r.score, many[i].score, rel_tol=0.05)
    asked = lm._ask_pairs(docs.selectExpr("doc_id as id", "1 as learn", "text"), groups=20)
    sent = asked.selectExpr("count(*) as rows", "sum(size(ids)) as ids", "count(of) as carriers", "count(distinct slice) as slices").first()
    assert sent.rows > 20 and sent.ids == len(few) and sent.carriers == sent.slices


def test_opening_a_group_holds_few_copies_of_its_pairs():
    rng = np.random.default_rng(3)
    hashes = np.sort(rng.integers(-2**63, 2**63 - 1, 3000))
    parts = [np.unique(rng.integers(0, len(hashes)**2, 100_000)) for _ in range(8)]
    rows = [lm._grouped_pairs(hashes, part, np.ones(len(part), int), np.zeros(len(part), int), 1) for part in parts]
    tracemalloc.start()
    (state,) = lm._open(iter(rows))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    found, times = np.unique(np.concatenate(parts), return_counts=True)
    at, follows, customers = (lm._row(state, name) for name in ("at", "follows", "customers"))
    words = np.searchsorted(hashes, lm._row(state, "term"))[follows]
    assert np.array_equal(at * len(hashes) + words, found[times > 1]) and np.array_equal(customers, times[times > 1])
    assert peak < 70 * sum(map(len, parts))
