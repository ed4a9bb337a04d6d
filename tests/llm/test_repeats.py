"""Repeated passages against looking up every window."""

import random

import numpy as np
import pytest

from rivulet.llm.repeats import GRAM, LENGTH, _window_hashes, remove_repeats
from rivulet.llm.suffixes import first_owners


def brute(rows):
    """Spans of bytes under a window that also starts in a smaller id."""
    first, found = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        for j in range(len(data) - LENGTH + 1):
            first.setdefault(data[j:j + LENGTH], i)
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, int)
        for j in range(len(data) - LENGTH + 1):
            if first[data[j:j + LENGTH]] < i:
                gone[j + 1:j + LENGTH + 1] = 1
        edges = np.flatnonzero(np.diff(gone)).reshape(-1, 2)
        found[i] = ([tuple(e) for e in edges.tolist()], data[:0].join(data[a:b] for a, b in zip([0, *edges[:, 1]], [*edges[:, 0], len(data)])))
    return found


def texts():
    rng = random.Random(9)
    words = ["ab", "the", "é", "北京", "x", "of", "thing", "\n"]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))
    common, passage = prose(12), prose(60)
    found = [None, "", "short", "a" * 49, "a" * 50, "a" * 300, "b" + "a" * 60, passage, passage + "!", "?" + passage, passage, "z" * 70000]
    for _ in range(150):
        text = prose(rng.randint(5, 80))
        if rng.random() < 0.7:  # a line that many documents share
            text += common + prose(3)
        if rng.random() < 0.3:
            a = rng.randrange(100)
            text += passage[a:a + rng.randint(45, 200)]
        found.append(text)
    rng.shuffle(found)
    return list(enumerate(found))


@pytest.mark.parametrize("hot", [1 / 20_000, 2.0])
def test_removes_what_earlier_documents_hold(spark, hot, monkeypatch):
    from rivulet.llm import repeats

    monkeypatch.setattr(repeats, "HOT_SHARE", hot)
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as start", "3 as spans")
    found = {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in remove_repeats(docs.repartition(5)).collect()}
    assert found == brute(rows)


def test_passages_that_repeat_themselves(spark):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    # The string with the smallest hash of many marks every window that holds it.
    many = letters(100_000)
    smallest = _window_hashes(np.frombuffer(many.encode(), np.uint8))[0].argmin()
    lowest = many[smallest + LENGTH - GRAM:smallest + LENGTH]
    marked = lambda middle: "".join(lowest + part for part in ["one", "two", "six", *middle, "six", "two", "one"])
    shared = ["a" * 400, "said over and over, " * 250, "-" * 305]
    found = [letters(70) + passage + letters(70) for passage in shared for _ in range(3)]
    found += [marked(["abc", "def", "ghi"]), marked(["abc", "xyz", "ghi"]), "a" * 5000]
    rows = list(enumerate(found))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in remove_repeats(docs.repartition(4)).collect()}
    assert got == brute(rows)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "q" * 80), (None, "q" * 80), (1, "q" * 80)], "doc_id long, text string")
    assert remove_repeats(docs.where("false")).count() == 0
    assert [len(r.spans) for r in remove_repeats(docs).collect()] == [0, 0, 0]


@pytest.mark.parametrize("letters", [b"ab", b"abcdefgh", bytes(range(256))])
def test_merged_orders_find_equal_windows(letters):
    rng = random.Random(3)
    base = bytes(rng.choice(letters) for _ in range(400))
    strings = set()
    for a in range(0, 360, 3):
        part = bytearray(base[a:a + rng.randint(12, 40)])
        part[rng.randrange(len(part))] = rng.choice(letters)
        strings |= {bytes(part), base[a:a + 20]}
    strings = sorted(strings)
    owners = np.array([rng.randrange(100) for _ in strings])
    first = {}
    for s, owner in zip(strings, owners.tolist()):
        for j in range(len(s) - 11):
            first[s[j:j + 12]] = min(first.get(s[j:j + 12], 100), owner)
    for shards in (1, 5):
        got = first_owners(strings, owners, 12, shards)
        assert [g.tolist() for g in got] == [[first[s[j:j + 12]] for j in range(len(s) - 11)] for s in strings]
