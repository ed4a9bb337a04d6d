"""The prefix trie, compared with one built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from rivulet.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, key int"


def _plain(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    rows, totals = set(), {}
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], children.get(node, [])
        leaves = sum(totals[c][0] for c in below) or 1
        saved = (len(own) - 1) * (len(node[-1][1]) if node else 0) + sum(totals[c][1] for c in below)
        totals[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below), leaves, saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _built(spark, talks, ids=None, **options) -> set[tuple]:
    rows = [(c, i, role, text, "extra", 1) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turns, ids, **options).collect()]
    assert len(set(found)) == len(found)
    return set(found)


@pytest.mark.parametrize("height", [1, 2, 3, 16])
def test_nodes_match_plain_python(spark, height):
    """Made-up talks of up to 14 turns that branch rarely; many are equal."""
    rng = random.Random(5)
    talks = {}
    for conv in range(120):
        talks[conv * 7919 - 400_000] = [("user" if i % 2 == 0 else "assistant", "é🙂x" * rng.choice([1, 1, 1, 2])) for i in range(rng.choice([0, 1, 5, 14, 14]))]
    assert _built(spark, talks, ids=list(talks), height=height) == _plain(talks)


def test_deep_conversation_passes_many_bands(spark):
    long = [("user", str(i)) for i in range(70)]
    talks = {3: long, 1: long[:40] + [("user", "other")], 2: long}
    assert _built(spark, talks, height=4) == _plain(talks)


def test_roles_and_texts_are_told_apart(spark):
    talks = {1: [("ab", "c")], 2: [("a", "bc")], 3: [("", "")], 4: [("", ""), ("", "")]}
    assert _built(spark, talks) == _plain(talks)


def test_nulls_repeats_and_no_rows(spark):
    rows = [(1, None, None, None, "", 0), (1, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0), (None, 0, "user", "lost", "", 0)]
    found = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == _plain({1: [("", ""), ("user", "a"), ("user", "a")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    only = spark.createDataFrame([(5,), (5,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(spark.createDataFrame([], SCHEMA), only).collect()} == _plain({5: []})
