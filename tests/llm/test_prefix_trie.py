"""The trie of conversation prefixes against a plain one; all turns are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from audiora.llm import prefix_trie
from audiora.llm.prefix_trie import SpillingQueue


def plain_trie(conversations: dict) -> list[tuple]:
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        below = [totals(c) for c in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        return sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)

    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children[node]), *totals(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("order", [2, 1000])
def test_trie_equals_the_plain_one(spark, monkeypatch, order):
    monkeypatch.setattr(prefix_trie, "ORDER", order)
    draw = np.random.default_rng(2)
    talks = {i: [("user", "a b"), ("bot", ""), *[("user", "xyz"[draw.integers(0, 3)] * 2 + " w") for _ in range(i % 5)]] for i in range(5000, 5120)}
    talks |= {i: [("user", "same words here"), ("bot", "same answer")] for i in range(40)}
    talks |= {200: [("", "")], 201: [("user", "")], 202: [("", "user")], 203: [], -4: [("user", "long " * 9) for _ in range(60)]}
    rows = [(i, turn, role or None, text or None, 1) for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    rows += [(None, 1, "user", "a b", 1)]
    rows = [(c, None if (c, t) == (201, 0) else t, r, x, d) for c, t, r, x, d in rows]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    got = prefix_trie.prefix_trie(turns, spark.createDataFrame([(i,) for i in talks], "conv_id long")).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(talks)


def test_turns_are_ordered_with_null_first(spark):
    rows = [(1, 2, "b", "x"), (1, None, "z", "y"), (1, 1, "a", "z"), (2, 5, "z", "y"), (2, 5, "a", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    talks = {1: [("z", "y"), ("a", "z"), ("b", "x")], 2: [("a", "z"), ("z", "y")]}
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns).collect()), key=str) == plain_trie(talks)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_queue_gives_the_same_sums_when_it_spills():
    draw = np.random.default_rng(1)
    small, large, plain = SpillingQueue(7), SpillingQueue(), {}
    keys = [(depth, bytes([n]) * 16) for depth in range(6, 0, -1) for n in range(20)]
    for at, key in enumerate(keys):
        expected = tuple(plain.pop(key, (0, 0, 0)))
        assert small.take(*key) == large.take(*key) == expected
        for other in draw.choice(np.arange(at + 1, len(keys)), 5) if at + 1 < len(keys) else []:
            message = tuple(int(x) for x in draw.integers(0, 9, 3))
            small.push(*keys[other], *message)
            large.push(*keys[other], *message)
            plain[keys[other]] = [a + b for a, b in zip(plain.get(keys[other], (0, 0, 0)), message)]
