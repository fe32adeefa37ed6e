"""The prefix trie of conversations against a dictionary of all beginnings."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from relnorm.llm.turn_trie import DoubleArrayTrie, prefix_nodes

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, path string"


def by_hand(conversations: list[tuple]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns, _ in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    digest = lambda node: sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node], digest(node))
        for node, ids in members.items()
    )


def invented_conversations() -> list[tuple]:
    """Made-up turns: many begin alike, some are copies, some empty, one is very long."""
    draw = random.Random(3)
    turn = lambda: (draw.choice(["user", None]), draw.choice(["", None, "hé", "yes\U0001f600"]))
    found = [(i * 40_000 - 90_000, [("user", "hello")] * draw.randint(0, 3) + [turn() for _ in range(draw.randint(0, 3))], "x") for i in range(150)]
    found += [(10**9 + i, [("user", "hello"), ("bot", "same")], "x") for i in range(30)]
    return found + [(7, None, "x"), (8, [], "x"), (9, [("user", "a" * 100_000)] * 40, "x"), (11, [("us", "er:"), ("user", ":")], "x")]


@pytest.mark.parametrize("shard_paths", [1, 10, 10**6])
def test_nodes_equal_a_dictionary_of_beginnings(spark, shard_paths):
    rows = invented_conversations()
    found = prefix_nodes(spark.createDataFrame(rows, SCHEMA).repartition(5), shard_paths)
    none_last = lambda row: tuple(value is None or value for value in row)
    assert sorted(map(tuple, found.collect()), key=none_last) == sorted(by_hand(rows), key=none_last)


def test_tables_without_turns(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).isEmpty()
    rows = [(3, [], "x"), (2, None, "x")]
    assert list(map(tuple, prefix_nodes(spark.createDataFrame([*rows, (None, [], "x")], SCHEMA)).collect())) == by_hand(rows)


def test_double_array_holds_exactly_its_children():
    trie, draw = DoubleArrayTrie(), np.random.default_rng(1)
    held = {(0, turn) for turn in draw.integers(0, 3000, 500).tolist()}
    trie.add(*np.array(sorted(held)).T)
    tops = trie.follow(np.zeros(3000, np.int64), np.arange(3000))
    assert {(0, turn) for turn in np.flatnonzero(tops > 0).tolist()} == held
    nodes = tops[tops > 0]
    pairs = {(int(node), int(turn)) for node in nodes for turn in draw.integers(0, 3000, draw.integers(1, 9))}
    trie.add(*np.array(sorted(pairs)).T)
    every = np.repeat(nodes, 3000), np.tile(np.arange(3000), len(nodes))
    found = trie.follow(*every)
    assert {(int(n), int(t)) for n, t in zip(every[0][found > 0], every[1][found > 0])} == pairs
    assert len(np.unique(found[found > 0])) == len(pairs)
