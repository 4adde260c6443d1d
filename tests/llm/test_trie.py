"""Prefix tries against nodes gathered in plain Python; all turns are made up for the test."""

import random
from collections import defaultdict

import numpy as np
import pytest

from paperlane.llm import trie


def plain(paths):
    """Nodes of {conversation: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[child] for child in below) or 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        saved[prefix] = own + sum(saved[child] for child in below)
    return sorted(
        (min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else -1, len(convs), len(children[prefix]), leaves[prefix],
         saved[prefix], trie.digest(sorted(c for c in convs if len(paths[c]) == len(prefix))))
        for prefix, convs in members.items()
    )


def conversations(seed, count=300):
    pick = random.Random(seed)
    texts = [("user", "hi"), ("user", ""), ("", "hi"), ("bot", "ja, grüß dich 👍"), ("bot", "x" * 50)]
    paths = {}
    for conv in range(-3, count):
        path = [pick.choice(texts) for _ in range(pick.randrange(6))]
        paths[conv * 7] = [("system", "be kind")] * pick.randrange(3) + path
    for conv in range(10_000, 10_150):  # copies
        paths[conv] = [("system", "be kind"), ("user", "hi")]
    paths[5] = [("user", "hi")] * 90
    paths[6] = [("user", "hi")] * 89 + [("user", "bye")]
    paths[8] = [("user", "hi")] * 40
    return paths


@pytest.mark.parametrize("shard", [1 << 18, 150, 40])
def test_nodes_match_plain_python(spark, monkeypatch, shard):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard)
    paths = conversations(shard)
    rows = [(c, i, role or None, text or None, 0, "x") for c, path in paths.items() for i, (role, text) in enumerate(path)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", 0, "x")], "conv_id long, turn long, role string, text string, depth int, key string")
    known = spark.createDataFrame([(c, 1) for c in paths], "conv_id long, shard int")
    found = trie.build_trie(turns, known).collect()
    assert sorted(tuple(-1 if v is None else v for v in row) for row in found) == plain(paths)


def test_rows_of_any_length_are_sorted():
    pick = np.random.default_rng(3)
    lengths = np.append(pick.integers(0, 40, 500), [0, 16, 32, 33])
    rows = [pick.integers(-1, 1, n).tolist() for n in lengths]
    convs = pick.permutation(len(rows))
    order = trie.sort_rows(convs, lengths, np.array(sum(rows, []), dtype=np.int64))
    assert order.tolist() == sorted(range(len(rows)), key=lambda i: (rows[i], convs[i]))


def test_no_turns(spark):
    turns = spark.createDataFrame([(1, None, None, None), (1, 0, "user", "hi")], "conv_id long, turn long, role string, text string")
    assert trie.build_trie(turns.limit(0)).count() == 0
    assert sorted(map(tuple, trie.build_trie(turns).select("conv_id", "depth", "n_leaves").collect())) == [(1, 0, 1), (1, 1, 1), (1, 2, 1)]
    alone = trie.build_trie(turns.limit(0), turns).collect()
    assert [tuple(r) for r in alone] == [(1, 0, None, 1, 0, 1, 0, trie.digest([1]))]
