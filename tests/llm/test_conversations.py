"""Trie nodes against all prefixes of all conversations. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from clickflow.llm.conversations import prefix_trie
from clickflow.llm.radix import Direct, Indexed, RadixTree, Sorted

SCHEMA = "conv_id long, turn int, role string, text string, key string, n int"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for id_, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(id_)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = [m for m in below if not any(len(o) > len(m) and o[: len(m)] == m for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        children = sum(len(m) == len(node) + 1 for m in below)
        rows.append((ids[0], len(node), parent, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [1, 3, 1024])
def test_nodes_are_all_prefixes(spark, block):
    rng = random.Random(5)
    texts = ["hello", "hé 👋", "", "x" * 5000, "hello "]
    talks = {i: [(rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.randrange(1, 5))] for i in range(60)}
    talks |= {i: [("user", "hello"), ("bot", "copy")] for i in range(100, 900)}  # over several ranges of ids
    talks |= {1000 + i: [("user", str(k)) for k in range(i)] for i in range(1, 40)}  # each within the next
    talks |= {2000: [("", "a:b")], 2001: [("a", "b")], -5: [("user", "hello")], 2002: [("", "")]}
    rows = [(id_, t, role, text, "clash", 1) for id_, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows = [(*r[:2], r[2] or None, r[3] or None, *r[4:]) for r in rows] + [(None, 0, "user", "nobody's", None, None)]
    rows = [(r[0], None, *r[2:]) if r[1] == 0 else r for r in rows]  # nulls come first
    others = spark.createDataFrame([(3000,), (2999,), (0,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(7), others, block=block).collect()
    assert sorted(map(tuple, got), key=str) == plain_nodes(talks | {3000: [], 2999: []})


def test_repeated_turn_numbers_are_put_in_one_order(spark):
    rows = [(i, 0, "user", t, None, None) for i in range(2) for t in (["a", "b"], ["b", "a"])[i]]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.depth for r in got) == [0, 1, 2] and all(r.n_convs == 2 for r in got)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tree_nodes_grow_and_share_paths():
    keys = [bytes([0, 0, a, b]) for a in range(3) for b in range((10, 40, 256)[a])] + [b"", b"\0\0\1"]
    tree = RadixTree()
    for i, key in enumerate(keys):
        tree.add(key, i)
    found = list(tree.top_down())
    assert sorted(node.own for node, _, _ in found if node.own >= 0) == list(range(len(keys)))
    assert all(depth == len(keys[node.own]) for node, _, depth in found if node.own >= 0)
    assert {type(node.children) for node, _, _ in found} == {Sorted, Indexed, Direct}
    assert tree.root.children.get(0).path == b"\0\0"
