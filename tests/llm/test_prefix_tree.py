"""The tree of conversation beginnings against a brute-force tree, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest


def brute(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(m) == len(node) + 1 for m in below),
                  sum(all(len(conversations[c]) == len(m) for c in members[m]) for m in below),
                  sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("width", [1 << 20, 64])  # a narrow sketch proves little, but the tree stays right
def test_tree_equals_a_brute_force_tree(spark, monkeypatch, width):
    from adlake.llm import prefix_tree as tree
    monkeypatch.setattr(tree, "WIDTH", width)
    rnd = random.Random(5)
    pool = [("user", "hi"), ("assistant", "é"), ("user", ""), ("", "hi"), ("a", "bc"), ("ab", "c")]
    conversations = {c: [rnd.choice(pool[:2] if d < 3 else pool) for d in range(rnd.randint(0, 7))]
                     for c in rnd.sample(range(-5, 1000), 150)}
    conversations |= {c: conversations[min(conversations)] + [("user", "the same")] * 3 for c in range(2000, 2050)}
    rows = [(c, None if d == 0 else d, role or None, text or None, 0) for c, turns in conversations.items()
            for d, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations for _ in range(2)], "conv_id long")
    found = tree.prefix_tree(turns, ids)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                             "ends_sha256"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute(conversations)


def test_no_conversations_give_no_tree(spark):
    from adlake.llm.prefix_tree import prefix_tree
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
