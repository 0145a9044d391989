"""The tree of openings against one built conversation by conversation."""

import hashlib
from collections import defaultdict

import numpy as np

from demandcast.llm.prefix_trie import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def plain_tree(turns, ids=()):
    by_conversation = {c: [] for c in ids}
    for conv_id, turn, role, text in turns:
        by_conversation.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple((role, text) for *_, role, text in sorted(found)) for c, found in by_conversation.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, whole in told.items():
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[n] for n in children[node])
        if node:
            children[node[:-1]].append(node)
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node],
             saved[node], hashlib.sha256(",".join(str(c) for c in sorted(m) if told[c] == node).encode()).hexdigest())
            for node, m in members.items()}


def test_tree_of_random_conversations(spark):
    # Made-up chats of few different turns, so that many share an opening; NULL counts as empty.
    random = np.random.default_rng(2)
    says = ["hi", "", None, "ünïcode", "long " * 5000, "ok"]
    turns = [(c, t, ["user", "assistant", None][t % 3], says[min(random.integers(0, 9), 5)])
             for c in range(400) for t in range(random.integers(1, 7))]
    # A third of all conversations are the same; a few are much longer, of which two are equal and one parts late.
    turns += [(1000 + c, t, "user", "again") for c in range(200) for t in range(3)]
    turns += [(c, t, "user", "on and on" if c < 3003 or t < 31 else f"{c}") for c in range(3000, 3005) for t in range(50 - c % 3 // 2)]
    found = prefix_tree(spark, spark.createDataFrame(turns, TURNS).repartition(7))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_tree(turns), key=str)


def test_odd_rows(spark):
    # Made-up turns: without a number, repeated, of no conversation; and conversations without a turn.
    turns = [(1, None, "user", "first"), (1, 1, "user", "second"), (2, 0, "user", "first"), (2, 1, "user", "second"),
             (2, 1, "user", "second"), (5, 3, None, None)]
    table = spark.createDataFrame([*turns, (None, 0, "user", "of nobody")], TURNS).selectExpr("*", "1 as depth", "'x' as path")
    ids = spark.createDataFrame([(7,), (8,), (8,), (1,), (None,)], "conv_id long")
    found = prefix_tree(spark, table, ids)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_tree(turns, (7, 8)), key=str)


def test_role_and_text_are_kept_apart(spark):
    turns = [(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, 0, "", "abc")]
    assert prefix_tree(spark, spark.createDataFrame(turns, TURNS)).where("depth = 1").count() == 3


def test_no_conversation(spark):
    assert prefix_tree(spark, spark.createDataFrame([], TURNS)).count() == 0
