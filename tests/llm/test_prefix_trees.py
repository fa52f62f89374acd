"""Prefix trees against a plain dictionary of all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from offerlens.llm import prefix_trees
from offerlens.llm.prefix_trees import SearchTree, median_first, prefix_tree
from tests.oracle import data_dir

TURNS = "conv_id long, turn int, role string, text string"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv_id in sorted(conversations):
        path = tuple(conversations[conv_id])
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
        ends[path].append(conv_id)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, found in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(found) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted(((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
                    hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, m in members.items()), key=repr)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_made_up_conversations(spark, monkeypatch):
    # Few different turns, so that many conversations begin alike; one conversation is very common.
    monkeypatch.setattr(prefix_trees, "PIECE", 7)
    rng = random.Random(3)
    said = [("user", "a"), ("assistant", "a"), ("user", "é"), ("", ""), ("user", "a b")]
    conversations = {i: [rng.choice(said) for _ in range(rng.randrange(7))] for i in range(400)}
    conversations |= {i: [said[0], said[1]] for i in range(400, 700)}
    rows = [(c, t, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert _rows(found) == expected_nodes(conversations)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_stored_conversations(spark, scale):
    stored = spark.read.parquet(f"{data_dir(scale)}/conversations.parquet")
    conversations = defaultdict(list)
    for r in stored.orderBy("conv_id", "turn").collect():
        conversations[r.conv_id].append((r.role or "", r.text or ""))
    assert _rows(prefix_tree(stored)) == expected_nodes(conversations)


def test_one_long_conversation_and_no_turns(spark):
    rows = [(1, t, "user", str(t)) for t in range(3000)] + [(None, 0, "user", "x"), (2, None, None, None), (2, 0, "user", "y")]
    expected = {1: [("user", str(t)) for t in range(3000)], 2: [("", ""), ("user", "y")]}
    turns = spark.createDataFrame(rows, TURNS)
    found = {(r.conv_id, r.depth): r for r in prefix_tree(turns).collect()}
    assert len(found) == 1 + 3000 + 2 and found[1, 0].n_leaves == 2 and found[2, 2].parent_conv_id == 2
    assert found[1, 3000].ends_sha256 == hashlib.sha256(b"1").hexdigest() and len(expected) == found[1, 0].n_convs
    assert prefix_tree(turns.limit(0)).collect() == []
    alone = prefix_tree(turns.limit(0), spark.createDataFrame([(7,), (7,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == expected_nodes({7: []})


def test_medians_balance_the_search_tree():
    tree, order = SearchTree(), list(median_first(1023))
    assert sorted(order) == list(range(1023))
    for number in order:
        tree.insert([number])

    def height(node):
        return 1 + max(height(tree.low[node]), height(tree.high[node])) if node else 0

    assert height(tree.down[0]) == 10
    assert [tree.key[n] for n in tree.preorder()[0][1:]] == list(range(1023))
