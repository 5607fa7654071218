"""Prefix tries against plain counting.  The chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from spark_demand.llm import prefixes


def counted(conversations):
    """Every node of the trie of {id: [(role, text), ...]}."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].split()) if node else 0
            leaves[node[:depth]] += not children[node]
    ends = lambda node: ",".join(str(i) for i in sorted(members[node]) if len(conversations[i]) == len(node))
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest())
        for node, ids in members.items()
    )


@pytest.mark.parametrize("shards", [1, 7, None])
def test_trie_equals_plain_counting(spark, shards):
    rng = random.Random(6)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hello there", "what is it", "", "one two three"]))
    conversations = {i: [turn() for _ in range(rng.randrange(5))] for i in range(700)}
    # A third of the conversations are copies of each other, one has no turns, and one has very many.
    conversations |= {i: [("user", "the same"), ("assistant", "again and again")] for i in range(1000, 1400)}
    conversations |= {2000: [], 2001: [("user", "la")] * 100}
    table = spark.createDataFrame([(i, [{"role": r, "text": t} for r, t in turns]) for i, turns in conversations.items()], "conv_id long, turns array<struct<role:string,text:string>>")
    found = prefixes.prefix_trie(table, shards).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == counted(conversations)


def test_turns_of_odd_tables(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 1, "user", "a"), (1, 1, "user", "a"), (None, 1, "user", "x"), (2, 1, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as turns")
    found = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in prefixes.nested(turns).collect()}
    assert found == {1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("user", "")]}
    assert prefixes.prefix_trie(prefixes.nested(turns.limit(0))).count() == 0
