"""The trie of conversations equals one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from topiary.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string"


def _plain(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = (len(ids) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[x] for x in children[node])
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.add((ids[0], len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_random_conversations_with_shared_beginnings(spark):
    # Made-up turns from a tiny alphabet, so that beginnings repeat; one conversation is far longer than the rest.
    rng = random.Random(5)
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "x", "yy"])) for _ in range(rng.choice([1, 2, 3, 5, 8, 13]))] for c in range(-3, 120)}
    conversations[7] = conversations[8] + [("u", str(i % 7)) for i in range(150)]
    conversations |= {c: conversations[7][:77] for c in range(200, 260)}
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = prefix_trie.number_turns(spark.createDataFrame(rows, SCHEMA))
    conversations |= {500: [], 501: []}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = [tuple(r) for r in prefix_trie.build_trie(turns, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(conversations)


def test_odd_rows(spark):
    # Made-up: nulls in every column but the id, a repeated row, and roles and texts that only differ in where they part.
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "", ""), (2, 9, "user", "a"), (3, 1, "usera", ""), (4, 1, "user", None)]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("other") for c in ("position", "node", "depth", "level", "block")})
    found = {tuple(r) for r in prefix_trie.build_trie(prefix_trie.number_turns(table)).collect()}
    a = ("user", "a")
    assert found == _plain({1: [("", ""), a, a], 2: [("", ""), a], 3: [("usera", "")], 4: [("user", "")]})
    assert prefix_trie.build_trie(prefix_trie.number_turns(table.where("false"))).collect() == []


def test_many_equal_conversations_end_at_one_node(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_RUN", 7)
    turns = spark.range(100).select(F.col("id").alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"), F.lit("hi").alias("text"))
    found = {tuple(r) for r in prefix_trie.build_trie(prefix_trie.number_turns(turns)).collect()}
    assert found == _plain({c: [("user", "hi")] for c in range(100)})
