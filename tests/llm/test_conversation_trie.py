"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from lanewatch.llm import conversation_trie
from lanewatch.llm.conversation_trie import prefix_trie


def expected(sequences):
    """Nodes of the trie of {conversation: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    digest = lambda convs: hashlib.sha256(",".join(map(str, sorted(convs))).encode()).hexdigest()
    return {(min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], digest(ends[n]))
            for n, m in members.items()}


def trie(spark, sequences):
    rows = [(c, i if i else None, r or None, t or None, 1) for c, turns in sequences.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, d int")
    found = prefix_trie(turns, spark.createDataFrame([(c,) for c in sequences], "conv_id long"))
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in found.collect()}


@pytest.mark.parametrize("block", [4096, 3])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    # Invented chats over few turns, so that many begin alike; some are empty, and some are long.
    rng = random.Random(7)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no, thanks", "漢字 😀"]))
    sequences = {c: [turn() for _ in range(rng.choice([0, 1, 2, 3, 5, 8]))] for c in range(-20, 150)}
    long = [turn() for _ in range(75)]
    sequences |= {200: long, 201: long, 202: long[:40], 203: long[:64] + [("user", "another end")], 5000: long[:33]}
    assert trie(spark, sequences) == expected(sequences)


def test_no_conversations(spark):
    assert trie(spark, {}) == {}
