"""The prefix trie of conversations against a plain one built from dictionaries."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from revmarts.llm.conversations import NODE, prefix_trie

TURN = "conv_id long, turn int, role string, text string, path string, box double"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        convs = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall("[^ \t-\r]+", node[-1][1])) if node else 0
        saved[node] = (len(convs) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.add((convs[0], len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("container_turns", [1, 12, 2_000])
def test_trie_of_any_container_size(spark, container_turns):
    # Chat turns made up for the test: copies, long shared beginnings, ends inside other conversations, and none at all.
    rng = random.Random(5)
    start = [("user", f"shared turn {k}") for k in range(12)]
    made = {0: [], 7: [], 9: start}
    for conv in range(20, 120):
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "one", "one two", "é  ü\tx"])) for _ in range(rng.randrange(5))]
        made[conv] = [start, start[: conv % 12] + own, own, [("system", "same"), *own]][conv % 4]
    made |= {3000 + k: [("user", "copy"), ("assistant", "copy")] for k in range(1500)}
    rows = [(conv, k, role or None, text or None, "x", 0.5) for conv, turns in made.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c, "y") for c in made], "conv_id long, text string")
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURN), ids, container_turns).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(made)


def test_odd_conversations(spark):
    # Made up: no rows; rows without an id; missing turn numbers come first; repeated rows are turns of their own.
    empty = prefix_trie(spark.createDataFrame([], TURN))
    assert empty.count() == 0
    assert empty.schema.names == [part.split()[0] for part in NODE.split(", ")]
    rows = [(None, 1, "user", "lost", "", 0.0), (5, 2, "user", "b", "", 0.0), (5, None, "user", "a", "", 0.0), (5, 2, "user", "b", "", 0.0)]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURN)).collect()}
    assert got == plain_trie({5: [("user", "a"), ("user", "b"), ("user", "b")]})
