"""The prefix trie against one built turn by turn in plain Python, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerspark.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string, path string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, said in conversations.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(conv)
    below: dict[tuple, list[tuple]] = {path: [] for path in members}
    for path in members:
        if path:
            below[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[b] for b in below[path]) or 1
        saved[path] = sum(saved[b] for b in below[path]) + (len(members[path]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        above = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(members[path]), len(path), above, len(members[path]), len(below[path]), leaves[path], saved[path], digest))
    return rows


def conversations() -> dict[int, list[tuple[str, str]]]:
    """Made-up turns: shared openings, equal conversations, blank, missing and very long texts, and one that goes on for long."""
    rng = random.Random(3)
    texts = ["", " \t", "hello there", "how  are\tyou", "é x", "w " * 30000, "a:b", "b"]
    out = {k: [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.randint(1, 5))] for k in range(60)}
    return out | {k: [("user", "same"), ("bot", "reply")] for k in range(100, 160)} | {200: [("user", "again")] * 300}


def as_rows(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, t or None, r or None, x or None, "clashing", "name") for c, said in convs.items() for t, (r, x) in enumerate(said)]


@pytest.mark.parametrize("group", [1, 5, 256])
def test_nodes_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(prefix_trie, "IDS_PER_ROW", 7)
    monkeypatch.setattr(prefix_trie, "GROUP_PATHS", group)
    convs = conversations()
    rows = [*as_rows(convs), (None, 1, "user", "no conversation", "", "")]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    ids = spark.createDataFrame([(c,) for c in [*convs, 300, 301, 301]], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids=ids).collect()]
    assert sorted(map(str, found)) == sorted(map(str, brute_force(convs | {300: [], 301: []})))


@pytest.mark.parametrize("named", [True, False])
def test_no_turns(spark, named):
    turns = spark.createDataFrame([], SCHEMA)
    ids = spark.createDataFrame([(5,), (3,)], "conv_id long") if named else None
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids=ids).collect()]
    assert found == (brute_force({3: [], 5: []}) if named else [])
