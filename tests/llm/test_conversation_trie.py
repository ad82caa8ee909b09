"""The conversation trie against a plain dictionary of all beginnings; the chat turns are made up for the test."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from areawatch.llm import conversation_trie, queries

SCHEMA = "conv_id long, turn long, role string, text string, path string, n_convs int"


def plain_trie(turns: list[tuple], silent: list[int]) -> collections.Counter:
    said = {c: [] for c in silent}
    for c, turn, role, text, *_ in turns:
        if c is not None:
            said.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in said.items()}
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for c in sorted(said):
        for k in range(len(said[c]) + 1):
            members[said[c][:k]].append(c)
            if k:
                children[said[c][: k - 1]].add(said[c][:k])
    saved, leaves, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in children[node])
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        ends = ",".join(str(c) for c in members[node] if len(said[c]) == len(node))
        found.append((
            members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return collections.Counter(found)


def conversations(n: int, kinds: int, seed: int) -> list[tuple]:
    """Few kinds of turns, so that many beginnings are shared; some conversations are long copies."""
    rng = random.Random(seed)
    texts = [None, "", *(f"say {'so ' * k}" for k in range(kinds))]
    rows = []
    for c in range(n):
        length = 150 if c % 40 == 7 else rng.randint(1, 6)
        for turn in range(length):
            text = texts[turn % len(texts)] if length == 150 else rng.choice(texts)
            rows.append((c * 7 - 30, None if turn == 0 and c % 5 == 0 else turn, rng.choice(["user", None]) if c % 40 != 7 else "user", text, "x", 0))
    return rows


@pytest.mark.parametrize("n, kinds", [(300, 2), (60, 1)])
def test_nodes_equal_a_plain_trie(spark, n, kinds):
    turns = conversations(n, kinds, seed=n)
    turns += [(None, 1, "user", "nobody's turn", "x", 0)]
    silent = [100_000, 100_001, turns[0][0]]
    got = queries.trie_of_conversations(
        spark.createDataFrame(turns, SCHEMA).repartition(3), spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    assert collections.Counter(map(tuple, got.collect())) == plain_trie(turns, silent)


def test_small_batches_give_the_same_nodes(spark):
    """Every batch is a forest of its own, joined with the next one."""
    turns = conversations(200, 2, seed=9)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        nodes = queries.trie_of_conversations(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([], "conv_id long"))
        assert collections.Counter(map(tuple, nodes.collect())) == plain_trie(turns, [])
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_no_conversations_give_no_nodes(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.build_trie(conversation_trie.conversation_paths(none)).count() == 0
