"""The tree of shared beginnings against one built conversation by conversation."""

import hashlib
import random
from collections import defaultdict

import pytest

from tablesight.llm.prefix_trie import prefix_trie


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
        ends[tuple(turns)].append(conv)
    out = set()
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaves = [m for m in below if not any(k[:-1] == m for k in below if k)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                 sum(1 for m in below if len(m) == len(node) + 1), len(leaves), saved, digest))
    return out


def rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, t, role, text, 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]


SCHEMA = "conv_id bigint, turn int, role string, text string, depth int"


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("parts", [1, 7])
def test_same_tree_however_it_is_cut(spark, seed, parts):
    """Made-up chats that branch often, cut into one and into many stretches."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "hi", "é", "long text " * 3]))
    chats = {}
    for c in rng.sample(range(500), 60):
        start = rng.choice(list(chats.values()))[:rng.randint(0, 6)] if chats and rng.random() < 0.8 else []
        chats[c] = start + [turn() for _ in range(rng.choice([0, 0, 1, 2, 5]))]
    options = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in options}
    for k, v in options.items():
        spark.conf.set(k, v)
    try:
        table = spark.createDataFrame(rows(chats), SCHEMA)
        ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
        found = prefix_trie(table, ids).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == by_hand(chats)


def test_odd_rows(spark):
    """Null turns come first, null texts are empty, rows without an id count for nothing."""
    table = spark.createDataFrame([(1, 0, "user", "b", 0), (1, None, None, "a", 0), (2, 5, "", "a", 0), (2, 6, "user", None, 0),
                                   (None, 0, "user", "x", 0), (3, 1, "user", "b", 0), (3, 1, "user", "b", 0)], SCHEMA)
    chats = {1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "")], 3: [("user", "b")] * 2}
    assert set(map(tuple, prefix_trie(table).collect())) == by_hand(chats)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
