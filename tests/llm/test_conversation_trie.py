"""The conversation trie against one built by walking all conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from funnelforge.llm import conversation_trie
from funnelforge.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, path int"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def walked(rows, more=()):
    """The expected rows, from prefixes as plain tuples."""
    chats = {c: [] for c in more}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            chats.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in chats.items():
        path = tuple(t[2:] for t in sorted(turns))
        for d in range(len(path) + 1):
            members[path[:d]].add(conv_id)
        ends[path].append(conv_id)
    saved = {p: (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0 for p, m in members.items()}
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, total = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        total[p] = saved[p] + sum(total[c] for c in children[p])
    return sorted(
        (
            min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], total[p],
            hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest(),
        )
        for p, m in members.items()
    )


def invented_turns(seed, n):
    """Made-up chats of few different turns, with nulls, repeated turns and exact copies."""
    rng = random.Random(seed)
    rows = []
    for conv_id in range(n):
        if rng.random() < 0.3 and rows:  # a copy of an earlier one, sometimes cut or continued
            old = rng.choice(rows)[0]
            own = [(conv_id, *r[1:]) for r in rows if r[0] == old][: rng.randint(1, 6)]
        else:
            own = [(conv_id, t, rng.choice(["user", "assistant", None]), rng.choice(["a", "a b", "", None, " c\td\n"]), "x", 1) for t in range(rng.randint(1, 6))]
        rows += own + ([(conv_id, None, "user", "first", None, None)] if rng.random() < 0.1 else [])
    rng.shuffle(rows)
    return rows + rows[:5]


@pytest.mark.parametrize("block_turns", [1, 25, 500_000])
def test_trie_matches_a_walk_over_all_conversations(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", block_turns)
    rows = invented_turns(block_turns, 300)
    rows += [(9000 + 5000 * i, t, "user", "hello you", None, None) for i in range(60) for t in range(3)]  # many copies, far apart
    rows += [(7000, t, "user", str(t), None, None) for t in range(2000)]  # one very long conversation
    rows.append((None, 1, "user", "nobody's", None, None))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    more = [3, 5001, 5002]
    got = prefix_trie(turns, spark.createDataFrame([(c,) for c in more], "conv_id long"))
    assert sorted(tuple(r[c] for c in COLUMNS) for r in got.collect()) == walked(rows, more)


def test_small_tries(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).collect() == []
    silent = prefix_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r[c] for c in COLUMNS) for r in silent] == walked([], [2, 4])
    one = [(1, None, None, None, None, None)]
    assert sorted(tuple(r[c] for c in COLUMNS) for r in prefix_trie(spark.createDataFrame(one, SCHEMA)).collect()) == walked(one)
