"""The prefix trie against one built in memory, node by node."""

from __future__ import annotations

import hashlib
import random

import pytest

from keyloom.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(convs):
    """``convs`` maps each id to its turns ``(role, text)``."""
    members = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        longer = {n[:-1] for n in members if n}
        ends = sorted(c for c in own if len(convs[c]) == len(node))
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(n[:-1] == node for n in members if n), sum(n not in longer for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("max_cells", [1 << 26, 64])
def test_matches_brute_force(spark, max_cells):
    rnd = random.Random(5)
    convs = {i - 40: [(rnd.choice(["user", "", "assistant"]), rnd.choice(["", "é日", "hello", "x" * 50]))
                      for _ in range(rnd.randint(0, 5))] for i in range(160)}
    convs |= {500 + i: [("user", "same")] * 7 for i in range(60)}  # made-up copies
    convs |= {900 + i: [("user", f"own {i}"), ("assistant", "yes"), ("user", "")] for i in range(60)}
    rows = [(c, None if d == 0 else d, role or None, text or None, "x")
            for c, turns in convs.items() for d, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "x"))
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = prefix_trie(turns, ids, max_cells)
    assert got.columns == COLUMNS
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(convs)


def test_repeated_rows_are_turns_of_their_own(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")] * 3, "conv_id long, turn long, role string, text string")
    assert sorted(r.depth for r in prefix_trie(turns).collect()) == [0, 1, 2, 3]
    assert prefix_trie(turns.limit(0)).count() == 0
