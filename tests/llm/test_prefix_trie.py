"""The prefix trie against a dictionary of prefixes, on small conversations made up for these tests."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pillbox.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def rebuilt(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    result = {}
    for c, own in turns.items():
        lent = zlib.crc32(str(c).encode()) % 9
        result[c] = turns.get(c - c % 5, [])[:lent] + own[lent:]
    return result


def trie(conversations):
    """Every node by walking all prefixes; texts count in UTF-8 bytes."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, who in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(who) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(who), len(node), min(members[node[:-1]]) if node else -1, len(who), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(who) if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, who in members.items())


def nodes(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in df.collect())


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(11)
    rows = [(c, t, "user" if t % 2 else "bot", ["a", "bé", "c c"][pick.integers(3)], "x")
            for c in range(160) for t in range(pick.integers(1, 12)) if c % 35 != 5]
    rows += [(200 + c, t, "user", "same", "x") for c in range(80) for t in range(9)]  # equal conversations
    rows += [(300 + c, t, "user", f"{t}" if t < 30 or c < 3 else f"{c}", "x") for c in range(6) for t in range(20 + 7 * c)]
    odd = [(7, None, None, None, None), (7, 2, "user", "a", "x"), (7, 2, "user", "b", "x"), (401, 0, "", "", "x"), (None, 1, "user", "a", "x")]
    return rows + odd + rows[:4]


@pytest.mark.parametrize(("chunk", "block"), [(64, 8192), (4, 16), (3, 1)])
def test_trie_equals_a_dictionary_of_prefixes(spark, rows, chunk, block):
    # Texts of a tie follow their digest, so the tied turns of conversation 7 are told apart by role here.
    rows = [(c, t, "zz" if (c, t, text) == (7, 2, "b") else role, text, x) for c, t, role, text, x in rows]
    turns = prefix_trie.number_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert nodes(prefix_trie.prefix_trie(prefix_trie.lend_openings(turns), chunk, block)) == trie(rebuilt(rows))


def test_no_conversations(spark):
    turns = prefix_trie.number_turns(spark.createDataFrame([], SCHEMA))
    assert prefix_trie.prefix_trie(prefix_trie.lend_openings(turns)).count() == 0
