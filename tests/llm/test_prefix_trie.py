"""The tree of shared beginnings equals one built by comparing whole conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from batchlens.llm import prefix_trie as module
from batchlens.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn long, role string, text string, path string, node long"


def tree_by_hand(conversations):
    """Rows for a dict from conversation id to its list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        childless = [x for x in below if not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(x) == len(node) + 1 for x in below), len(childless),
                     sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def turn_rows(conversations):
    return [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def random_conversations(seed, n=160):
    """Made-up turns: few texts, so beginnings are shared; copies of one conversation; one long one."""
    draw = random.Random(seed)
    found = {c: [(draw.choice("ab"), draw.choice(["x", "yy", "", "zzz 漢字"])) for _ in range(draw.randint(1, 6))]
             for c in draw.sample(range(-50, 5000), n)}
    same = [("a", "x"), ("b", "yy"), ("a", "same again")]
    found |= {10_000 + c: same for c in range(n // 2)}
    return found | {20_000: same + [("b", str(i)) for i in range(40)], 20_001: same + [("b", str(i)) for i in range(39)]}


@pytest.mark.parametrize("samples,turns,ids", [(16, 256, 10_000), (1, 2, 3), (3, 256, 1)])
def test_equals_a_tree_built_by_hand(spark, monkeypatch, samples, turns, ids):
    monkeypatch.setattr(module, "SAMPLES", samples)
    monkeypatch.setattr(module, "SPLITTER_TURNS", turns)
    monkeypatch.setattr(module, "IDS_AT_ONCE", ids)
    conversations = random_conversations(samples)
    df = spark.createDataFrame(turn_rows(conversations), SCHEMA).repartition(4)
    got = prefix_trie(df)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == tree_by_hand(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "u", "first"), (1, 2, None, "second"), (1, 3, "u", None), (2, 1, "u", "first"), (2, 1, "u", "first"),
            (None, 1, "u", "lost"), (3, None, None, None), (4, 5, "ab", "c"), (5, 5, "a", "bc")]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    listed = spark.createDataFrame([(1,), (6,), (7,), (None,)], "conv_id long")
    expected = {1: [("u", "first"), ("", "second"), ("u", "")], 2: [("u", "first")] * 2, 3: [("", "")],
                4: [("ab", "c")], 5: [("a", "bc")], 6: [], 7: []}
    assert sorted(map(tuple, prefix_trie(df, listed).collect()), key=str) == tree_by_hand(expected)


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
