"""The prefix trie against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from linkgauge.llm import prefix_trie
from linkgauge.llm.prefix_trie import numbered_turns

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int"


def by_hand(rows, more_ids=()):
    """All nodes of made-up turns, without equal turn numbers in a conversation."""
    turns = defaultdict(list, {c: [] for c in more_ids})
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    least = {n: min((c for c in ids if c is not None), default=None) for n, ids in members.items()}
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for n, ids in members.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += children[n] == 0
            saved[n[:d]] += (len(ids) - 1) * len(n[-1][1].split()) if n else 0
    found = Counter()
    for n, ids in members.items():
        ends = sorted((c for c in ids if len(paths[c]) == len(n)), key=lambda c: (c is not None, c or 0))
        digest = hashlib.sha256(",".join("" if c is None else str(c) for c in ends).encode()).hexdigest()
        found[least[n], len(n), least[n[:-1]] if n else None, len(ids), children[n], leaves[n], saved[n], digest] += 1
    return found


def branching(conversations, longest, seed=0):
    """Made-up conversations whose turns come from a few sentences, so that many start alike."""
    draw = random.Random(seed)
    return [(c - 5, k, draw.choice(["user", None]), draw.choice(["a b", "a  b\tc", None]) if k % 3 else "same", "x", 1)
            for c in range(conversations) for k in range(draw.randrange(longest + 1))]


@pytest.mark.parametrize("rows", [
    branching(60, 5), branching(12, 150, seed=1),
    [(1, k, "user", f"t{k // 9}", None, None) for k in range(700)] + [(2, k, "user", f"t{k // 9}", None, None) for k in range(300)],
    branching(5, 4, seed=2) + [(None, 1, "user", "same", None, None), (None, None, None, None, None, None), (9, 0, "user", "same", None, None)]])
def test_nodes_equal_those_built_by_hand(spark, rows, monkeypatch):
    monkeypatch.setattr(prefix_trie, "MANY_CHILDREN", 3)
    monkeypatch.setattr(prefix_trie, "LISTED_IDS", 4)
    ids = [1_000, 1_001, rows[0][0]]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert Counter(tuple(r) for r in found.collect()) == by_hand(rows, ids)


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "hi", None, None)] * 3 + [(2, 0, "user", "hi", None, None)]
    found = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (1, 3): 1}
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_a_conversation_over_many_tasks_is_numbered_through(spark):
    rows = [(1, k, "user", f"t{k}", None, None) for k in range(2_000)] + [(2, 5, "user", "x", None, None), (2, None, None, None, None, None)]
    places = {(r.conv_id, r.text): r.place for r in numbered_turns(spark.createDataFrame(rows, SCHEMA).repartition(9)).collect()}
    assert places == {(1, f"t{k}"): k + 1 for k in range(2_000)} | {(2, ""): 1, (2, "x"): 2}
