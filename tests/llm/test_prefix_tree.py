"""The prefix tree against a plain walk over every opening of every conversation."""

from __future__ import annotations

import hashlib

import pytest

from pagelake.llm.prefix_tree import prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
TURNS = "conv_id long, turn long, role string, text string, key string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """``conversations`` maps ids to turns (role, text) in order."""
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def leaves(node):
        return sum(map(leaves, children[node])) if children[node] else 1

    def saved(node):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return own + sum(map(saved, children[node]))

    rows = set()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add(
            (min(ids), len(node), parent, len(ids), len(children[node]), leaves(node), saved(node), hashlib.sha256(ends.encode()).hexdigest())
        )
    return rows


def built(frame) -> set[tuple]:
    rows = [tuple(r) for r in frame.select(*COLUMNS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


# Made-up chat turns: openings shared by some, copies, one that ends inside another.
CHATS = {
    3: [("user", "hi"), ("assistant", "hello"), ("user", "é?")],
    4: [("user", "hi"), ("assistant", "hello")],
    5: [("user", "hi"), ("assistant", "hello")],
    10: [("user", "hi"), ("assistant", "no"), ("user", "x"), ("assistant", "y")],
    2: [("user", "hi"), ("assistant", "no"), ("user", "z")],
    11: [("system", "hi")],
    12: [("", "")],
    2000: [("user", "hi"), ("assistant", "hello")],
}


def test_tree_of_small_conversations(spark):
    rows = [(c, None if not t else t, role or None, text or None, "x") for c, turns in CHATS.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "hi", "x")], TURNS)
    assert built(prefix_tree(turns)) == plain_tree(CHATS)


def test_conversations_without_turns_end_at_the_root(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", "x"), (1, 1, "user", "a", "x")], TURNS)
    ids = spark.createDataFrame([(1,), (0,), (7,), (7,)], "conv_id long")
    assert built(prefix_tree(turns, ids)) == plain_tree({1: [("user", "a")] * 2, 0: [], 7: []})


def test_repeated_rows_are_turns_of_their_own(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", "x")] * 3, TURNS)
    assert built(prefix_tree(turns)) == plain_tree({1: [("user", "a")] * 3})


@pytest.mark.parametrize("ids", [False, True])
def test_no_conversations(spark, ids):
    none = spark.createDataFrame([], TURNS)
    assert prefix_tree(none, none.select("conv_id") if ids else None).count() == 0


def test_one_long_conversation(spark):
    turns = spark.range(20000).selectExpr("5L as conv_id", "id as turn", "'user' as role", "repeat('b', int(id % 3)) as text")
    out = prefix_tree(turns)
    assert out.count() == 20001
    assert out.filter("n_children = 0").count() == 1
