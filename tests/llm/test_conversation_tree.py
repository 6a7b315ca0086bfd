"""The prefix tree of conversations against one built from nested dictionaries."""

import hashlib
import random

import pytest

from latewise.llm.conversation_tree import prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """The node rows for conversations given as lists of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    below = lambda node: [other for other in members if other[: len(node)] == node]
    rows = []
    for node, ids in members.items():
        subtree = below(node)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(o) == len(node) + 1 for o in subtree),
            sum(len(below(o)) == 1 for o in subtree), sum((len(members[o]) - 1) * len(o[-1][1]) for o in subtree if o),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def as_rows(tree) -> list[tuple]:
    return sorted((tuple(row[name] for name in COLUMNS) for row in tree.collect()), key=repr)


@pytest.mark.parametrize("range_rows", [1, 3, 50_000])
def test_tree_equals_nested_prefixes(spark, range_rows):
    pick = random.Random(range_rows)
    conversations = {i: [("user", pick.choice(["hi", "é😀", ""])) for _ in range(pick.randint(0, 5))] for i in range(120)}
    conversations |= {i: [("user", "hi"), ("assistant", "yes"), ("user", "hi")] for i in range(200, 260)}
    rows = [(i, at, role, text or None, 1) for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "x", 1)], "conv_id long, turn int, role string, text string, depth int")
    every = spark.createDataFrame([(i,) for i in conversations], "conv_id int")
    assert as_rows(prefix_tree(turns, every, range_rows)) == sorted(expected_nodes(conversations), key=repr)


def test_missing_turn_numbers_come_first_and_empty_tables_have_no_nodes(spark):
    schema = "conv_id long, turn double, role string, text string"
    turns = spark.createDataFrame([(1, 0.0, "user", "b"), (1, None, None, None), (2, 3.0, "", "")], schema)
    assert as_rows(prefix_tree(turns)) == sorted(expected_nodes({1: [("", ""), ("user", "b")], 2: [("", "")]}), key=repr)
    assert prefix_tree(turns.where("false")).count() == 0
