"""The prefix trie of conversations against one built from nested dictionaries."""

from __future__ import annotations

import random

import pytest

from lakeprofile.llm import prefix_trie
from lakeprofile.llm.prefix_trie import RadixNode, sequence_node, turn_sequences

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node as (smallest member, depth, parent's smallest member, members, children, leaves, saved bytes)."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)

    def below(node: tuple) -> list[tuple]:
        return [other for other in members if other[: len(node)] == node]

    def row(node: tuple) -> tuple:
        subtree = below(node)
        children = {depth: [x for x in subtree if len(x) == depth] for depth in {len(x) for x in subtree}}
        leaves = sum(len(below(x)) == 1 for x in subtree)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in subtree if x)
        parent = min(members[node[:-1]]) if node else None
        return min(members[node]), len(node), parent, len(members[node]), len(children.get(len(node) + 1, [])), leaves, saved

    return {row(node) for node in members}


def found_trie(sequences, **options) -> list[tuple]:
    nodes = prefix_trie.prefix_trie(sequences, **options)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    return [tuple(r) for r in nodes.select(columns).collect()]


@pytest.mark.parametrize("block", [10, 10_000])
def test_equals_plain_trie_whatever_the_blocks(spark, block):
    choice = random.Random(7)
    # Made-up turns; some conversations repeat others or begin with them.
    conversations = {i: [(choice.choice("ab"), choice.choice(["", "é", "xyz"])) for _ in range(choice.randrange(1, 5))] for i in range(60)}
    conversations |= {60 + i: conversations[3] for i in range(20)}
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    choice.shuffle(rows)
    found = found_trie(turn_sequences(spark.createDataFrame(rows, TURNS)), block=block)
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, "a"), (1, 0, "user", None), (2, 0, "", "a"), (2, 5, "user", ""), (None, 1, "user", "lost"), (3, 1, "", "b"), (3, 1, "", "b")]
    found = found_trie(turn_sequences(spark.createDataFrame(rows, TURNS)))
    assert set(found) == {(1, 0, None, 3, 2, 2, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 2, 0, 1, 0), (3, 1, 1, 1, 1, 1, 0), (3, 2, 3, 1, 0, 1, 0)}


def test_conversations_without_turns_end_at_the_root(spark):
    empty = turn_sequences(spark.createDataFrame([], TURNS))
    assert found_trie(empty) == []
    turnless = spark.createDataFrame([(4, []), (5, [])], empty.schema)
    assert found_trie(turnless) == [(4, 0, None, 2, 0, 1, 0)]


def test_sequences_lead_to_their_nodes(spark):
    sequences = turn_sequences(spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "bot", "yes"), (2, 0, "user", "hi")], TURNS))
    ends = {r.conv_id: bytes(r.node) for r in sequences.select("conv_id", sequence_node("turns").alias("node")).collect()}
    nodes = {bytes(r.node_id): (r.depth, r.n_convs) for r in prefix_trie.prefix_trie(sequences).collect()}
    assert nodes[ends[1]] == (2, 1) and nodes[ends[2]] == (1, 2)


@pytest.mark.parametrize("n", [4, 16, 17, 48, 49, 256])
def test_radix_nodes_grow_through_their_layouts(n):
    tree = RadixNode(b"")
    keys = [bytes([i, i ^ 1, 7]) for i in range(n)] + [bytes([i, i ^ 1, 8, 9]) for i in range(n)] + [bytes([0, 1])]
    for key in keys:
        tree.insert(key, key)
    found, stack = [], [(b"", tree)]
    while stack:
        above, node = stack.pop()
        if node.value is not None:
            assert above + node.path == node.value
            found.append(node.value)
        stack.extend((above + node.path, child) for child in node.children if child is not None)
    assert sorted(found) == sorted(keys)
    assert (tree.keys is None, tree.keys is not None and len(tree.keys) == 256) == (n > 48, 16 < n <= 48)
