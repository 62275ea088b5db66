import hashlib
import random
from collections import defaultdict

import pytest

from rivulet.llm.prefix_tree import prefix_tree, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth int"


def tree(conversations):
    """The nodes of ``{conv_id: ((role, text), ...)}``, found by listing every beginning."""
    members, children, leaves, saved = (defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int))
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for start in members:
        if start:
            children[start[:-1]] += 1
    for start, ids in members.items():
        for depth in range(len(start) + 1):
            saved[start[:depth]] += (len(ids) - 1) * len(start[-1][1]) if start else 0
            leaves[start[:depth]] += start not in children
    nodes = []
    for start, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(start))
        nodes.append((min(ids), len(start), min(members[start[:-1]]) if start else None, len(ids), children.get(start, 0),
                      leaves[start], saved[start], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


@pytest.mark.parametrize("block", [250_000, 60])
def test_nodes_equal_those_of_listed_beginnings(spark, block):
    # Made-up turns: few different ones, so that conversations share and repeat beginnings.
    rnd = random.Random(block)
    conversations = {i: tuple((rnd.choice(["user", ""]), rnd.choice(["", "é", "hello"])) for _ in range(rnd.randint(1, 5)))
                     for i in rnd.sample(range(10_000), 300)}
    conversations |= {i: (("user", "again"),) * 2 for i in range(20_000, 20_150)}
    conversations[7] = tuple(("user", str(n)) for n in range(200))
    rows = [(i, n or None, role or None, text or None, "k", 1) for i, turns in conversations.items()
            for n, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    found = prefix_tree(turn_sequences(spark.createDataFrame(rows, SCHEMA)), block).collect()
    assert sorted(map(tuple, found), key=str) == tree(conversations)


def test_conversations_without_turns_are_members_of_the_root(spark):
    turns = "conv_id long, turns array<struct<digest binary, chars int>>"
    found = prefix_tree(spark.createDataFrame([(3, []), (2, [])], turns)).collect()
    assert list(map(tuple, found)) == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,3").hexdigest())]
    assert prefix_tree(spark.createDataFrame([], turns)).count() == 0


def test_turns_without_conversation_are_left_out(spark):
    rows = [(None, 0, "user", "a", None, None), (1, None, "user", "first", None, None), (1, 0, "user", "second!", None, None)]
    (found,) = turn_sequences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert found.conv_id == 1 and [t.chars for t in found.turns] == [5, 7]
