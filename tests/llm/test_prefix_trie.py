"""The conversation trie against one built turn by turn; all chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from roastline.llm.prefix_trie import SlotTable, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(totals[c][0] for c in children[node]) or 1, own + sum(totals[c][1] for c in children[node]))
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *totals[n],
                    hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items()), key=str)


def _found(spark, conversations, **how):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    members = spark.createDataFrame([(c,) for c in [*conversations, *conversations, None]], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), members, **how).collect()), key=str)


@pytest.mark.parametrize("largest_branch", [1, 8, 1 << 16])
def test_trie_equals_one_built_by_hand(spark, largest_branch):
    rng = random.Random(largest_branch)
    conversations = {i * 7: [("u", rng.choice(["é", "bb", "", "c c"])) for _ in range(rng.choice([0, 1, 2, 3, 3, 4, 9]))] for i in range(250)}
    conversations |= {2000 + i: [("system", "You are kind"), ("u", "hi")] for i in range(120)}
    conversations[5000] = [("u", f"turn {i}") for i in range(300)]
    assert _found(spark, conversations, largest_branch=largest_branch) == _trie(conversations)


def test_turns_that_come_in_many_batches(spark):
    conversations = {i: [("u", str(j % 3)) for j in range(i % 23)] for i in range(60)} | {99: [("u", str(j % 3)) for j in range(90)]}
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert _found(spark, conversations) == _trie(conversations)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(1, 1, "u", "b", None), (1, None, "u", "a", None), (1, 1, "u", "b", None), (2, 0, None, None, None), (3, 0, "", "", None), (None, 0, "u", "a", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    expected = _trie({1: [("u", "a"), ("u", "b"), ("u", "b")], 2: [("", "")], 3: [("", "")]})
    assert sorted((tuple(r) for r in prefix_trie(turns).collect()), key=str) == expected
    assert prefix_trie(turns.limit(0)).collect() == [] == prefix_trie(turns.limit(0), turns.select("conv_id").limit(0)).collect()


def test_slots_are_minimal_and_checked():
    rng = np.random.default_rng(4)
    a, b = rng.integers(-2**62, 2**62, (2, 5000))
    a[:50], b[50:90] = a[0], b[50]
    table = SlotTable(a, b)
    assert sorted(table.slots) == list(range(5000))
    assert (table.find(a, b) == table.slots).all() and (table.find(b, a) == -1).all()
