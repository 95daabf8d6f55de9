"""The tree of conversations against one built turn by turn.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from ledgerlens.llm import prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = {path: [p for p in members if len(p) > len(path) and p[:len(path)] == path] for path in members}
    found = set()
    for path, convs in members.items():
        subtree = [path, *below[path]]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        found.add((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs),
                   sum(len(p) == len(path) + 1 for p in below[path]), sum(not below[p] for p in subtree),
                   sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in subtree if p), hashlib.sha256(ends.encode()).hexdigest()))
    return found


def made_up(seed: int, many: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations that branch at every depth, copies of one of them, empty ones, and one with many turns."""
    rng = random.Random(seed)
    turns = [("user", "hé"), ("assistant", "yes"), ("", ""), ("user:1", ":x"), ("user", "1:x"), ("user", "long " * 50)]
    found = {k - 20: rng.choices(turns, k=rng.randint(0, 6)) for k in range(many)}
    found |= {1_000 + k: [("user", "same"), ("assistant", "same")] for k in range(many // 3)}
    return found | {5_000: turns * 40}


@pytest.mark.parametrize("shard", [prefix_tree.SHARD, 25, 1])
def test_equals_brute_force(spark, shard):
    conversations = made_up(shard, 150)
    rows = [(c, [{"role": r, "text": t} for r, t in turns], 7) for c, turns in conversations.items()] + [(None, [], 7)]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>, node int").repartition(4)
    found = prefix_tree.prefix_tree(table, shard)
    assert found.columns == COLUMNS
    assert {tuple(r) for r in found.collect()} == brute_force(conversations)


def test_conversations_of_rows(spark):
    rows = [(1, 2, "user", "b", 0), (1, None, None, None, 0), (1, 1, "user", "a", 0), (1, 1, "user", "a", 0), (None, 1, "user", "lost", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns int")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_tree.conversations_of(table).collect()}
    assert found == {1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]}


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")
    assert prefix_tree.prefix_tree(table).count() == 0
