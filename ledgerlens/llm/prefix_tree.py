"""The tree that conversations with the same first turns form, and what sharing those turns saves.

Conversations are sorted by their turns and dealt to tasks by range.  A task cuts its range into shards of
bounded size and builds a ternary search tree of each: turns get numbers from the shard's dictionary, and
the median conversation goes in first, so that the turns below a node form a balanced search tree.
Only the first and the last conversation of a shard can share nodes with its neighbours.  Their nodes stay open,
and one last task joins them, two paths for each shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.steps import store
from ledgerlens.operators.dimensions import broadcast_if_small

#: Turns and conversations of a shard; a longer conversation is a shard of its own.
SHARD = 100_000
#: Bytes of the digest that stands for a turn.
DIGEST = 16

_COLUMNS = [
    ("conv_id", "long", pa.int64()), ("depth", "long", pa.int64()), ("parent_conv_id", "long", pa.int64()), ("n_convs", "long", pa.int64()),
    ("n_children", "long", pa.int64()), ("n_leaves", "long", pa.int64()), ("saved_tokens", "long", pa.int64()), ("ends_sha256", "string", pa.string()),
    # Of nodes below an open one, and of open nodes: what they are joined by.
    ("parent", "binary", pa.binary()), ("node", "binary", pa.binary()), ("part", "int", pa.int32()), ("place", "long", pa.int64()),
    ("size", "long", pa.int64()), ("ends", "binary", pa.binary()),
]
SCHEMA = ", ".join(f"{name} {kind}" for name, kind, _ in _COLUMNS)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], t) for n, _, t in _COLUMNS], [n for n, _, _ in _COLUMNS])


def conversations_of(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` (role, text) from rows of conv_id, turn, role and text.

    Turns go by ``turn``, null first, then by role and text.  Null roles and texts are empty, repeated rows are
    repeated turns, rows without a conv_id are left out, and other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    found = turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return found.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


class SearchTree:
    """A ternary search tree over sequences of numbers; node 0 is the empty sequence."""

    def __init__(self):
        self.key, self.parent, self.depth = [-1], [-1], [0]
        self.low, self.high, self.below = [-1], [-1], [-1]

    def _add(self, key: int, parent: int) -> int:
        self.key.append(key)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.low, self.high, self.below):
            links.append(-1)
        return len(self.key) - 1

    def insert(self, keys: list[int]) -> list[int]:
        """Add a sequence and return its nodes, from the root on."""
        path = [0]
        for key in keys:
            above, links, at = path[-1], self.below, path[-1]
            while links[at] >= 0:
                at = links[at]
                if self.key[at] == key:
                    break
                links = self.low if key < self.key[at] else self.high
            else:
                links[at] = self._add(key, above)
                at = links[at]
            path.append(at)
        return path


def medians_first(many: int) -> Iterator[int]:
    """0 to ``many`` - 1, the middle one before those on both sides of it."""
    ranges = [(0, many)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def shard_nodes(paths: list[tuple[bytes, list[int]]], ids: list[list[int]], part: int, place: int) -> list[dict]:
    """The nodes of one shard: different ``paths`` in order (digests and text sizes of the turns), with the conversations of each."""
    numbers: dict[bytes, int] = {}
    tree, nodes = SearchTree(), [[]] * len(paths)
    for k in medians_first(len(paths)):
        path = paths[k][0]
        nodes[k] = tree.insert([numbers.setdefault(path[at:at + DIGEST], len(numbers)) for at in range(0, len(path), DIGEST)])
    many = len(tree.key)
    size, members, least, ends = [0] * many, [0] * many, [None] * many, [b""] * many
    children, leaves, saved, names = [0] * many, [0] * many, [0] * many, {}
    for own, (_, sizes), convs in zip(nodes, paths, ids):
        for node, length in zip(own[1:], sizes):
            size[node] = length
        members[own[-1]], least[own[-1]], ends[own[-1]] = len(convs), min(convs), ",".join(map(str, convs)).encode()
    for k in (0, -1):
        digest = hashlib.md5(usedforsecurity=False)
        names[0] = digest.digest()
        for depth, node in enumerate(nodes[k][1:]):
            digest.update(paths[k][0][depth * DIGEST:(depth + 1) * DIGEST])
            names[node] = digest.copy().digest()
    for node in range(many - 1, 0, -1):  # those below a node have higher numbers
        above = tree.parent[node]
        members[above] += members[node]
        least[above] = least[node] if least[above] is None else min(least[above], least[node])
        if node not in names:
            children[above] += 1
            leaves[above] += leaves[node] or 1
            saved[node] += (members[node] - 1) * size[node]
            saved[above] += saved[node]
    rows = []
    for node in dict.fromkeys([*nodes[0], *nodes[-1], *range(many)]):
        row = {"conv_id": least[node], "depth": tree.depth[node], "n_convs": members[node], "n_children": children[node],
               "n_leaves": leaves[node], "saved_tokens": saved[node], "parent": names.get(tree.parent[node])}
        if node in names:
            row |= {"node": names[node], "part": part, "place": place + len(rows), "size": size[node], "ends": ends[node]}
        else:
            row |= {"n_leaves": leaves[node] or 1, "ends_sha256": hashlib.sha256(ends[node]).hexdigest()}
            if row["parent"] is None:
                row["parent_conv_id"] = least[tree.parent[node]]
        rows.append(row)
    return rows


def _shards(batches: Iterator[pa.RecordBatch], shard: int) -> Iterator[pa.RecordBatch]:
    part, place, held = TaskContext.get().partitionId(), 0, 0
    paths: list[tuple[bytes, list[int]]] = []
    ids: list[list[int]] = []
    for batch in batches:
        for conv_id, path, sizes in zip(*(column.to_pylist() for column in batch.columns)):
            if held and held + len(sizes) >= shard:
                rows = shard_nodes(paths, ids, part, place)
                yield from (_batch(rows[at:at + 10_000]) for at in range(0, len(rows), 10_000))
                place, held, paths, ids = place + len(rows), 0, [], []
            if not paths or paths[-1][0] != path:
                paths.append((path, sizes))
                ids.append([])
                held += len(sizes)
            ids[-1].append(conv_id)
            held += 1
    if paths:
        rows = shard_nodes(paths, ids, part, place)
        yield from (_batch(rows[at:at + 10_000]) for at in range(0, len(rows), 10_000))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the open nodes of all shards, which come in order; only the nodes of one path are held."""
    path: list[dict] = []
    done: list[dict] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
            node["n_leaves"] = node["n_leaves"] or 1
            node["ends_sha256"] = node.pop("hash").hexdigest()
            if path:
                path[-1]["n_children"] += 1
                path[-1]["n_leaves"] += node["n_leaves"]
                path[-1]["saved_tokens"] += node["saved_tokens"]
            done.append(node)

    for batch in batches:
        for row in batch.to_pylist():
            ends, depth = row.pop("ends"), row["depth"]
            if len(path) > depth and path[depth]["node"] == row["node"]:
                node = path[depth]
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += row[name]
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
            else:
                close(depth)
                node = row | {"hash": hashlib.sha256(), "any": False}
                path.append(node)
            if ends:
                node["hash"].update(b"," + ends if node["any"] else ends)
                node["any"] = True
        if done:
            yield _batch(done)
            done.clear()
    close(0)
    if done:
        yield _batch(done)


def prefix_tree(conversations: DataFrame, shard: int = SHARD) -> DataFrame:
    """The nodes of the tree of ``conversations`` (conv_id, turns of role and text; see ``conversations_of``).

    A node stands for all conversations that begin with the same turns, and the root for all of them.  It is named by its
    depth and ``conv_id``, the smallest of its conversations.  ``n_leaves`` counts the nodes without children from it down,
    ``saved_tokens`` the bytes of text that are stored once instead of once per conversation, and ``ends_sha256`` is the
    digest of the ids of the conversations that end there.  Conversations without turns belong to the root alone, repeated
    rows count as often as they occur, rows without a conv_id are left out, and an empty table has no nodes.
    A task holds about ``shard`` turns and conversations at a time.
    """
    turn = lambda t: F.md5(F.concat_ws(":", F.octet_length(t["role"]).cast("string"), t["role"], t["text"]).cast("binary"))
    ordered = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", turn), "")).alias("path"),
        F.transform("turns", lambda t: F.octet_length(t["text"])).alias("sizes"),
    ).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = store(ordered.mapInArrow(lambda batches: _shards(batches, shard), SCHEMA), "prefix-shards")
    opened = nodes.where("node IS NOT NULL").repartition(1).sortWithinPartitions("part", "place")
    opened = store(opened.mapInArrow(_joined, SCHEMA), "prefix-borders")
    done = nodes.where("node IS NULL")
    above = broadcast_if_small(opened.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    below = done.where("parent IS NOT NULL").unionByName(opened.where("parent IS NOT NULL")).drop("parent_conv_id").join(above, "parent")
    every = done.where("parent IS NULL").unionByName(opened.where("parent IS NULL")).unionByName(below)
    return every.select([name for name, _, _ in _COLUMNS[:8]])
