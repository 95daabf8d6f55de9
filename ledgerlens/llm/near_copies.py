"""Near-copies by SimHash, found with vantage-point trees.

Equal fingerprints are merged first, so a group of copies counts once.  A small tree of
vantage points, built from a bounded sample, deals the distinct fingerprints over shards
by their Hamming distance to each point.  A fingerprint is at home in one shard and is
also looked up in every later shard that could hold one within the radius, by the
triangle inequality; so no pair is missed.  Each shard searches its own tree and passes
on at most one link for each fingerprint instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.inputs import read, texts_of
from ledgerlens.operators.components import components
from ledgerlens.session import shared_folder

#: Distinct fingerprints that one shard should hold.
SHARD = 200_000
#: Fingerprints from which the vantage points of the shards are chosen.
SAMPLE = 20_000
#: Points of a tree's leaf, which are compared one by one.
LEAF = 64
BLOCK = 1 << 15


def fingerprint(text: str, shingle: int = 3) -> bytes:
    """The 64-bit SimHash of a text's shingles of words, repeats included.

    A-Z are lower-cased and words end at ASCII white space.  A shorter text is one
    shingle; a text without words gives zero.
    """
    words = text.encode().lower().split()
    if not words:
        return bytes(8)
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    ones, total, digest = np.zeros(64, np.int64), len(words) - shingle + 1, xxhash.xxh64_digest
    for start in range(0, total, BLOCK):
        part = words[start:start + BLOCK + shingle - 1]
        hashes = b"".join([digest(b" ".join(s), 42) for s in zip(*(part[k:] for k in range(shingle)))])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > total).tobytes()


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long; null text has no words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = b"".join(fingerprint(text.as_py() or "", shingle) for text in batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(np.frombuffer(bits, ">i8").astype(np.int64))], ["doc_id", "bits"])

    return texts_of(docs).mapInArrow(work, "doc_id long, bits long")


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number it would count the absolute value


def shard_tree(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """Vantage point and median distance of each inner node, in heap order (children 2i+1 and 2i+2)."""
    nodes, parts = [], [sample]
    while len(nodes) < (1 << depth) - 1:
        part = parts[len(nodes)]
        point = part[0] if len(part) else np.int64(0)
        far = distance(part, point)
        middle = int(np.median(far)) if len(part) else 32
        nodes.append((int(point), middle))
        parts += [part[far <= middle][1:], part[far > middle]]
    return nodes


def deal(bits: np.ndarray, tree: list[tuple[int, int]], radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard: which fingerprints are at home there, and which only look there."""
    queue = [(0, np.arange(len(bits)), np.ones(len(bits), bool))]
    while queue:
        node, rows, home = queue.pop()
        if not len(rows):
            continue
        if node >= len(tree):
            yield node - len(tree), rows, home
            continue
        point, middle = tree[node]
        far = distance(bits[rows], np.int64(point)).astype(np.int64)
        near = far <= middle
        # The pair's other half looks from an earlier shard into a later one, so only the
        # far side is looked at across a border by rows at home on the near side, and rows
        # that are only looking go wherever the radius reaches.
        left = (near & home) | (~home & (far - radius <= middle))
        right = far + radius > middle
        queue += [(2 * node + 1, rows[left], home[left]), (2 * node + 2, rows[right], (home & ~near)[right])]


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def link_near(points: np.ndarray, looking: np.ndarray, radius: int) -> np.ndarray:
    """Group ``points`` and ``looking`` by links from either to ``points`` within ``radius``.

    Returns, for the points and then the looking ones, the first member of its group.
    Searching goes down a vantage-point tree for all at once and leaves out the branches
    that the triangle inequality rules out.
    """
    every = np.concatenate([points, looking])
    parent = np.arange(len(every))
    queue = [(np.arange(len(points)), np.arange(len(every)))]
    while queue:
        inside, asked = queue.pop()
        if not len(inside) or not len(asked):
            continue
        far = distance(points[inside], points[inside[len(inside) // 2]]) if len(inside) > LEAF else None
        if far is None or far.max() <= radius:  # so close together that no branch can be left out
            for start in range(0, len(inside), 1024):
                some = inside[start:start + 1024]
                for k in range(0, len(asked), 1 << 12):
                    left, right = np.nonzero(distance(every[asked[k:k + (1 << 12)], None], points[None, some]) <= radius)
                    a, b = asked[k:k + (1 << 12)][left], some[right]
                    while True:
                        a, b = parent[a], parent[b]
                        apart = a != b
                        if not apart.any():
                            break
                        a, b = a[apart], b[apart]
                        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                        parent = _roots(parent)
            continue
        middle = min(int(np.median(far)), int(far.max()) - 1)
        to = distance(every[asked], points[inside[len(inside) // 2]]).astype(np.int64)
        queue += [(inside[far <= middle], asked[to - radius <= middle]), (inside[far > middle], asked[to + radius > middle])]
    return _roots(parent)


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links that connect all fingerprints (``bits``, ``node``) within ``radius`` of each other."""
    total = distinct.count()
    depth = max(0, int(np.ceil(np.log2(max(1, total) / SHARD))))
    sample = [r["bits"] for r in distinct.select("bits").orderBy(F.xxhash64("bits")).limit(SAMPLE).collect()] if depth else []
    tree = shard_tree(np.array(sample, np.int64), depth)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy()
            for shard, rows, home in deal(bits, tree, radius):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), shard, np.int32)), pa.array(home), pa.array(bits[rows]), batch.column("node").take(pa.array(rows))],
                    ["shard", "home", "bits", "node"])

    def search(shard: pa.Table) -> pa.Table:
        home = shard.column("home").to_numpy()
        bits, node = (shard.column(c).to_numpy() for c in ("bits", "node"))
        order = np.concatenate([np.flatnonzero(home), np.flatnonzero(~home)])
        first = link_near(bits[home], bits[~home], radius)
        linked = first != np.arange(len(first))
        return pa.table({"a": node[order][linked], "b": node[order][first[linked]]})

    routed = distinct.select("bits", "node").mapInArrow(route, "shard int, home boolean, bits long, node long")
    return routed.groupBy("shard").applyInArrow(search, "a long, b long")


def near_copy_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id of the group.  Texts that are null, empty or without words all have the
    fingerprint zero and are linked like any other; an empty table gives no rows, and rows without a doc_id are left out.
    """
    shared_folder(docs.sparkSession)  # a local session gets its checkpoint folder here
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = components(near_links(distinct, radius))
    groups = distinct.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document: 3-word shingles, at most 2 differing bits."""
    return near_copy_groups(read(spark, folder, "documents"))
