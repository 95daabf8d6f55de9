"""SimHash groups equal a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from ledgerlens.llm import near_copies
from ledgerlens.operators.components import components


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    ones = [0] * 64
    for shingle in shingles:
        value = xxhash.xxh64_intdigest(shingle, 42)
        for bit in range(64):
            ones[bit] += value >> bit & 1
    return sum(1 << bit for bit, n in enumerate(ones) if 2 * n > len(shingles))


def groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    found = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


@pytest.mark.parametrize("shard", [200_000, 3])
def test_groups(docs, texts, monkeypatch, shard):
    monkeypatch.setattr(near_copies, "SHARD", shard)
    prints = {key: simhash(text) for key, text in texts.items()}
    expected = groups(prints, 2)
    rows = near_copies.near_copy_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {k: (f"{v:016x}", expected[k]) for k, v in prints.items()}
    assert len(set(expected.values())) < len(texts)


def test_shards_miss_no_pair():
    rng = np.random.default_rng(2)
    bits = rng.integers(-2**63, 2**63 - 1, 400)
    bits = np.unique(np.concatenate([bits, bits ^ (np.int64(1) << rng.integers(0, 64, 400)), bits[:50] ^ 5]))
    tree = near_copies.shard_tree(bits[::3], 4)
    found = set()
    for _, rows, home in near_copies.deal(bits, tree, 2):
        own, looking = rows[home], rows[~home]
        first = near_copies.link_near(bits[own], bits[looking], 2)
        every = np.concatenate([own, looking])
        found |= {(int(every[k]), int(every[f])) for k, f in enumerate(first) if k != f}
    near = {(a, b) for a in range(len(bits)) for b in range(a) if ((int(bits[a]) ^ int(bits[b])) & (1 << 64) - 1).bit_count() <= 2}
    parent = {k: k for k in range(len(bits))}

    def root(k: int) -> int:
        return k if parent[k] == k else root(parent[k])

    for a, b in found:
        parent[root(a)] = root(b)
    assert near and all(root(a) == root(b) for a, b in near)


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 140)}


def test_empty_table(no_docs):
    assert near_copies.near_copy_groups(no_docs).count() == 0
