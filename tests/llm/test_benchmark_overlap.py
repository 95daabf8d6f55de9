"""Documents with benchmark items are found, others are not."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import words
from ledgerlens.llm import benchmark_overlap
from ledgerlens.llm.benchmark_overlap import Items, simhash


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(1, words(201, 20)), (2, words(202, 40)), (3, "tiny item"), (4, None), (5, " .. "), (6, words(202, 40)), (7, words(207, 25))]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("block", [5_000, 2])
def test_overlap(spark, benchmark, monkeypatch, block):
    monkeypatch.setattr(benchmark_overlap, "BLOCK_ITEMS", block)
    edited = words(202, 40).split()
    edited[0] = "changed"
    docs = {
        0: None, 1: "", 2: words(201, 20), 3: f"{words(5, 300)}\n{words(201, 20).replace("a", "A")}, {words(6, 30_000)}",
        4: f"{words(8, 9)} {' '.join(edited)} {words(9, 9)}", 5: "a Tiny, ITEM!", 6: words(11, 500), 7: " ".join(words(207, 25).split()[:12]),
        8: ("A " + words(201, 20).replace(" ", "; ") + " b")}
    rows = spark.createDataFrame([(k, t, 1) for k, t in docs.items()], "doc_id long, text string, item_id int")
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlap.benchmark_overlap(rows, benchmark).collect()}
    assert found.keys() == {(2, 1), (3, 1), (4, 2), (4, 6), (5, 3), (8, 1)}
    assert found[3, 1].similarity == 1 and found[3, 1].first_word == 300
    assert 0.8 <= found[4, 2].similarity < 1


def test_index_finds_every_fingerprint_within_the_radius():
    rng = np.random.default_rng(4)
    index = Items(5, [(k, rng.integers(0, 2**63, 30).astype(np.uint64)) for k in range(40)], 23)
    for k in range(40):
        for flips in (0, 8, 16, 23, 24):
            bits = np.unpackbits(index.prints[k])
            bits[rng.choice(64, flips, replace=False)] ^= 1
            assert (k in index.within_radius(np.packbits(bits))) == (flips <= 23)
    assert simhash(np.array([5], np.uint64)).tobytes() == np.array([5], np.uint64).tobytes()


def test_empty_tables(no_docs, docs, benchmark):
    assert benchmark_overlap.benchmark_overlap(no_docs, benchmark).count() == 0
    assert benchmark_overlap.benchmark_overlap(docs, benchmark.where("item_id < 0")).count() == 0
