"""Find documents that hold items of a benchmark, by SimHash over windows as long as the item.

A window can only resemble an item if they share a shingle, so windows are laid where a
shingle of an item occurs, aligned with the item and as long as it.  The SimHash of each
window is looked up in an index of the items' fingerprints: two fingerprints within the
radius agree in at least one of eight blocks up to an eighth of the radius, so looking up
all such blocks finds every one of them.  The items found are then compared exactly, by
weighted shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.inputs import read, text_steps, texts_of
from ledgerlens.llm.ranges import BYTES, Sequence, words

#: Items that are sent to the tasks together, at most so many and so many bytes; further ones take another pass.
BLOCK_ITEMS, BLOCK_BYTES = 5_000, 8_000_000

_byte = np.arange(256)
#: Words are runs of letters and digits; every byte of a non-ASCII character counts as a letter.
_INSIDE = np.array([chr(b).isalnum() or b > 127 for b in _byte])
_FOLDED = BYTES[np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte)]
_FILTER = 22


def _words(content: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return words(content, borders, _FOLDED, _INSIDE)


def simhash(shingles: np.ndarray) -> np.ndarray:
    """The fingerprint of weighted shingles, as eight bytes; a shingle weighs as often as it occurs."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles))


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity."""
    return (a & b).total() / (a | b).total()


class Items:
    """An index of benchmark items that have the same shingle length."""

    def __init__(self, shingle: int, rows: list[tuple[int, np.ndarray]], radius: int):
        self.shingle, self.radius = shingle, radius
        self.ids = [item for item, _ in rows]
        self.sizes = np.array([len(s) + shingle - 1 for _, s in rows])
        self.weights = [Counter(s.tolist()) for _, s in rows]
        self.prints = np.array([simhash(s) for _, s in rows])
        every = np.concatenate([s for _, s in rows])
        order = np.argsort(every, kind="stable")
        self.every = every[order]
        self.item = np.repeat(np.arange(len(rows)), [len(s) for _, s in rows])[order]
        self.place = np.concatenate([np.arange(len(s)) for _, s in rows])[order]
        self.seen = np.zeros(1 << _FILTER, bool)
        self.seen[every >> np.uint64(64 - _FILTER)] = True
        apart = np.bitwise_count(_byte.astype(np.uint8)[:, None, None] ^ self.prints[None])
        self.near = apart <= radius // 8  # by value, item and block

    def within_radius(self, fingerprint: np.ndarray) -> np.ndarray:
        found = np.flatnonzero(self.near[fingerprint, :, np.arange(8)].any(axis=0))
        return found[np.bitwise_count(self.prints[found] ^ fingerprint).sum(axis=1) <= self.radius]

    def matches(self, sequence: Sequence, borders: np.ndarray, least: float) -> Iterator[tuple[int, int, int, float]]:
        """(text, item, first word, similarity) of the windows that are similar enough."""
        shingles = sequence.each(self.shingle)
        hits = np.flatnonzero(self.seen[shingles >> np.uint64(64 - _FILTER)])
        low, high = (np.searchsorted(self.every, shingles[hits], side=s) for s in ("left", "right"))
        hits, low, many = hits[high > low], low[high > low], (high - low)[high > low]
        at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        hits = np.repeat(hits, many)
        text = np.searchsorted(borders, hits, side="right") - 1
        start = np.maximum(hits - self.place[at], borders[text])
        end = np.minimum(hits - self.place[at] + self.sizes[self.item[at]], borders[text + 1])
        windows = np.unique(np.stack([text, start, end], axis=1)[end - start >= self.shingle], axis=0)
        for text, start, end in windows.tolist():
            inside = shingles[start:end - self.shingle + 1]
            found = self.within_radius(simhash(inside))
            if len(found):
                weights = Counter(inside.tolist())
                for item in found.tolist():
                    if (alike := similarity(weights, self.weights[item])) >= least:
                        yield text, self.ids[item], start - int(borders[text]), alike


def index_items(rows: list[tuple[int, str]], shingle: int, radius: int) -> list[Items]:
    """Indexes of the items; an item of fewer words than a shingle is one shingle, one without words is left out."""
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item, text in rows:
        content = np.frombuffer(text.encode(), np.uint8)
        symbols, _ = _words(content, np.array([0, len(content)]))
        if len(symbols):
            length = min(shingle, len(symbols))
            by_length.setdefault(length, []).append((item, Sequence(symbols).each(length)))
    return [Items(length, some, radius) for length, some in by_length.items()]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    rows, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        rows.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if len(rows) == BLOCK_ITEMS or size > BLOCK_BYTES:
            yield rows
            rows, size = [], 0
    yield rows


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, least: float = 0.8, shingle: int = 5, radius: int = 23
) -> DataFrame:
    """The benchmark items (``item_id``, ``text``) that documents (``doc_id``, ``text``) hold, wholly or nearly.

    Returns doc_id, item_id, first_word (where the most similar window starts, in words)
    and similarity, a row for each document and item.  Case and punctuation don't count.
    Null texts and texts without words match nothing, empty tables give no rows, repeated
    documents are each reported, rows without a doc_id are left out, and other columns are ignored.  The benchmark is worked through
    in blocks of bounded size, one pass over the documents for each.
    """
    schema = "doc_id long, item_id long, first_word long, similarity double"

    def search(indexes: list[Items]) -> DataFrame:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for ids, content, borders in text_steps(batch.column(0), batch.column(1)):
                    symbols, borders = _words(content, borders)
                    sequence = Sequence(symbols)
                    for index in indexes:
                        for text, item, first, alike in index.matches(sequence, borders, least):
                            key = int(ids[text]), item
                            best[key] = max(best.get(key, (0.0, 0)), (alike, -first))
                rows = [(*key, -first, alike) for key, (alike, first) in best.items()]
                columns = zip(*rows) if rows else [()] * 4
                types = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "item_id", "first_word", "similarity"])

        return texts_of(docs).mapInArrow(work, schema)

    return reduce(DataFrame.union, [search(index_items(rows, shingle, radius)) for rows in _blocks(benchmark)])


def run_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and how similar it is."""
    return benchmark_overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
