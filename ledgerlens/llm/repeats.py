"""Settle which windows of a text an earlier document holds, once the shared seeds are known.

Used for windows of words and of bytes.  A run (see ``ranges``) whose whole reach is also in
an earlier document is settled at once.  Where documents share a seed but not the whole
reach, the run is taken apart and its windows are compared one by one.  No pairs of
documents are formed: each key only meets the least document that has it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.inputs import text_steps
from ledgerlens.llm.ranges import Runs, Sequence, spread
from ledgerlens.llm.steps import discard, store

#: Turns the bytes and borders of some texts into symbols and the texts' borders among them.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

RUN_SCHEMA = "seed long, reach long, doc_id long, first long, windows long"

#: Bits of a place that count within a text.  Those above tell texts with an equal doc_id apart.
WITHIN = 40


def repeated_ids(docs: DataFrame) -> bool:
    """Whether several rows have one doc_id; only then do places need marks, which compress badly."""
    return not docs.groupBy("doc_id").count().where("count > 1").isEmpty()


def marks(content: np.ndarray, borders: np.ndarray, needed: bool) -> np.ndarray:
    """What the places of each text are marked with."""
    if not needed:
        return np.zeros(len(borders) - 1, np.int64)
    data = memoryview(np.ascontiguousarray(content))
    return np.array([zlib.crc32(data[a:b]) >> 9 for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())], np.int64) << WITHIN


def own_runs(text: bytes, runs: pa.StructArray, needed: bool) -> tuple[np.ndarray, np.ndarray]:
    """First windows and sizes of the ``runs`` that belong to this text of its doc_id."""
    first, many = (runs.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    own = first >> WITHIN == (zlib.crc32(text) >> 9 if needed else 0)
    return first[own] & ((1 << WITHIN) - 1), many[own]


def run_rows(sequence: Sequence, runs: Runs, ids: np.ndarray, borders: np.ndarray, length: int, marked: np.ndarray) -> pa.RecordBatch:
    """A row per run: seed, reach (fingerprint of all its windows cover), doc_id, first window in the text (marked), how many."""
    text = np.searchsorted(borders, runs.first, side="right") - 1
    reach = sequence.between(runs.first, runs.first + runs.windows + length - 1)
    columns = (runs.seed.view(np.int64), reach.view(np.int64), ids[text], runs.first - borders[text] + marked[text], runs.windows)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seed", "reach", "doc_id", "first", "windows"])


def steps_with_lists(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The steps of a batch (id, text, list), each with the sizes of its lists and their values, joined."""
    lists = batch.column(2)
    sizes = np.fromiter((len(r) if r.is_valid else 0 for r in lists), np.int64, len(lists))
    borders, flat, row = np.append(0, np.cumsum(sizes)), lists.flatten(), 0
    for ids, content, texts in text_steps(batch.column(0), batch.column(1)):
        start, end = borders[row], borders[row + len(ids)]
        yield ids, content, texts, sizes[row:row + len(ids)], flat.slice(start, end - start)
        row += len(ids)


def _windows(docs: DataFrame, length: int, symbols_of: Symbols, needed: bool) -> DataFrame:
    """Each window of the ``runs`` of ``docs``: fingerprint, doc_id, first word, and whether it is known to be a repeat.

    Windows that a batch holds several times are settled here, so that later no
    fingerprint has more rows than there are batches.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for ids, content, borders, sizes, runs in steps_with_lists(batch):
                first, many = (runs.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                marked = marks(content, borders, needed)
                symbols, borders = symbols_of(content, borders)
                text = np.repeat(np.arange(len(ids)), sizes)
                own = first >> WITHIN == marked[text] >> WITHIN
                text, many = text[own], many[own]
                at = spread(borders[text] + first[own] - marked[text], many)
                text = np.repeat(text, many)
                found.append((Sequence(symbols).between(at, at + length).view(np.int64), ids[text], at - borders[text] + marked[text]))
            key, doc, first = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
            order = np.lexsort((doc, key))
            key, doc, first = key[order], doc[order], first[order]
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            known = doc > doc[new][np.cumsum(new) - 1] if len(key) else new
            key = np.where(known, doc * 1_000_003 + first, key)
            for part in np.array_split(np.arange(len(key)), len(key) // 1_000_000 + 1):
                yield pa.RecordBatch.from_arrays([pa.array(c[part]) for c in (key, doc, first, known)], names)

    names = ["window", "doc_id", "first", "repeat"]
    return docs.mapInArrow(work, "window long, doc_id long, first long, repeat boolean")


def settle(found: DataFrame, docs: DataFrame, length: int, symbols_of: Symbols, needed: bool) -> DataFrame:
    """Runs of windows (doc_id, first, windows) that also start in a document with a smaller doc_id.

    ``found`` is a stored table of the runs whose seed several documents share; it is
    deleted when it is no longer needed.  ``needed``: whether places are marked (see ``repeated_ids``).
    """
    source = found.groupBy("seed", "reach").agg(F.min("doc_id").alias("source"))
    varied = source.groupBy("seed").agg(F.min("source").alias("least"), F.max("source").alias("most")).where("least < most")
    source = source.join(varied.select("seed", F.lit(True).alias("varied")), "seed", "left")
    runs = found.join(source, ["seed", "reach"]).where("doc_id > source OR varied")
    runs = store(runs.select("doc_id", "first", "windows", (F.col("doc_id") > F.col("source")).alias("whole")), "runs")
    discard(found)

    open_runs = runs.where("NOT whole").groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
    windows = _windows(docs.join(open_runs, "doc_id"), length, symbols_of, needed)
    least = F.min("doc_id").over(Window.partitionBy("window"))
    windows = windows.withColumn("repeat", F.col("repeat") | (F.col("doc_id") > least)).where("repeat")
    result = runs.where("whole").select("doc_id", "first", "windows").union(
        windows.select("doc_id", "first", F.lit(1).cast("long").alias("windows")))
    result = store(result, "repeats")
    discard(runs)
    return result
