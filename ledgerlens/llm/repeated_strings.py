"""Remove strings of bytes that an earlier document holds too, by a radix sort of limited depth.

All windows of the threshold length are ordered only as far as needed to tell which are
equal, most significant digit first.  The first digit is the seed at a window's anchor (see
``ranges``); windows next to each other with one anchor stay together as a run.  Spark deals
the digits over partitions, each partition sorts its own, and digits of a single document
leave the sort there, which is most of a corpus.  The second digit is all that a run
covers, and only runs that still differ are taken apart for the last one, the whole window.
Groups that are equal through the last digit are exactly the repeated windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.inputs import read, text_steps, texts_of
from ledgerlens.llm.ranges import BYTES, Sequence, anchored_runs, mix, single_bytes
from ledgerlens.llm.repeats import RUN_SCHEMA, marks, own_runs, repeated_ids, run_rows, settle, steps_with_lists
from ledgerlens.llm.steps import discard, store

#: Length of the first digit, in parts of the window's length.  Shorter digits are fewer, longer ones tell more apart.
DIGIT = 0.4
#: Stands for the document of a row that only tells other batches of a digit.
NOBODY = -(1 << 63)


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where a new key starts, in sorted keys."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return new


def _several(digits: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which rows, sorted by digit and document, have a digit of several documents."""
    new = _starts(digits)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(digits)) - 1
    return (docs[at] != docs[last])[np.cumsum(new) - 1] if len(at) else new


def first_digits(docs: DataFrame, length: int) -> DataFrame:
    """digit, doc_id and whether the digit is already known to be shared.

    A digit that several documents of a batch have is settled there: their rows are marked,
    and one more row, without a mark, tells other batches.  So no digit has more unmarked
    rows than there are batches, however common it is.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 2]
            for ids, content, borders in text_steps(batch.column(0), batch.column(1)):
                runs = anchored_runs(Sequence(BYTES[content]), borders, int(DIGIT * length), length)
                found.append((runs.seed.view(np.int64), ids[np.searchsorted(borders, runs.first, side="right") - 1]))
            digit, doc = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((doc, digit))
            digit, doc = digit[order], doc[order]
            new = _starts(digit) | _starts(doc)
            digit, doc = digit[new], doc[new]
            shared = _several(digit, doc)
            tell = shared & _starts(digit)
            digit, doc = np.append(digit, digit[tell]), np.append(doc, doc[tell])
            shared = np.append(shared, np.zeros(tell.sum(), bool))
            doc[len(doc) - tell.sum():] = NOBODY
            for part in np.array_split(np.arange(len(digit)), len(digit) // 1_000_000 + 1):
                yield pa.RecordBatch.from_arrays([pa.array(c[part]) for c in (digit, doc, shared)], ["digit", "doc_id", "shared"])

    return docs.mapInArrow(work, "digit long, doc_id long, shared boolean")


def sort_first_digits(digits: DataFrame) -> DataFrame:
    """The digits (digit, doc_id) that several documents have; the others leave the sort."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        digit, doc, shared = (np.concatenate([b.column(k).to_numpy(zero_copy_only=False) for b in rows]) for k in range(3))
        rows.clear()
        order = np.argsort(digit[~shared], kind="stable")
        open_digit, open_doc = digit[~shared][order], doc[~shared][order]
        new = _starts(open_digit)
        group = np.cumsum(new) - 1
        many = np.bincount(group)[group] > 1 if len(group) else new
        keep = many & (open_doc != NOBODY)
        digit, doc = np.append(digit[shared], open_digit[keep]), np.append(doc[shared], open_doc[keep])
        for part in np.array_split(np.arange(len(digit)), len(digit) // 1_000_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(digit[part]), pa.array(doc[part])], ["digit", "doc_id"])

    dealt = digits.repartition(F.when(F.col("shared"), F.xxhash64("doc_id", "digit")).otherwise(F.col("digit")))
    return dealt.mapInArrow(work, "digit long, doc_id long")


def runs_with_digits(docs: DataFrame, length: int, needed: bool) -> DataFrame:
    """The runs of ``docs`` (doc_id, text, digits) that have one of the listed digits."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, content, borders, sizes, digits in steps_with_lists(batch):
                sequence = Sequence(BYTES[content])
                runs = anchored_runs(sequence, borders, int(DIGIT * length), length)
                salt = mix(np.arange(1, len(ids) + 1, dtype=np.uint64))  # so that a digit counts for its own text only
                text = np.searchsorted(borders, runs.first, side="right") - 1
                listed = digits.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ np.repeat(salt, sizes)
                keep = np.isin(runs.seed ^ salt[text], listed)
                yield run_rows(sequence, type(runs)(*(c[keep] for c in runs)), ids, borders, length, marks(content, borders, needed))

    return docs.mapInArrow(work, RUN_SCHEMA)


def repeats(docs: DataFrame, length: int, needed: bool) -> DataFrame:
    """Runs of windows (doc_id, first, windows) whose bytes an earlier document holds too."""
    digits = store(sort_first_digits(first_digits(docs, length)), "shared-digits")
    by_doc = digits.groupBy("doc_id").agg(F.collect_list("digit").alias("digits"))
    runs = store(runs_with_digits(docs.join(by_doc, "doc_id"), length, needed), "runs")
    discard(digits)
    return settle(runs, docs, length, single_bytes, needed)


def remove_repeated_strings(docs: DataFrame, length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes which an earlier document has too.

    Texts count as UTF-8.  Repeats are judged on the texts as they came in, never cross
    documents, and stay in the document with the smallest doc_id.  Returns doc_id, kept (binary, what is left), n_bytes,
    n_removed, n_spans (removed stretches) and text_crc32 (of the text as it came in).  A stretch can begin or end within a character; with
    ``whole_characters`` the rest of such a character goes too.  Null and empty texts have no bytes, a text
    under ``length`` bytes stays whole, rows without a doc_id and other columns are left out, and rows with an equal
    doc_id take nothing from each other, whether their texts are equal or not.
    """
    docs = texts_of(docs)
    needed = repeated_ids(docs)
    found = repeats(docs, length, needed).groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                content = (text.as_py() or "").encode()
                total, spans, check = len(content), 0, zlib.crc32(content)
                if runs.is_valid:
                    first, many = own_runs(content, runs.values, needed)
                    change = np.zeros(total + 1, np.int32)
                    np.add.at(change, first, 1)
                    np.add.at(change, first + many + length - 1, -1)
                    removed = np.cumsum(change[:-1]) > 0
                    spans = int(removed[0]) + int(np.count_nonzero(removed[1:] & ~removed[:-1]))
                    content = np.frombuffer(content, np.uint8)[~removed].tobytes()
                    if whole_characters:
                        content = content.decode(errors="ignore").encode()
                rows.append((content, total, total - len(content), spans, check))
            kept, *numbers = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in numbers)],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "text_crc32"])

    return docs.join(found, "doc_id", "left").mapInArrow(
        work, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, text_crc32 long")


def run_remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Of every document: its bytes, how many were removed as repeats of 50 bytes, in how many stretches, and a digest of the rest."""
    cleaned = remove_repeated_strings(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
