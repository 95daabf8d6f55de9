"""Remove passages of words that an earlier document holds too, by seeds that are extended.

Documents are joined on the seeds of their anchored runs (see ``ranges``).  A run whose
whole reach, the words to both sides that its windows cover, is also in an earlier document
needs no more work.  Where documents share a seed but not the whole reach, the match is
extended from the seed to both sides window by window, and windows that an earlier document
has are joined to maximal repeats.  No pairs of documents are formed: each key only meets
the least document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.inputs import read, text_steps, texts_of
from ledgerlens.llm.ranges import Sequence, anchored_runs, words
from ledgerlens.llm.repeats import RUN_SCHEMA, marks, own_runs, repeated_ids, run_rows, settle
from ledgerlens.llm.steps import discard, store


def seeds(docs: DataFrame, length: int, needed: bool) -> DataFrame:
    """The runs of all windows of ``length`` words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, content, borders in text_steps(batch.column(0), batch.column(1)):
                marked = marks(content, borders, needed)
                symbols, borders = words(content, borders)
                sequence = Sequence(symbols)
                yield run_rows(sequence, anchored_runs(sequence, borders, length // 2, length), ids, borders, length, marked)

    return docs.mapInArrow(work, RUN_SCHEMA)


def repeats(docs: DataFrame, length: int, needed: bool) -> DataFrame:
    """Runs of windows (doc_id, first, windows) whose words an earlier document holds too."""
    found = seeds(docs, length, needed)
    shared = found.groupBy("seed").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    shared = store(shared.select("seed"), "shared-seeds")  # read back, so that the join can split a common seed's rows
    runs = store(found.join(shared, "seed"), "runs")
    discard(shared)
    return settle(runs, docs, length, words, needed)


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Take out every word that lies in ``length`` consecutive words which an earlier document has too.

    Words end at ASCII white space.  Repeats are judged on the texts as they came in, and
    "earlier" means a smaller doc_id; the first document keeps its passage.  Returns doc_id, text (the words kept,
    joined by one space), n_words and n_removed.  Null and empty texts have no words, a
    text under ``length`` words stays whole, rows without a doc_id and other columns are left out, and rows with an
    equal doc_id take nothing from each other, whether their texts are equal or not.
    """
    docs = texts_of(docs)
    needed = repeated_ids(docs)
    found = repeats(docs, length, needed).groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2)):
                content = (text or "").encode()
                every = content.split()
                total.append(len(every))
                if runs.is_valid:
                    first, many = own_runs(content, runs.values, needed)
                    change = np.zeros(len(every) + 1, np.int64)
                    np.add.at(change, first, 1)
                    np.add.at(change, first + many + length - 1, -1)
                    every = [every[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(total[-1] - len(every))
                texts.append(b" ".join(every).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    return docs.join(found, "doc_id", "left").mapInArrow(work, "doc_id long, text string, n_words long, n_removed long")


def run_remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Of every document: its words, how many were removed as repeats of 50 words, and a digest of the rest."""
    cleaned = remove_repeated_passages(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
