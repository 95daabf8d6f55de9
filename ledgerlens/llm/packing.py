"""Pack documents into training sequences of a fixed number of tokens.

Best-fit packing is planned on the histogram of lengths, not on documents: the plan
says which ranks among the pieces of one length go to which run of sequences.  It has a
size that depends on the sequence length alone.  Pieces then find their place by their
rank within their length, without a shuffle of their ids.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.inputs import read, texts_of
from ledgerlens.llm.tokens import encode_texts, vocabulary
from ledgerlens.session import new_output_folder

#: Largest table of rank offsets, in rows, that is sent to every executor; a larger one is joined by shuffle, which then
#: moves the ids only where the caller reads them.
BROADCAST_ROWS = 1_000_000
#: Ranks within a length stay below two to this power, about a trillion pieces.
RANK_BITS = 40


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over counts of lengths.

    Gives rows (length, first rank, end rank, first sequence, offset): the pieces of that
    length with these ranks go to consecutive sequences, each at that offset.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first, how many)
    free: list[int] = []  # the free sizes in use, ascending
    rows, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                size = free[at]
                first, many = room[size].pop()
                if not room[size]:
                    del room[size], free[at]
            else:
                size, first = capacity, opened
                many = -(-left // (capacity // length))
                opened += many
            each = min(size // length, left)
            used = min(many, left // each)
            for k in range(each):
                rows.append((length, rank, rank + used, first, capacity - size + k * length))
                rank += used
            left -= each * used
            for rest, start, n in ((size - each * length, first, used), (size, first + used, many - used)):
                if rest and n:
                    if rest not in room:
                        insort(free, rest)
                    room.setdefault(rest, []).append((start, n))
    return rows


def planned_place(plan: list[tuple[int, int, int, int, int]]) -> Column:
    """``sequence_id`` and ``offset`` of the piece with this ``length`` and ``rank``, found in ``plan`` by binary search."""
    rows = np.array(sorted(plan), np.int64).reshape(-1, 5)
    firsts = (rows[:, 0] << RANK_BITS) + rows[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        row = np.searchsorted(firsts, (length << RANK_BITS) + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": rows[row, 3] + rank - rows[row, 1], "offset": rows[row, 4]})

    return find("length", "rank")


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The ids of each document with the end id, cut into pieces of at most ``capacity`` ids.

    All pieces but the first are full.  ``part`` and ``slot`` number the pieces of one
    length within the task that read them.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, slots = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(tokenizer, batch.column(1).to_pylist())):
                ids += end
                total = len(ids) // 4
                start, stop = 0, total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, part, slots[length], ids[4 * start:4 * stop]))
                    slots[length] += 1
                    start, stop = stop, stop + capacity
                size += total
                if size > 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "part", "slot", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    schema = "doc_id long, piece int, start long, length long, part int, slot long, ids binary"
    return texts_of(docs).mapInArrow(cut, schema)


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, output: str | None = None
) -> DataFrame:
    """Place every document (``doc_id``, ``text``) in sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids (little-endian unsigned 32-bit), their ids_crc32,
    sequence_id and offset.  A null or empty text is its end id alone; an empty table gives
    no rows; repeated rows are packed each; rows without a doc_id are left out, and other columns are ignored.  The pieces are written
    to ``output``, by default a new folder in the shared one, so that ranks stay fixed if an
    executor is lost.
    """
    spark = docs.sparkSession
    output = output or new_output_folder(spark, "token-pieces")
    tokenized_pieces(docs, tokenizer, capacity, end_id).write.option("compression", "zstd").parquet(output)
    pieces = spark.read.parquet(output)

    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if counts.count() <= BROADCAST_ROWS:
        bases = F.broadcast(bases)
    placed = pieces.withColumn("ids_crc32", F.crc32("ids")).join(bases, ["part", "length"]).withColumn("rank", F.col("base") + F.col("slot"))
    return placed.withColumn("place", planned_place(plan_slots(histogram, capacity))).select(
        "doc_id", "piece", "start", "length", "ids", "ids_crc32", "place.sequence_id", "place.offset")


def run_packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json", tokenizers))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
