"""Store the token ids of documents compactly, and read them back.

The ids lie in sections of whole documents in ascending order of doc_id.  A section is a row of a
Parquet table: the documents and their lengths, and the ids in blocks that are coded on
their own (see ``id_coder``), with checksums of the code and of the ids in it.  Parquet brings atomic writes and any
storage that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.id_coder import BLOCK, decode, encode
from ledgerlens.llm.inputs import read, texts_of
from ledgerlens.llm.tokens import encode_texts, vocabulary
from ledgerlens.session import new_output_folder

#: Ids of a section; a longer document makes a longer section, of several blocks.
SECTION_IDS = 1 << 21

STORE_SCHEMA = (
    "file int, start long, doc_ids array<long>, lengths array<long>, block_bytes array<int>, block_checks array<long>, id_checks array<long>, blocks binary"
)
_TYPES = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]


def _section(file: int, start: int, doc_ids: list[int], parts: list[bytes]) -> pa.RecordBatch:
    """Code the ids of some documents."""
    ids = b"".join(parts)
    rows = np.frombuffer(ids.ljust(-(-len(ids) // (4 * BLOCK)) * 4 * BLOCK, b"\0"), "<u4").reshape(-1, BLOCK)
    blocks = np.array_split(rows, max(1, rows.size // SECTION_IDS))
    coded = [encode(block) for block in blocks]
    checks = [[zlib.crc32(block) for block in some] for some in (coded, blocks)]
    row = (file, start, doc_ids, [len(part) // 4 for part in parts], [len(c) for c in coded], *checks, b"".join(coded))
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, _TYPES)], [c.split()[0] for c in STORE_SCHEMA.split(", ")])


def write_tokens(docs: DataFrame, tokenizer: str, output: str, end_id: int = 1) -> None:
    """Write the ids of all documents (``doc_id``, ``text``), each followed by ``end_id``, to the table ``output``.

    A null or empty text has its end id alone, and rows without a doc_id are left out.  An empty table gives an empty store.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, start, size = TaskContext.get().partitionId(), 0, 0
        end = end_id.to_bytes(4, "little")
        doc_ids, parts = [], []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(tokenizer, batch.column(1).to_pylist())):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= SECTION_IDS:
                    yield _section(file, start, doc_ids, parts)
                    start, size, doc_ids, parts = start + size, 0, [], []
        if doc_ids:
            yield _section(file, start, doc_ids, parts)

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(work, STORE_SCHEMA).write.parquet(output)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it) and ids (little-endian unsigned 32-bit).

    A block that does not match its checksums raises an error.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _documents(batch.slice(row, 1).to_pylist()[0])

    stored = spark.read.schema(STORE_SCHEMA).parquet(folder)
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    files = stored.groupBy("file").agg(F.max(F.col("start") + length).alias("ids"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("file_start"))
    found = stored.mapInArrow(work, "file int, doc_id long, start long, ids binary")
    return found.join(F.broadcast(files), "file").select("doc_id", (F.col("file_start") + F.col("start")).alias("start"), "ids")


def _documents(section: dict) -> pa.RecordBatch:
    """Decode a section and cut it into documents."""
    blocks, at = [], 0
    for size, check, id_check in zip(section["block_bytes"], section["block_checks"], section["id_checks"]):
        coded, at = section["blocks"][at:at + size], at + size
        if zlib.crc32(coded) == check:
            blocks.append(decode(coded, BLOCK).astype("<u4").tobytes())
        if zlib.crc32(coded) != check or zlib.crc32(blocks[-1]) != id_check:
            raise ValueError("a block of the token store is damaged")
    ends = np.cumsum([0, *section["lengths"]])
    files = pa.array(np.full(len(ends) - 1, section["file"]), pa.int32())
    data = b"".join(blocks)
    ids = [data[4 * a:4 * b] for a, b in zip(ends, ends[1:])]
    columns = [files, pa.array(section["doc_ids"], pa.int64()), pa.array(ends[:-1] + section["start"]), pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["file", "doc_id", "start", "ids"])


def run_stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Store the ids of all documents and return, read back from there, each one's place, length and checksum."""
    output = new_output_folder(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), vocabulary("word_bpe_49k.json", tokenizers), output)
    stored = read_tokens(spark, output)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
