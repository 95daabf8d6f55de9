"""Texts rearranged for training on filling gaps, cut from texts that stay compressed.

A text is stored as zstandard frames that each decompress on their own, beside the number of characters
up to the end of each.  Two cuts part it into prefix, middle and suffix.  Only frames with a cut inside are
decompressed and written anew; all others move to their new place as they are, so a long text costs
little more than a short one.  Readers take the frames one after another.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.inputs import read, text_steps, texts_of
from ledgerlens.llm.steps import store

#: Bytes of text in a frame.
FRAME = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: In percent: texts that are rearranged, and those of them that put the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

FRAMED_SCHEMA = "doc_id long, ends array<long>, frames array<binary>, marked boolean"


def framed_texts(docs: DataFrame, frame: int = FRAME) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) in frames of at most ``frame`` bytes of text; ``ends`` counts the characters up to the end of each.

    ``marked`` says whether a text holds one of the marks that separate parts.  Null and empty texts have no frames,
    repeated rows are each kept, rows without a doc_id are left out, and other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            ends, frames = [], []
            for _, content, borders in text_steps(batch.column(0), batch.column(1)):
                begins = (content & 0xC0) != 0x80  # first bytes of characters
                before = np.append(0, np.cumsum(begins))
                for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
                    cuts = [start]
                    while end - cuts[-1] > frame:
                        cut = cuts[-1] + frame
                        while not begins[cut]:
                            cut -= 1
                        cuts.append(cut)
                    cuts = [*cuts, end] if end > start else cuts
                    ends.append((before[cuts[1:]] - before[start]).tolist())
                    frames.append([compress(content[a:b]) for a, b in zip(cuts, cuts[1:])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ends, pa.list_(pa.int64())), pa.array(frames, pa.list_(pa.binary())), batch.column(2)],
                ["doc_id", "ends", "frames", "marked"])

    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    return texts_of(docs).select("doc_id", "text", marked.alias("marked")).mapInArrow(work, FRAMED_SCHEMA)


class Framed:
    """One text as frames."""

    def __init__(self, ends: list[int], frames: list[bytes]):
        self.ends, self.frames = ends, frames
        self.opened: tuple[int, str] = -1, ""

    def opened_frame(self, number: int) -> str:
        if self.opened[0] != number:
            self.opened = number, zstandard.decompress(self.frames[number]).decode()
        return self.opened[1]

    def part(self, start: int, end: int) -> Iterator[bytes | str]:
        """The characters from ``start`` to ``end``: whole frames as they are, and text where a frame is cut."""
        number = bisect_right(self.ends, start)
        while start < end:
            first, stop = self.ends[number - 1] if number else 0, min(end, self.ends[number])
            if (start, stop) == (first, self.ends[number]):
                yield self.frames[number]
            else:
                yield self.opened_frame(number)[start - first:stop - first]
            start, number = stop, number + 1


def joined(parts: list[bytes | str]) -> Iterator[bytes]:
    """Frames of ``parts``, where text between whole frames makes one frame."""
    loose: list[str] = []
    for part in [*parts, b""]:
        if isinstance(part, str):
            loose.append(part)
            continue
        if text := "".join(loose):
            yield zstandard.compress(text.encode(), 1)
        loose.clear()
        if part:
            yield part


def draws(doc_id: int, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on ``doc_id`` and ``seed`` alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4]) for k in range(0, 16, 4)]


def fill_in_middle(framed: DataFrame, seed: int = 1) -> DataFrame:
    """Rearranged texts of ``framed`` (see ``framed_texts``), as frames again.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``, which leaves a text
    as it is.  Empty texts and those that hold a mark stay plain; of the others a share of ``REARRANGED`` percent is
    rearranged.  The choice and both cuts follow from ``seed`` and doc_id, so a rerun, or a repeated row, gives the same.
    Lengths count characters, and those of plain texts are null.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ends, frames, marked in zip(*(column.to_pylist() for column in batch.columns)):
                n = ends[-1] if ends else 0
                one, two, chance, order = draws(doc_id, seed)
                if not n or marked or chance % 100 >= REARRANGED:
                    rows.append((doc_id, n, "plain", None, None, frames))
                    continue
                first, second = sorted((one % (n + 1), two % (n + 1)))
                text = Framed(ends, frames)
                prefix, middle, suffix = [PREFIX, *text.part(0, first)], [MIDDLE, *text.part(first, second)], [SUFFIX, *text.part(second, n)]
                form = "spm" if order % 100 < SUFFIX_FIRST else "psm"
                parts = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
                rows.append((doc_id, n, form, first, second - first, list(joined(parts))))
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()))
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>"
    return framed.select("doc_id", "ends", "frames", "marked").mapInArrow(work, schema)


def restored(text: bytes, form: str) -> list[bytes]:
    """The original text of a rearranged one, in parts."""
    if form == "plain":
        return [text]
    head, _, middle = text.partition(MIDDLE.encode())
    if form == "psm":
        prefix, _, suffix = head[len(PREFIX):].partition(SUFFIX.encode())
    else:
        suffix, _, prefix = head[len(SUFFIX):].partition(PREFIX.encode())
    return [prefix, middle, suffix]


def text_digests(texts: DataFrame) -> DataFrame:
    """Add to the result of ``fill_in_middle`` the SHA-256 of each text and of the original rebuilt from it, without the frames."""
    others = [c for c in texts.columns if c != "frames"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for form, frames in zip(batch.column("form").to_pylist(), batch.column("frames")):
                parts, output, original = [], hashlib.sha256(), hashlib.sha256()
                for frame in frames.as_py():
                    parts.append(zstandard.decompress(frame))
                    output.update(parts[-1])
                for part in restored(b"".join(parts), form):
                    original.update(part)
                digests.append((output.hexdigest(), original.hexdigest()))
            columns = [pa.array([d[k] for d in digests], pa.string()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *columns], [*others, "output_sha256", "restored_sha256"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "frames")
    return texts.mapInArrow(work, f"{fields}, output_sha256 string, restored_sha256 string")


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Store the documents as frames, rearrange them and check what comes back."""
    return text_digests(fill_in_middle(store(framed_texts(read(spark, folder, "documents")), "framed-texts")))
