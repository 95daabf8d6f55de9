"""Rearranged texts against plain string slices."""

from __future__ import annotations

import hashlib

import pytest
import zstandard
from ledgerlens.llm import fill_in_middle as fim


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id: int, text: str) -> tuple:
    one, two, chance, order = (int(sha256(f"1:{doc_id}")[k:k + 8], 16) for k in range(0, 32, 8))
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or chance % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    if order % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("frame", [fim.FRAME, 50])
def test_equals_slices(spark, docs, texts, frame):
    # Made up: texts with marks of the format, and with parts of marks that a cut can bring together.
    odd = {100: "a <S> b", 101: "<P>", 102: "P><<S" * 9, 103: "🙂" * 200} | {k: f"text <{k}" for k in range(200, 260)}
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string")).repartition(3)
    found = fim.fill_in_middle(fim.framed_texts(table.withColumn("frames", fim.F.lit(1)), frame))
    digests = {r.doc_id: r for r in fim.text_digests(found).collect()}
    wanted = {k: (text or "") for k, text in (texts | odd).items()}
    rows = {r.doc_id: r for r in found.collect()}
    assert rows.keys() == digests.keys() == wanted.keys()
    for key, text in wanted.items():
        row, output = rows[key], expected(key, text)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == output[:4]
        assert b"".join(zstandard.decompress(f) for f in row.frames).decode() == output[4]
        assert digests[key].output_sha256 == sha256(output[4])
        assert digests[key].restored_sha256 == sha256(text)
    assert {row.form for row in rows.values()} == {"plain", "psm", "spm"}


def test_uncut_frames_stay_as_they_are(spark):
    framed = fim.framed_texts(spark.createDataFrame([(k, f"{k} " * 500) for k in range(20)], "doc_id long, text string"), 50)
    stored = {r.doc_id: set(r.frames) for r in framed.collect()}
    for row in fim.fill_in_middle(framed).collect():
        assert len(row.frames) >= 20
        assert len(set(row.frames) - stored[row.doc_id]) <= 4


def test_empty_table(no_docs):
    assert fim.text_digests(fim.fill_in_middle(fim.framed_texts(no_docs))).count() == 0
