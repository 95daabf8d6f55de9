"""Repeated passages and strings equal a brute-force search for every window."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import words
from pyspark.sql import DataFrame
from ledgerlens.llm.repeated_passages import remove_repeated_passages
from ledgerlens.llm.repeated_strings import remove_repeated_strings


def kept_and_spans(texts: dict[int, list | bytes], length: int) -> dict[int, tuple[list, int]]:
    """What is left of each sequence, and how many stretches were removed."""
    first, found = {}, {}
    for key in sorted(texts):
        for at in range(len(texts[key]) - length + 1):
            first.setdefault(tuple(texts[key][at:at + length]), key)
    for key, text in texts.items():
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[tuple(text[at:at + length])] < key:
                gone[at:at + length] = [True] * length
        spans = sum(g and (not k or not gone[k - 1]) for k, g in enumerate(gone))
        found[key] = [x for x, g in zip(text, gone) if not g], spans
    return found


@pytest.mark.parametrize("length", [50, 12])
def test_passages(docs, texts, length):
    split = {key: (text or "").encode().split() for key, text in texts.items()}
    expected = kept_and_spans(split, length)
    rows = remove_repeated_passages(docs, length).collect()
    assert len(rows) == len(texts)
    for row in rows:
        kept, _ = expected[row.doc_id]
        assert row.text == b" ".join(kept).decode()
        assert (row.n_words, row.n_removed) == (len(split[row.doc_id]), len(split[row.doc_id]) - len(kept))


@pytest.mark.parametrize("length", [50, 23])
def test_strings(docs, texts, length):
    texts = {key: (text or "").encode() for key, text in texts.items() if key != 6}
    expected = kept_and_spans(texts, length)
    rows = remove_repeated_strings(docs.where("doc_id <> 6"), length).collect()
    assert len(rows) == len(texts)
    for row in rows:
        kept, spans = expected[row.doc_id]
        assert (bytes(row.kept), row.n_spans) == (bytes(kept), spans)
        assert (row.n_bytes, row.n_removed) == (len(texts[row.doc_id]), len(texts[row.doc_id]) - len(kept))


def repeated_ids(spark) -> tuple[list[tuple[int, str]], DataFrame]:
    """Documents with negative ids, rows that come twice, and different texts under one id, some of them with a shared passage."""
    passage = words(40, 60)
    rows = [(-7, f"{words(41, 30)} {passage}"), (-7, f"{passage} {words(42, 30)}"), (-3, f"{words(43, 20)} {passage}"), (-3, words(44, 90)),
            (-3, words(44, 90)), (5, f"{passage} {words(44, 90)}"), (5, f"{passage} {words(44, 90)}"), (5, words(45, 80)), (9, f"{words(45, 80)} end")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


@pytest.mark.parametrize("method", [remove_repeated_passages, remove_repeated_strings])
def test_repeated_and_negative_ids(spark, method):
    """Each row loses what a smaller id has, and nothing to its own id."""
    rows, table = repeated_ids(spark)
    cut = (lambda text: text.split()) if method is remove_repeated_passages else (lambda text: text.encode())
    expected = Counter()
    for doc_id, text in rows:
        others = {k: cut(t) for k, (o, t) in enumerate(rows) if o < doc_id} | {len(rows): cut(text)}
        kept, _ = kept_and_spans(others, 50)[len(rows)]
        expected[doc_id, " ".join(kept) if method is remove_repeated_passages else bytes(kept).decode()] += 1
    column = "text" if method is remove_repeated_passages else "kept"
    assert Counter((r.doc_id, r[column] if column == "text" else bytes(r.kept).decode()) for r in method(table).collect()) == expected


def test_whole_characters_leave_valid_text(docs):
    for row in remove_repeated_strings(docs, whole_characters=True).collect():
        bytes(row.kept).decode()


def test_empty_tables(no_docs):
    assert remove_repeated_passages(no_docs).count() == remove_repeated_strings(no_docs).count() == 0
