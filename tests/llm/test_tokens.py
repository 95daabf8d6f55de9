"""Token ids equal the tokenizer's own, and packing and storing lose none."""

from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from ledgerlens.llm import packing, tokens
from ledgerlens.llm.id_coder import BLOCK, ID_END, decode, encode
from ledgerlens.llm.packing import pack, plan_slots
from ledgerlens.llm.token_store import read_tokens, write_tokens

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = st.text(st.sampled_from("abAB#& Σσ \n\t .,!'s12é́ßİ\x1c\x85\xa0<|>語🙂\r"), max_size=60)


def plain_ids(path: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_tokenizers_ids(name, tokenizers_folder):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_folder, name)
    plain = Tokenizer.from_file(path)

    @settings(max_examples=150, deadline=None)
    @given(st.lists(ODD, max_size=8))
    def check(texts):
        expected = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]
        assert list(tokens.encode_texts(path, texts)) == expected

    check()


def test_long_texts_are_cut_at_words(monkeypatch, tokenizers_folder):
    path = os.path.join(tokenizers_folder, FILES[0])
    text = "some words, and more.  And\n\nlines " * 50
    monkeypatch.setattr(tokens, "SECTION", 64)
    assert list(tokens.encode_texts(path, [text, None])) == [np.array(plain_ids(path, text), "<u4").tobytes(), b""]


def test_forgetting_pieces_changes_nothing(monkeypatch, tokenizers_folder):
    path = os.path.join(tokenizers_folder, FILES[0])
    texts = [f"word{k} and, again word{k - 1}." for k in range(60)]
    monkeypatch.setattr(tokens, "REMEMBERED", 10)
    coder = tokens.TextEncoder(path)
    assert [coder.encode(t) for t in texts] == [np.array(plain_ids(path, t), "<u4").tobytes() for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 40), st.integers(1, 60), st.sampled_from([1, 3, 400, ID_END]), st.integers(0, 99))
def test_coder_round_trip(lanes, steps, end, seed):
    ids = np.random.default_rng(seed).integers(0, end, (lanes, steps))
    ids[:, ::2] = ids[:, :1]
    assert (decode(encode(ids), steps) == ids).all()


def test_coder_fills_a_block_with_the_largest_ids():
    ids = np.random.default_rng(1).integers(ID_END - 9, ID_END, (2, BLOCK))
    assert (decode(encode(ids), BLOCK) == ids).all()
    with pytest.raises(ValueError):
        encode(np.array([[ID_END]]))


def test_coder_needs_little_memory_and_fewer_bytes_than_zlib():
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.zipf(1.3, (8192, 256)), 40_000).astype("<u4")
    tracemalloc.start()
    coded = encode(ids)
    assert (decode(coded, 256) == ids).all()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6
    assert len(b"".join(coded) if isinstance(coded, list) else coded) < len(zlib.compress(ids.astype("<u2")))


def test_pieces_with_other_white_space_and_marks(tokenizers_folder):
    texts = ["à la é, o\xa0 b", "a\u3000 b c\x85 d", "it's (so-called) x=1.5!\n\nNo?\n", "", "\u2009 \u2009x À\xa0"]
    for name in FILES:
        path = os.path.join(tokenizers_folder, name)
        assert list(tokens.encode_texts(path, texts)) == [np.array(plain_ids(path, text), "<u4").tobytes() for text in texts]


def test_store_round_trip(spark, docs, texts, no_docs, tmp_path, tokenizers_folder):
    path, start = os.path.join(tokenizers_folder, FILES[1]), 0
    write_tokens(docs, path, str(tmp_path / "store"))
    found = {r.doc_id: (r.start, bytes(r.ids)) for r in read_tokens(spark, str(tmp_path / "store")).collect()}
    assert found.keys() == texts.keys()
    for key in sorted(texts):
        ids = np.array([*plain_ids(path, texts[key]), 1], "<u4")
        assert found[key] == (start, ids.tobytes())
        start += len(ids)
    write_tokens(no_docs, path, str(tmp_path / "empty"))
    assert read_tokens(spark, str(tmp_path / "empty")).count() == 0


def test_a_damaged_block_is_found(spark, docs, tmp_path, tokenizers_folder):
    write_tokens(docs, os.path.join(tokenizers_folder, FILES[1]), str(tmp_path / "good"))
    stored = spark.read.parquet(str(tmp_path / "good"))
    # Deliberately corrupted for this test.
    stored.selectExpr("* except (blocks)", "overlay(blocks PLACING X'00FF00FF' FROM 9) AS blocks").write.parquet(str(tmp_path / "bad"))
    with pytest.raises(Exception, match="damaged"):
        read_tokens(spark, str(tmp_path / "bad")).collect()


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_packing(docs, texts, no_docs, tokenizers_folder, monkeypatch, broadcast_rows):
    monkeypatch.setattr(packing, "BROADCAST_ROWS", broadcast_rows)
    path, capacity = os.path.join(tokenizers_folder, FILES[0]), 64
    rows = pack(docs, path, capacity).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert pieces.keys() == texts.keys()
    for key, own in pieces.items():
        own.sort(key=lambda r: r.piece)
        assert b"".join(bytes(r.ids) for r in own) == np.array([*plain_ids(path, texts[key]), 0], "<u4").tobytes()
        assert all(r.length == capacity for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in own)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / capacity + 1
    assert pack(no_docs, path, capacity).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 200), max_size=12))
def test_plan_places_each_rank_once_without_gaps(counts):
    ranks, bins = {k: [] for k in counts}, {}
    for length, start, end, first, offset in plan_slots(counts, 30):
        ranks[length] += range(start, end)
        for k in range(end - start):
            bins.setdefault(first + k, []).append((offset, length))
    assert all(sorted(ranks[k]) == list(range(n)) for k, n in counts.items())
    for places in bins.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 30
