"""The quality network learns to tell texts apart, measured on documents it has not seen."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import words
from ledgerlens.llm.text_quality import CHUNK, GROUP, WIDTH, chunk_groups, fit_quality, score_quality


@pytest.fixture(scope="module")
def labelled(spark):
    rows = []
    for k in range(400):
        text = words(1_000 + k, 20 + k % 90)
        rows.append((k, text if k % 4 else text.upper().replace(" ", "!! "), int(k % 4 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


@pytest.fixture(scope="module")
def network(labelled):
    return fit_quality(labelled.drop("label"), labelled.where("doc_id < 250").drop("text"))


def test_unseen_documents(labelled, network):
    scores = {r.doc_id: r.score for r in score_quality(labelled, network).collect()}
    assert np.mean([(scores[k] >= 0.5) == (k % 4 > 0) for k in range(250, 400)]) > 0.95


def test_a_score_depends_on_the_whole_text_only(network, docs, texts):
    scores = {r.doc_id: r.score for r in score_quality(docs, network).collect()}
    assert scores.keys() == texts.keys() and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] and scores[20] == scores[30]  # null is empty; copies score alike
    for key in (3, 6, 10, 33):
        content = np.frombuffer(texts[key].encode(), np.uint8)
        assert network.scores(content, np.array([0, len(content)]))[0] == pytest.approx(scores[key], abs=1e-6)
    good, bad = words(7, 200), "BUY!! NOW!! " * 400
    both = np.frombuffer((good + bad).encode(), np.uint8)
    alone = np.frombuffer(good.encode(), np.uint8)
    assert len(alone) > CHUNK
    assert network.scores(both, np.array([0, len(both)])) < network.scores(alone, np.array([0, len(alone)]))


def test_nothing_to_learn_from(docs, no_docs, labelled, network):
    assert fit_quality(docs, labelled.where("label = 1")) is None
    assert {r.score for r in score_quality(docs, None).collect()} == {1.0}
    assert score_quality(no_docs, network).count() == 0


def test_training_sees_every_byte(spark, texts):
    docs = spark.createDataFrame([(k, t, k % 2) for k, t in texts.items()], "doc_id long, text string, label int")
    found = {}
    for row in chunk_groups(docs).collect():
        assert row.label == row.doc_id % 2
        chunks = np.frombuffer(row.chunks, np.uint8).reshape(GROUP, CHUNK + WIDTH - 1)
        found.setdefault(row.doc_id, []).append((row.weight, {c.tobytes() for c in chunks}))
    assert found.keys() == texts.keys()
    for key, groups in found.items():
        content = (texts[key] or "").encode()
        padded = content + bytes(CHUNK + WIDTH)
        expected = {min(k, max(0, len(content) - CHUNK)) for k in range(0, max(1, len(content)), CHUNK)}
        assert set().union(*(chunks for _, chunks in groups)) == {padded[k:k + CHUNK + WIDTH - 1] for k in expected}
        assert sum(weight for weight, _ in groups) == pytest.approx(1)
