"""The language model's counts against plain Python, and its probabilities against the rules of probability."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from ledgerlens.llm import language_model as lm


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lower), ""]


def made_up(seed: int, many: int) -> dict[int, str]:
    """Texts in two invented languages, one to a text, with some words that occur once."""
    rng = random.Random(seed)
    tongues = [[f"{a}{b}{ending}" for a in "bdfg" for b in "aeiou"] for ending in ("ung", "ción")]
    found = {}
    for k in range(many):
        words = rng.choices(tongues[k % 2], k=120)
        words[k % 50] = f"Once{k}x"
        found[seed * 1_000 + k] = " ".join(words)
    return found


def test_long_texts_are_split_between_words(texts):
    for text in texts.values():
        found = [w for words in lm.split_words((text or "").encode(), 50) for w in words]
        assert [w.decode() for w in found] == plain_words(text)


@pytest.mark.parametrize("frequent", [lm.FREQUENT, 400])
def test_counts_and_plain_scores(spark, docs, texts, frequent):
    training = docs.where("doc_id % 4 <> 1")
    counts = lm.word_counts(training, 100).persist()
    count = Counter(w for key, text in texts.items() if key % 4 != 1 for w in plain_words(text))
    assert {r.word.decode(): r.n for r in counts.collect()} == count
    known = lm.lexicon(counts, frequent)
    assert (known.tokens, known.types) == (count.total(), len(count))
    assert (known.sizes.sum(), known.kinds.sum()) == (count.total(), len(count))
    again = docs.union(docs.where("doc_id = 6"))  # a repeated row is scored twice
    found = lm.score_texts(again, counts, known, lm.Model.start(known.sizes)).collect()
    assert Counter(r.doc_id for r in found) == Counter([*texts, 6])
    all_words = count.total() + len(count) + 1
    for row in found:
        words = plain_words(texts[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in count for w in words))
        wanted = sum(math.log10((count[w] + 1) / all_words) for w in words)
        assert row.base_score == pytest.approx(wanted, rel=1e-9)
        assert row.score < 0


def test_probabilities_add_up_to_one(spark):
    texts = made_up(1, 300)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    counts = lm.word_counts(docs).persist()
    known = lm.lexicon(counts)
    model = lm.fit_language_model(docs, known)
    before = np.tile([3, 1, 2], (lm.CLASSES, 1))
    classes = np.exp(model.log_probabilities(np.column_stack([before, np.arange(lm.CLASSES)])))
    assert classes.sum() == pytest.approx(1, abs=1e-5)
    # One word after another, in texts that differ in it only; an unknown word of each ending stands for all of its class.
    held_out = spark.createDataFrame(list(made_up(2, 60).items()), "doc_id long, text string")
    scores = lm.score_texts(held_out, counts, known, model).toPandas()
    assert len(scores) == 60
    assert (scores.score > scores.base_score + 15).all()  # it has learned that a text keeps to one language


def test_words_of_a_class_add_up_to_one(spark):
    words = [f"w{k}ab" for k in range(420)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "w1ab w2ab")], "doc_id long, text string")
    counts = lm.word_counts(docs).persist()
    known = lm.lexicon(counts, 390)
    model = lm.Model.start(known.sizes)
    model.values[:lm.CLASSES] = 0  # so that the context plays no part
    single = spark.createDataFrame([(k, w) for k, w in enumerate([*words, "unknownab"])], "doc_id long, text string")
    end = model.log_probabilities(np.zeros((1, lm.CONTEXT + 1), int))[0] / math.log(10)
    total = sum(10 ** (r.score - end) for r in lm.score_texts(single, counts, known, model).collect())
    others = [k for k in range(lm.CLASSES) if known.sizes[k] == 0]
    rest = np.exp(model.log_probabilities(np.array([[0] * lm.CONTEXT + [k] for k in [0, *others]]))).sum()
    assert total + rest == pytest.approx(1, abs=1e-5)


def test_nothing_to_learn_from(spark, no_docs, docs, texts):
    counts = lm.word_counts(no_docs)
    known = lm.lexicon(counts)
    model = lm.fit_language_model(no_docs, known)
    found = lm.score_texts(docs, counts, known, model).collect()
    assert len(found) == len(texts)
    assert all(r.base_score == 0 and r.n_known == 0 and r.score < 0 for r in found)
    assert lm.score_texts(no_docs, counts, known, model).count() == 0
