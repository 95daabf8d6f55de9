"""Small corpora for the tests of the text operators.  All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Columns whose names the operators use themselves.
CLASHING = ["part", "digit", "seed", "bits", "node", "length", "runs", "first", "rank", "source", "label", "score"]


def words(seed: int, many: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéñßo", k=rng.randint(2, 9))) for _ in range(many))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Null, empty, blank, short, very long and repeated texts, and passages that several share."""
    passage, other = words(1, 70), words(2, 60)
    found = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "Two  words\x0b", 5: "x " * 3_000, 6: words(3, 40_000)}
    found |= {10 + k: f"{words(10 + k, 30)} {passage} {words(90 + k, 25)}" for k in range(6)}
    found |= {20 + k: f"{words(20, 80)}{'.' * k} {other}" for k in range(4)}
    found |= {30: found[20], 31: found[10], 32: passage, 33: "é" * 120 + "a", 34: "ñ" + "é" * 119, 35: "x " * 2_900}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(key, text, *([7] * len(CLASHING))) for key, text in texts.items()]
    rows.append((None, words(10, 90), *([None] * len(CLASHING))))  # left out by every operator
    schema = "doc_id long, text string, " + ", ".join(f"{name} long" for name in CLASHING)
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def tokenizers_folder() -> str:
    return os.environ["TOKENIZER_DIR"]
