"""The corpus pipeline and each of its stages on a small corpus with every kind of text to remove."""

from __future__ import annotations

import corpus_pipeline
import pytest
from conftest import words
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: words(500 + k, 60 + k % 50) for k in range(300)}
    texts |= {k: "BUY!! NOW!! " * 40 + str(k) for k in range(300, 400)}
    texts |= {400: texts[1], 401: f"{words(900, 70)} {words(901, 40)} {words(902, 60)}", 402: f"{words(903, 90)} {texts[2]} {words(904, 70)}",
              403: None, 404: "", 405: words(905, 20_000)}
    rows = [(k, t, None, None, len(t) if t else None) for k, t in texts.items()] + [(None, "no id", "en", "s", 5)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k < 300), 0) for k in range(0, 400, 2)] + [(1, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, words(901, 40)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_run(spark, folder):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert not kept & set(range(300, 400)), "poor texts stay out"
    assert not kept & {400, 401, None}, "so do copies and documents with benchmark items"
    assert kept >= {*range(300), 402, 405}, "all others are packed"


def test_stages_keep_columns_and_take_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        assert {1, 405} <= {r.doc_id for r in found.select("doc_id").collect()}
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_strings(spark, docs, folder).collect()}
    assert 400 not in cut and len(cut[402].text) == cut[402].n_chars < 160 * 9
    assert words(903, 90) in cut[402].text and words(904, 70) in cut[402].text and words(502, 62)[:50] not in cut[402].text


def test_rows_that_come_twice(spark, folder):
    """They leave the near-copies once, and texts that share an id keep apart."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 20")
    once = corpus_pipeline.keep_one_of_near_copies(spark, docs.union(docs), folder)
    assert sorted(r.doc_id for r in once.collect()) == list(range(20))
    other = docs.where("doc_id = 3").withColumn("text", F.lit(f"{words(950, 80)} {words(504, 64)}"))
    later = docs.where("doc_id = 4").withColumn("doc_id", F.lit(1).cast("long"))
    cut = corpus_pipeline.cut_repeated_strings(spark, docs.where("doc_id = 3").union(other).union(other).union(later), folder)
    rest = (3, f"{words(950, 80)} ")
    assert sorted((r.doc_id, r.text) for r in cut.collect()) == sorted([(1, words(504, 64)), (3, words(503, 63)), rest, rest])


def test_stages_take_an_empty_table(spark, folder):
    none = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
