"""Clean a corpus and pack it into training sequences, one stage after another.

``run(spark, folder)`` takes ``documents``, ``labels`` and ``benchmark`` from the folder.
Each stage works on all documents that the one before has kept, with all their columns.
Rows without a doc_id go; null and empty texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.benchmark_overlap import benchmark_overlap
from ledgerlens.llm.inputs import read
from ledgerlens.llm.near_copies import near_copy_groups
from ledgerlens.llm.packing import pack
from ledgerlens.llm.repeated_strings import remove_repeated_strings
from ledgerlens.llm.steps import store
from ledgerlens.llm.text_quality import fit_quality, score_quality
from ledgerlens.llm.tokens import vocabulary


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject; it learns from all labels."""
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, fit_quality(docs, labels)).where("score < 0.5").select("doc_id").distinct()
    return docs.where("doc_id IS NOT NULL").join(scores, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-copies; a row that came twice stays once."""
    kept = near_copy_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the strings of 50 bytes that an earlier one has; those with nothing left go."""
    cut = remove_repeated_strings(docs, whole_characters=True).where("n_removed > 0")
    cut = cut.select(F.col("doc_id").alias("cut_id"), "text_crc32", F.col("kept").cast("string").alias("rest")).dropDuplicates(["cut_id", "text_crc32"])
    same = (F.col("doc_id") == F.col("cut_id")) & (F.crc32(F.coalesce("text", F.lit("")).cast("binary")) == F.col("text_crc32"))
    changed = docs.where("doc_id IS NOT NULL").join(cut, same, "left").withColumn("text", F.coalesce("rest", "text"))
    changed = changed.withColumn("n_chars", F.when(F.col("rest").isNull(), F.col("n_chars")).otherwise(F.length("rest")))
    return changed.where("rest IS NULL OR trim(rest) <> ''").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    found = benchmark_overlap(docs, read(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.where("doc_id IS NOT NULL").join(found, "doc_id", "left_anti").select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with its ids."""
    return pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-copies", keep_one_of_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is written to the shared folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
