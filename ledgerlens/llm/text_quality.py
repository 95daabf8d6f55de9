"""Score texts for quality with a small convolutional network over their bytes.

Each filter looks at eight bytes in a row.  It slides over the whole text, its strongest
answer in each chunk is kept (chunks overlap by the filter's width), and the chunks'
answers are weighed and averaged to one probability.  Training and scoring are numpy code;
scoring looks up what each pair of bytes adds to the filters, so no multiplication is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.inputs import read, text_steps, texts_of
from ledgerlens.llm.steps import store

WIDTH, FILTERS, CHUNK = 8, 16, 256
#: Chunks of one text that training looks at together, and how many such groups make a step.
GROUP, BATCH = 4, 64
#: Training goes over all groups until it has made so many steps, but at most so many times.
STEPS, PASSES = 800, 12
#: Groups that come to the driver together, of about a kilobyte each.
STREAMED = 20_000
#: Chunks whose answers are computed together.
TOGETHER = 1_000


class Network:
    """Filters (byte place, byte, filter), their biases, the weights of their answers and a last bias."""

    def __init__(self, filters: np.ndarray, bias: np.ndarray, weights: np.ndarray, last: float):
        self.filters, self.bias, self.weights, self.last = filters, bias, weights, last
        self.pairs: list[np.ndarray] = []

    def answers(self, content: np.ndarray) -> np.ndarray:
        """What each filter says at each place of ``content`` but the last seven."""
        if not self.pairs:
            self.pairs = [(self.filters[k][:, None] + self.filters[k + 1][None]).reshape(-1, FILTERS) for k in range(0, WIDTH, 2)]
        pair = content[:-1].astype(np.uint16) * 256 + content[1:]
        many = len(content) - WIDTH + 1
        out = self.pairs[0][pair[:many]]
        for k in range(1, WIDTH // 2):
            out += self.pairs[k][pair[2 * k:2 * k + many]]
        return out

    def combine(self, strongest: np.ndarray) -> np.ndarray:
        """The logit of each chunk; the same for equal chunks, whatever else is computed with them."""
        return (np.maximum(strongest + self.bias, 0) * self.weights).sum(axis=1) + self.last

    def scores(self, content: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """The probability for each text between ``borders``."""
        sizes = np.maximum(np.diff(borders), 1)
        starts = np.cumsum(sizes + WIDTH) - sizes - WIDTH  # zeros follow each text
        padded = np.zeros(int((sizes + WIDTH).sum()), np.uint8)
        padded[np.arange(len(content)) + np.repeat(starts - borders[:-1], np.diff(borders))] = content
        many = -(-sizes // CHUNK)
        text = np.repeat(np.arange(len(sizes)), many)
        first = starts[text] + CHUNK * (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many))
        end = np.minimum(first + CHUNK, (starts + sizes)[text])
        logits = np.empty(len(text))
        for at in range(0, len(text), TOGETHER):
            a, b = first[at:at + TOGETHER], end[at:at + TOGETHER]
            answers = self.answers(padded[a[0]:b[-1] + WIDTH - 1])
            # Between the end of a text and the next start lie zeros, which are left out.
            borders_here = np.stack([a, b], axis=1).ravel() - a[0]
            gaps = np.ones(len(borders_here), bool)
            gaps[1::2] = np.append(b[:-1] != a[1:], False)
            strongest = np.maximum.reduceat(answers, borders_here[gaps], axis=0)
            logits[at:at + TOGETHER] = self.combine(strongest[(np.arange(len(gaps)) % 2 == 0)[gaps]])
        return 1 / (1 + np.exp(-np.bincount(text, logits) / many))


def train(groups: DataFrame, share: float, seed: int = 5) -> Network:
    """Fit the network to ``groups`` (see ``chunk_groups``) by gradient descent (Adam).

    Both labels weigh the same in training, and so do all texts, however long; ``share``, that of label 1 among all
    labelled documents, then shifts the last bias.  Groups come in a new order each time and stream through the
    driver, ``STREAMED`` at a time.
    """
    rng = np.random.default_rng(seed)
    values = [rng.normal(0, 0.1, (WIDTH, 256, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), np.zeros(1)]
    values = [v.astype(np.float32) for v in values]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    known = {row["label"]: row for row in groups.groupBy("label").agg(F.sum("weight").alias("texts"), F.count("*").alias("n")).collect()}
    many = sum(row["n"] for row in known.values())
    balance = np.array([many / (2 * known[k]["texts"]) for k in (0, 1)])
    step, places = 0, np.arange(WIDTH)
    for turn in range(min(PASSES, -(-STEPS * BATCH // many))):
        order = F.xxhash64("doc_id", "number", F.lit(turn)), "doc_id", "number"
        rows = groups.coalesce(-(-many // STREAMED)).sortWithinPartitions(*order).select("label", "weight", "chunks").toLocalIterator()
        while batch := list(islice(rows, BATCH)):
            labels = np.array([row["label"] for row in batch])
            weight = np.array([row["weight"] for row in batch]) * balance[labels]
            some = np.frombuffer(b"".join(row["chunks"] for row in batch), np.uint8).reshape(GROUP * len(batch), -1)
            network = Network(*values[:3], float(values[3][0]))
            size = some.shape[1] - WIDTH + 1
            answers = sum(values[0][k][some[:, k:k + size]] for k in places)
            at = answers.argmax(axis=1)
            strongest = np.take_along_axis(answers, at[:, None], 1)[:, 0]
            active = np.maximum(strongest + network.bias, 0)
            logit = network.combine(strongest).reshape(-1, GROUP).mean(axis=1)
            error = np.repeat((1 / (1 + np.exp(-logit)) - labels) * weight / len(batch) / GROUP, GROUP)
            back = (error[:, None] * network.weights * (active > 0)).astype(np.float32)
            slopes = [np.zeros_like(values[0]), back.sum(axis=0), error @ active, np.array([error.sum()])]
            seen = np.take_along_axis(some[:, None], at[..., None] + places, 2)  # chunk, filter, place
            np.add.at(slopes[0], (places, seen, np.arange(FILTERS)[:, None]), back[..., None])
            step += 1
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8) + 1e-5 * value
    share = min(max(share, 1e-3), 1 - 1e-3)
    return Network(*values[:3], float(values[3][0]) + float(np.log(share / (1 - share))))


def chunk_groups(docs: DataFrame) -> DataFrame:
    """All chunks of each text of ``docs`` (doc_id, text, label), shuffled and put together in groups of ``GROUP``.

    The last chunk of a text ends where the text does, and chunks repeat where they do not fill a group.  The ``weight`` of a group is the
    share of the text's chunks in it, so those of a text add up to 1.
    """
    span = np.arange(CHUNK + WIDTH - 1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for ids, content, borders in text_steps(batch.column(0), batch.column(1)):
                rows = []
                for doc_id, start, end, label in zip(ids.tolist(), borders[:-1], borders[1:], batch.column(2)[done:].to_pylist()):
                    text = np.append(content[start:end], np.zeros(CHUNK + WIDTH, np.uint8))
                    starts = np.minimum(np.arange(0, max(1, end - start), CHUNK), max(0, end - start - CHUNK))
                    many = len(starts)
                    starts = np.random.default_rng(doc_id % (1 << 32)).permutation(starts)
                    starts = np.resize(starts, (-(-many // GROUP), GROUP))
                    for number, own in enumerate(starts):
                        share = min(GROUP, many - GROUP * number) / many
                        rows.append((doc_id, number, label, share, text[own[:, None] + span].tobytes()))
                done += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names, types = ["doc_id", "number", "label", "weight", "chunks"], [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.binary()]
    return docs.select("doc_id", "text", "label").mapInArrow(work, "doc_id long, number long, label int, weight double, chunks binary")


def fit_quality(docs: DataFrame, labels: DataFrame, train_docs: int = 4_000) -> Network | None:
    """Train on at most ``train_docs`` labelled documents, half of each label, chosen by the hash of doc_id; it sees their whole texts.

    ``labels`` has doc_id and label (0, 1 or null).  Without documents of both labels there
    is nothing to learn, and the result is None.
    """
    labels = labels.select("doc_id", F.col("label").cast("int")).where("label IN (0, 1)")
    counts = {row["label"]: row["n"] for row in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    chosen = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_docs // 2) for k in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))  # at most train_docs rows
    groups = store(chunk_groups(texts_of(docs).join(chosen, "doc_id")).repartition("doc_id", "number"), "labelled-chunks")
    if groups.select("label").distinct().count() < 2:
        return None
    return train(groups, counts[1] / (counts[0] + counts[1]))


def score_quality(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for every whole text.

    Null and empty texts are scored as a single zero byte.  Without a network every score is 1, so that
    nothing is rejected.  Repeated rows are each scored, rows without a doc_id are left out, and other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.scores(content, borders) for _, content, borders in text_steps(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(np.concatenate([*scores, []]))], ["doc_id", "score"])

    if network is None:
        return texts_of(docs).select("doc_id", F.lit(1.0).alias("score"))
    return texts_of(docs).mapInArrow(work, "doc_id long, score double")


def held_out() -> Column:
    """Whether a document is kept from training, to measure the network on: a third, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def run_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, fit_quality(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
