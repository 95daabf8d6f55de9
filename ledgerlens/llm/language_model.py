"""Log-probabilities of whole texts from a log-bilinear language model.

The model predicts the class of each word from the classes of the words before it.  Each of the most frequent words
is a class of its own, and all others share one with the words of the same ending.  A context is the
sum of its words' vectors, weighted by place, and a class is the likelier the better its own vector matches.
Within a class, words are as likely as they are frequent, so every word has a probability, and all of them add up to one.

All training texts take part.  Words are counted over all of them; a start is fitted to an even sample of places;
then each task goes on from there with its own texts, and the average of what the tasks have learned is the model.
Training tells true words from words drawn by frequency (noise-contrastive estimation), so it need not compute
probabilities of all classes; scoring does, for many places at once.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.inputs import STEP_BYTES, read, texts_of
from ledgerlens.llm.steps import store

#: Classes of one word, and classes that words of equal ending share.
OWN, ENDINGS = 384, 128
CLASSES = OWN + ENDINGS
#: Words whose counts each task holds; the counts of the others are joined.
FREQUENT = 300_000
#: Words before a place that the model looks at, and numbers in a vector.
CONTEXT, WIDTH = 3, 15
#: Places that the start is fitted to, on average.
SAMPLE = 500_000
#: Places in a step of training, and wrong words drawn for them; places that are scored at once.
BATCH, NOISE, SCORED = 1024, 64, 512
#: Different words that a task counts before it passes them on.
COUNTED = 500_000
#: The word that stands for the end of a text; no text contains it.
END = b""


def split_words(text: bytes, step: int = STEP_BYTES) -> Iterator[list[bytes]]:
    """The words of a text, A-Z in lower case, in lists of bounded size, and the end."""
    start = 0
    while len(text) - start > step:
        end = start + step
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        yield text[start:end].lower().split()
        start = end
    yield [*text[start:].lower().split(), END]


def word_counts(docs: DataFrame, counted: int = COUNTED) -> DataFrame:
    """How often each ``word`` occurs in the texts of ``docs``: ``n``.  A task passes its counts on at ``counted`` different words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for words in split_words(text.as_py()):
                    counts.update(words)
                if len(counts) >= counted:
                    yield passed_on()
                    counts.clear()
        if counts:
            yield passed_on()

    return _bytes_of(docs).select("text").mapInArrow(work, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _bytes_of(docs: DataFrame) -> DataFrame:
    return texts_of(docs).select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))


class Numbers(dict):
    """A number for each word: frequent ones have their own, and the others, from ``shared`` on, that of their ending."""

    def __init__(self, words: list[bytes], shared: int):
        super().__init__(zip(words, range(len(words))))
        self.shared = shared

    def __missing__(self, word: bytes) -> int:
        return self.shared + zlib.crc32(word[-2:]) % ENDINGS


class Lexicon(NamedTuple):
    """What is known about words before training."""

    words: list[bytes]  # the frequent ones, the most frequent first; the end of a text leads
    counts: np.ndarray  # of the frequent words
    sizes: np.ndarray  # occurrences of all words of each class
    kinds: np.ndarray  # different words of each class
    tokens: int  # occurrences of all words
    types: int  # different words

    @property
    def shared(self) -> int:
        """The first number that several words have."""
        return max(OWN, len(self.words))

    def classes(self) -> np.ndarray:
        """The class of each number."""
        found = np.append(np.arange(self.shared), OWN + np.arange(ENDINGS))
        found[OWN:len(self.words)] = [OWN + zlib.crc32(w[-2:]) % ENDINGS for w in self.words[OWN:]]
        return found


def lexicon(counts: DataFrame, frequent: int = FREQUENT) -> Lexicon:
    """The lexicon of a stored result of ``word_counts``, with the counts of at most ``frequent`` words."""
    height = F.floor(F.log2("n") * 64)  # takes some thousand values at most
    least, held = 1 << 32, 0
    for row in counts.groupBy(height.alias("height")).count().orderBy(F.desc("height")).collect():
        held += row["count"]
        if held > frequent:
            break
        least = row.height
    top = counts.where((height >= least) | (F.col("word") == F.lit(END))).collect()
    top.sort(key=lambda row: (row.word != END, -row.n, row.word))
    words, many = [bytes(row.word) for row in top], np.array([row.n for row in top], np.int64)
    sizes, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    ending = (F.crc32(F.expr("substring(word, -2, 2)")) % ENDINGS).cast("int")
    for row in counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        sizes[OWN + row.ending], kinds[OWN + row.ending] = row.n, row.kinds
    tokens, types = int(sizes.sum()), int(kinds.sum())
    for k, word in enumerate(words[:OWN]):
        shared = OWN + zlib.crc32(word[-2:]) % ENDINGS
        sizes[k], kinds[k] = many[k], 1
        sizes[shared] -= many[k]
        kinds[shared] -= 1
    return Lexicon(words, many, sizes, kinds, tokens, types)


class Model:
    """Vectors of contexts, weights of places and vectors of classes (with a constant each), one below the other.

    ``squares`` adds up the squared slopes seen in training, by which steps get smaller.
    """

    def __init__(self, values: np.ndarray, squares: np.ndarray, noise: np.ndarray):
        self.values, self.squares, self.noise = values, squares, noise
        self.reach = np.cumsum(noise) / noise.sum()

    @staticmethod
    def start(sizes: np.ndarray, seed: int = 12) -> Model:
        """A model that knows the frequencies of the classes only."""
        noise = (sizes + 1) / (sizes + 1).sum()
        values = np.random.default_rng(seed).normal(0, 0.1, (2 * CLASSES + CONTEXT, WIDTH + 1))
        values[CLASSES:-CLASSES] = 1
        values[:-CLASSES, -1] = 0
        values[-CLASSES:, -1] = np.log(noise)
        return Model(values.astype(np.float32), np.full(values.shape, 0.1, np.float32), noise)

    def contexts(self, before: np.ndarray) -> np.ndarray:
        """The vector of each context, with a one for the constants; ``before`` has a row for each place in it."""
        found = self.values.take(before[0], axis=0) * self.values[CLASSES]
        for k in range(1, CONTEXT):
            found += self.values.take(before[k], axis=0) * self.values[CLASSES + k]
        found[:, -1] = 1
        return found

    def train(self, places: np.ndarray, rng: np.random.Generator, rate: float = 0.1) -> None:
        """Learn from ``places``: rows of the classes before a word and its own."""
        penalty = np.log(NOISE * self.noise).astype(np.float32)
        values, output = self.values, self.values[-CLASSES:]
        columns, cell = np.ascontiguousarray(places.T), np.arange(values.size).reshape(values.shape)
        for at in range(0, len(places), BATCH):
            *before, target = columns[:, at:at + BATCH]
            wrong = np.searchsorted(self.reach, rng.random(NOISE))
            context, own, others = self.contexts(before), output.take(target, axis=0), output.take(wrong, axis=0)
            right = 1 / (1 + np.exp(np.einsum("ij,ij->i", context, own) - penalty.take(target)))
            false = context @ others.T
            np.subtract(penalty.take(wrong), false, out=false)
            np.exp(false, out=false)
            false += 1
            np.divide(-1, false, out=false)
            own *= right[:, None]
            back = own + false @ others
            back[:, -1] = 0
            rows = [*before, CLASSES + CONTEXT + target, CLASSES + CONTEXT + wrong, np.arange(CLASSES, CLASSES + CONTEXT)]
            slopes = [back * values[CLASSES + k] for k in range(CONTEXT)] + [right[:, None] * context, false.T @ context]
            slopes.append(np.stack([np.einsum("ij,ij->j", back, values.take(b, axis=0)) for b in before]))
            slope = np.bincount(cell.take(np.concatenate(rows), axis=0).ravel(), np.concatenate(slopes).ravel(), values.size)
            slope = slope.reshape(values.shape).astype(np.float32)
            self.squares += slope * slope
            slope *= rate
            slope /= np.sqrt(self.squares)
            values += slope

    def log_probabilities(self, places: np.ndarray) -> np.ndarray:
        """Natural logarithms of the probability of each place's class among all classes."""
        found, output = np.empty(len(places)), self.values[-CLASSES:].T.copy()
        columns, buffer, ones = np.ascontiguousarray(places.T), np.empty((SCORED, CLASSES), np.float32), np.ones(CLASSES, np.float32)
        longest = np.linalg.norm(output, axis=0).max()
        for at in range(0, len(places), SCORED):
            *before, target = columns[:, at:at + SCORED]
            contexts = self.contexts(before)
            scores = np.matmul(contexts, output, out=buffer[:len(target)])
            if np.einsum("ij,ij->i", contexts, contexts).max() * longest**2 > 80**2:  # their exponentials could be too large
                scores -= scores.max(axis=1)[:, None]
            own = scores[np.arange(len(target)), target]
            np.exp(scores, out=scores)
            found[at:at + SCORED] = own - np.log(scores @ ones)
        return found


class Text(NamedTuple):
    doc_id: int
    numbers: np.ndarray  # of all its words and the end
    rare: Counter[bytes]  # its words that are not frequent


def _numbered(batches: Iterator[pa.RecordBatch], known: Lexicon) -> Iterator[tuple[list[Text], np.ndarray, np.ndarray]]:
    """Texts, a good many at a time, with the numbers of all their words and the places to learn from or to score."""
    numbers, classes = Numbers(known.words, known.shared), known.classes()
    texts: list[Text] = []
    size = 0

    def together() -> tuple[list[Text], np.ndarray, np.ndarray]:
        every, lengths = np.concatenate([t.numbers for t in texts]), np.array([len(t.numbers) for t in texts])
        # The end of a text stands before its first word as often as a context is long.
        at = np.arange(len(every)) + CONTEXT * np.repeat(np.arange(1, len(texts) + 1), lengths)
        padded = np.zeros(len(every) + CONTEXT * len(texts), np.int64)
        padded[at] = classes[every]
        return texts, every, np.lib.stride_tricks.sliding_window_view(padded, CONTEXT + 1)[at - CONTEXT]

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            parts, rare = [], Counter()
            for words in split_words(text.as_py()):
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                rare.update([words[k] for k in np.flatnonzero(parts[-1] >= known.shared).tolist()])
            texts.append(Text(doc_id, np.concatenate(parts), rare))
            size += len(texts[-1].numbers)
            if size >= 1 << 17:
                yield together()
                texts, size = [], 0
    if texts:
        yield together()


def sampled_places(docs: DataFrame, known: Lexicon) -> np.ndarray:
    """About ``SAMPLE`` places from all over the texts of ``docs``, or all of them if there are fewer."""
    share = (SAMPLE / max(known.tokens, SAMPLE)) ** 0.5  # of the texts, and of the places in each

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for _, _, places in _numbered(batches, known):
            chosen = places[rng.random(len(places)) < share]
            yield pa.RecordBatch.from_arrays([pa.array([chosen.astype(np.int16).tobytes()], pa.binary())], ["places"])

    some = _bytes_of(docs).where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    found = b"".join(row.places for row in some.mapInArrow(work, "places binary").collect())
    return np.frombuffer(found, np.int16).reshape(-1, CONTEXT + 1).astype(np.int64)


def fit_language_model(docs: DataFrame, known: Lexicon, passes: int = 8) -> Model:
    """Train a model on all texts of ``docs``.

    ``passes``: how often the start goes over its sample.  Without any text the model knows nothing and finds all
    classes equally likely.
    """
    start, rng = Model.start(known.sizes), np.random.default_rng(12)
    places = sampled_places(docs, known)
    for _ in range(passes):
        start.train(rng.permutation(places), rng)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = Model(start.values.copy(), start.squares.copy(), start.noise), 0
        order = np.random.default_rng(TaskContext.get().partitionId())
        for _, _, some in _numbered(batches, known):
            own.train(order.permutation(some), order)
            seen += len(some)
        if seen:
            rows = pa.array((own.values.astype(np.float64) * seen).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array([seen] * len(rows), pa.int64()), rows], ["row", "seen", "values"])

    learned = _bytes_of(docs).mapInArrow(work, "row int, seen long, values array<double>").groupBy("row").agg(
        F.array(*(F.sum(F.col("values")[k]) / F.sum("seen") for k in range(WIDTH + 1))).alias("values")).collect()  # a row for each vector
    values = start.values.copy()
    for row in learned:
        values[row.row] = row["values"]
    return Model(values, start.squares, start.noise)


def score_texts(docs: DataFrame, counts: DataFrame, known: Lexicon, model: Model) -> DataFrame:
    """The log10 probability of each whole text of ``docs`` (doc_id, text), and what plain frequencies give.

    Words are runs of bytes that are not ASCII white space, with A-Z in lower case; the end of a text counts as one.
    ``n_known`` of the ``n_tokens`` occur in the training texts.  ``base_score`` takes each word by its frequency there, with one
    added to each count and one more word for all unknown ones; ``score`` is the model's.  Null texts are empty,
    repeated rows are each scored, rows without a doc_id are left out, and other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, row = TaskContext.get().partitionId() << 40, 0
        many = np.append(known.counts, np.zeros(known.shared + ENDINGS - len(known.counts)))
        plain, classes = np.log10(many + 1), known.classes()
        # Of words that share a class: the share of the class that a count stands for.
        within = np.where(np.arange(len(plain)) < OWN, 0, plain - np.log10(known.sizes + known.kinds + 1)[classes])
        for texts, numbers, places in _numbered(batches, known):
            text = np.repeat(np.arange(len(texts)), [len(t.numbers) for t in texts])
            score = np.bincount(text, model.log_probabilities(places) / np.log(10) + within[numbers])
            columns = [range(first + row, first + row + len(texts)), [t.doc_id for t in texts], [len(t.numbers) for t in texts],
                       np.bincount(text, numbers < known.shared).astype(np.int64), np.bincount(text, plain[numbers]), score,
                       [list(t.rare) for t in texts], [list(t.rare.values()) for t in texts]]
            row += len(texts)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare", "times"]
    kinds = "long long long long double double array<binary> array<long>".split()
    scored = store(_bytes_of(docs).mapInArrow(work, ", ".join(map(" ".join, zip(names, kinds)))), "scored-texts")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
    weight = F.log10(F.col("n") + 1) * F.col("times")
    rare = rare.join(counts, "word").select(
        "row", F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("n_tokens"), F.col("times").alias("n_known"), weight.alias("base_score"), weight.alias("score"))
    every = scored.drop("rare", "times").unionByName(rare).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    unit = float(np.log10(known.tokens + known.types + 1))
    return every.select("doc_id", "n_tokens", "n_known", (F.col("base_score") - F.col("n_tokens") * unit).alias("base_score"), "score")


def held_out() -> Column:
    """Whether a document is kept from training, to measure the model on: a seventh, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of all documents by a model of those that are not held out."""
    docs = read(spark, folder, "documents")
    training = docs.where(~held_out())
    counts = store(word_counts(training), "word-counts")
    known = lexicon(counts)
    found = score_texts(docs, counts, known, fit_language_model(training, known))
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score", "score")
