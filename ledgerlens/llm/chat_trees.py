"""Format conversations for training as prefix trees that hold shared turns once.

Conversations are sorted by their turns, so those that begin alike come one after another,
and each task joins its own into trees.  A tree is one text, written depth first.  Each of its
nodes is a turn with its place in the text, the position its first character has in
the conversation, and the intervals of text before it that it may attend to: its ancestors.
A tree is closed when it is long enough, and the turns it shared are written again in the
next one; so a first turn that very many conversations share is spread over many trees.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, ROLE_END, END = "### ", ":\n", "\n</turn>\n"
#: Strings that mark turns; inside texts and roles a backslash goes before them.
CONTROL = re.compile(r"(\\*)(###|</turn>)")
ESCAPED = re.compile(r"\\(\\*)(###|</turn>)")
#: A tree is closed at so many characters or conversations, whichever comes first.
TREE_CHARS, TREE_CONVERSATIONS = 32_768, 4_096

_INTERVAL = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_NODE = pa.struct([("start", pa.int64()), ("text_start", pa.int64()), ("end", pa.int64()), ("parent", pa.int32()),
                   ("position", pa.int64()), ("attends", pa.list_(_INTERVAL)), ("loss", pa.list_(_INTERVAL))])
_LEAF = pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])
TREE_SCHEMA = (
    "text string, nodes array<struct<start: long, text_start: long, end: long, parent: int, position: long, "
    "attends: array<struct<start: long, end: long>>, loss: array<struct<start: long, end: long>>>>, "
    "conversations array<struct<conv_id: long, node: int>>"
)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


class Tree:
    """One tree while it is written."""

    def __init__(self):
        self.parts: list[str] = []
        self.size = 0
        self.nodes: list[dict] = []
        self.leaves: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # the turns of the last conversation and their nodes

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            head = START + escape(role) + ROLE_END
            body = escape(text)
            start, text_start = self.size, self.size + len(head)
            self.size = text_start + len(body) + len(END)
            self.parts += [head, body, END]
            attends, position, parent = [], 0, -1
            if self.path:
                parent = self.path[-1][1]
                above = self.nodes[parent]
                attends = [dict(i) for i in above["attends"]]
                if attends and attends[-1]["end"] == above["start"]:
                    attends[-1]["end"] = above["end"]
                else:
                    attends.append({"start": above["start"], "end": above["end"]})
                position = above["position"] + above["end"] - above["start"]
            loss = [{"start": text_start, "end": text_start + len(body)}] if role == "assistant" else []
            self.path.append(((role, text), len(self.nodes)))
            self.nodes.append({"start": start, "text_start": text_start, "end": self.size, "parent": parent,
                               "position": position, "attends": attends, "loss": loss})
        self.leaves.append({"conv_id": conv_id, "node": self.path[-1][1]})


def chat_trees(turns: DataFrame) -> DataFrame:
    """Trees of the conversations in ``turns`` (conv_id, turn, role, text); see ``TREE_SCHEMA``.

    Offsets count characters.  Turns go by ``turn``, then by role and text, so repeated rows
    are repeated turns.  Null roles and texts are empty, rows without a conv_id are left out, an
    empty table gives no trees, and other columns are ignored.  The loss covers the texts of the assistant.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, done = Tree(), []

        def written() -> pa.RecordBatch:
            columns = zip(*(("".join(t.parts), t.nodes, t.leaves) for t in done))
            types = (pa.string(), pa.list_(_NODE), pa.list_(_LEAF))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["text", "nodes", "conversations"])

        for batch in batches:
            for conv_id, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                tree.add(conv_id, [(t["role"], t["text"]) for t in own.as_py()])
                if tree.size >= TREE_CHARS or len(tree.leaves) >= TREE_CONVERSATIONS:
                    done.append(tree)
                    tree = Tree()
                if len(done) == 64:
                    yield written()
                    done.clear()
        if tree.leaves:
            done.append(tree)
        if done:
            yield written()

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = (
        turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
        .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    )
    return conversations.select("conv_id", "turns").mapInArrow(work, TREE_SCHEMA)


def read_conversations(trees: DataFrame) -> DataFrame:
    """The turns of each conversation, read back from the trees.

    Returns conv_id, turns (role, text), loss_text (all that the loss covers) and
    formatted_chars, the length of the conversation's own path.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, nodes, leaves in zip(*(column.to_pylist() for column in batch.columns)):
                for leaf in leaves:
                    path, at = [], leaf["node"]
                    while at >= 0:
                        path.append(nodes[at])
                        at = nodes[at]["parent"]
                    path.reverse()
                    turns = [{"role": unescape(text[n["start"] + len(START):n["text_start"] - len(ROLE_END)]),
                              "text": unescape(text[n["text_start"]:n["end"] - len(END)])} for n in path]
                    loss = "".join(unescape(text[i["start"]:i["end"]]) for n in path for i in n["loss"])
                    rows.append((leaf["conv_id"], turns, loss, sum(n["end"] - n["start"] for n in path)))
                    if len(rows) == 2_000:
                        yield _batch(rows)
                        rows = []
            if rows:
                yield _batch(rows)

    return trees.mapInArrow(work, "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    types = (pa.int64(), pa.list_(turn), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["conv_id", "turns", "loss_text", "formatted_chars"])


def conversation_digests(turns: DataFrame, output: str) -> DataFrame:
    """Write the trees of all conversations to ``output`` and return what each conversation reads like from there."""
    chat_trees(turns).write.parquet(output)
    found = read_conversations(turns.sparkSession.read.schema(TREE_SCHEMA).parquet(output))
    lines = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
