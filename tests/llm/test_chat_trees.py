"""Conversations come back from their trees unchanged, and shared turns are stored once.  All turns are made up."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from ledgerlens.llm import chat_trees
from ledgerlens.llm.chat_trees import escape, read_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string, path string"


@given(st.text(st.sampled_from("\\#</turn> \nas"), max_size=40))
def test_escape_round_trip(text):
    assert unescape(escape(text)) == text
    assert "\n</turn>\n" not in f"\n{escape(text)}\n"


@pytest.mark.parametrize("limits", [(32_768, 4_096), (60, 2)])
def test_round_trip(spark, monkeypatch, limits):
    monkeypatch.setattr(chat_trees, "TREE_CHARS", limits[0])
    monkeypatch.setattr(chat_trees, "TREE_CONVERSATIONS", limits[1])
    turns = {k: [("system", "be brief"), ("user", f"question {k % 3}"), ("assistant", f"answer {k % 5} \\</turn>"), ("user", None)] for k in range(40)}
    turns |= {50: [(None, "### user:\n\\"), ("assistant", ""), ("assistant", "é🙂")], 51: [("user", "x" * 100_000)]}
    rows = [(k, n, *turn, "p") for k, own in turns.items() for n, turn in enumerate(own)] + [(None, 0, "user", "lost", "p")]
    trees = chat_trees.chat_trees(spark.createDataFrame(rows, SCHEMA)).persist()
    found = {r.conv_id: r for r in read_conversations(trees).collect()}
    assert found.keys() == turns.keys()
    for key, own in turns.items():
        assert [tuple(t) for t in found[key].turns] == [(role or "", text or "") for role, text in own]
        assert found[key].loss_text == "".join(text for role, text in own if role == "assistant")
    if limits[1] > 2:
        assert sum(r.text.count("be brief") for r in trees.collect()) <= trees.rdd.getNumPartitions()
    for tree in trees.collect():
        for node in tree.nodes:
            above, at = [], node.parent
            while at >= 0:
                above.append(tree.nodes[at])
                at = above[-1].parent
            seen = sorted(c for n in above for c in range(n.start, n.end))
            assert [c for i in node.attends for c in range(i.start, i.end)] == seen
            assert node.position == len(seen)


def test_empty_table(spark):
    assert chat_trees.chat_trees(spark.createDataFrame([], SCHEMA)).count() == 0
